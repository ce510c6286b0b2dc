"""Batch jobs that read input paths, write outputs and can be rerun after an interruption."""
