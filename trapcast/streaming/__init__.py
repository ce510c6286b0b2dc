"""Structured Streaming jobs that incrementally maintain the tables the batch jobs would compute.

Reports can arrive more than a year late and must still be included, so no watermark could safely
evict rows from Spark's state store. The stored table holds the state instead: each micro-batch
rewrites only the affected partitions, in a single commit that also records the batch ID, and the
superseded partition files expire.
"""
