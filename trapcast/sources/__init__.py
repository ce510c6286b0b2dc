"""Readers and writers for Parquet inputs, incoming CSV files, stored tables and prediction files."""
