"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory holds one ``<table>.parquet`` per table in :data:`trapcast.schema.TABLE_SCHEMAS`.
Queries that write data take an ``output`` directory, and those that validate take an ``audit``.
Both default to new paths under the session's shared directory, and the default audit only warns.
"""
