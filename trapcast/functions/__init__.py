"""Expressions composed of built-in Spark functions, so that they run inside the JVM.

Helpers that are applied to dozens of columns at a time end in ``_sql`` and take and return SQL
strings: every ``Column`` operation is a call into the JVM, and thousands of them take seconds.
Column names must therefore be plain identifiers throughout the library.
"""
