"""SQL helpers for building ``array<double>`` feature columns."""

from __future__ import annotations

from collections.abc import Iterable

from trapcast.functions.numeric import finite_sql


def finite_array_sql(columns: Iterable[str]) -> str:
    """Combine numeric columns into an array, replacing non-finite values with null."""
    return f"array({', '.join(map(finite_sql, columns))})"


def isolate_codegen_sql(expression: str) -> str:
    """Exclude an expression with one term per feature from whole-stage code generation.

    Whole-stage codegen would put all the terms into one method, too large for the JVM to
    JIT-compile. Any lambda disables it for the projection, and Spark then generates many short
    methods. A lambda over the array elements themselves would be interpreted, and ten times slower.
    """
    return f"if(exists(array(true), always -> always), {expression}, NULL)"


def concat_sql(*arrays: str) -> str:
    """Concatenate the arrays in order."""
    return arrays[0] if len(arrays) == 1 else f"concat({', '.join(arrays)})"
