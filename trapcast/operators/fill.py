"""Missing value imputation using linear interpolation and column means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.functions.numeric import double_sql

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def add_interpolation_estimates(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_estimate``, interpolated between the previous and next non-null values.

    Interpolation is linear in row position, not elapsed time, and ignores the row's own value.
    A series' last value is forward-filled; estimates before its first value are null. Each series
    is sorted in one task, so ``partition_cols`` must bound its size (e.g. station and year).
    """
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col}"
    # Two running frames take linear time, whereas a forward-looking frame would be quadratic.
    windows = {
        "before": f"({window_spec} {_PRECEDING_ROWS_FRAME})",
        "after": f"({window_spec} DESC {_PRECEDING_ROWS_FRAME})",
    }

    neighbours_df = df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS _at"
    ).selectExpr(
        "*", *[f"if({name} IS NULL, NULL, _at) AS _{name}_at" for name in measures]
    )
    for direction, window in windows.items():
        neighbours_df = neighbours_df.selectExpr(
            "*",
            *[
                f"last({name}, true) OVER {window} AS _{name}_{direction}"
                for name in measures
            ],
            *[
                f"last(_{name}_at, true) OVER {window} AS _{name}_{direction}_at"
                for name in measures
            ],
        )

    def build_estimate_sql(name: str) -> str:
        prev_col = f"_{name}_before"
        next_col = f"_{name}_after"
        delta = f"({next_col} - {prev_col}) * (_at - {prev_col}_at) / ({next_col}_at - {prev_col}_at)"
        return f"coalesce({prev_col} + {delta}, {prev_col}) AS {name}_estimate"

    return neighbours_df.selectExpr(*df.columns, *map(build_estimate_sql, measures))


def interpolate(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Fill null measures using :func:`add_interpolation_estimates`, preserving non-null values."""
    return add_interpolation_estimates(
        df, partition_cols, order_col, measures
    ).selectExpr(
        *[
            f"coalesce({name}, {name}_estimate) AS {name}" if name in measures else name
            for name in df.columns
        ]
    )


def add_leave_one_out_means(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_estimate``, the mean of all other values, where the measure is non-null."""
    totals_df = df.selectExpr(
        *[f"(coalesce(sum({name}), 0), count({name}))" for name in measures]
    )
    estimate_exprs = [
        f"try_divide({double_sql(total)} - {name}, {count - 1}) AS {name}_estimate"
        for name, (total, count) in zip(measures, totals_df.first())
    ]
    return df.selectExpr("*", *estimate_exprs)


def compute_column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's non-null values, or 0 if it has none."""
    means_df = df.selectExpr(
        *[f"coalesce(avg({name}), 0) AS {name}" for name in columns]
    )
    return means_df.first().asDict()


def fill_with_means(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    """Cast the named columns to double and fill their nulls with the given means."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce({name}, {double_sql(mean)})")
            for name, mean in means.items()
        }
    )
