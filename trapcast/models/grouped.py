"""Fit one logistic regression model per group, for any number of groups of any size.

Each group's row count determines its solver. Groups that fit in a task's memory are trained
in-task, all in a single stage. Larger groups stay partitioned across the cluster and use the
distributed solver, in batches of up to 1,000 groups per pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.models.linear import probability_sql
from trapcast.models.logistic import (
    LogisticModel,
    LogisticSetting,
    Spread,
    fit_logistic,
)
from trapcast.models.newton import fit_in_memory
from trapcast.models.training import TrainingSet, to_training_examples, feature_matrix
from trapcast.operators.joins import measured_join
from trapcast.runtime import materialize, small_table

# Maximum number of feature values (32 MB) in a group that is fitted within a single task.
MAX_VALUES_PER_TASK = 2**22

_GROUPS_PER_PASS = 1000
_FIT_SCHEMA = "fold bigint, objective double, coefficients array<double>"


def fit_by_group(
    df: DataFrame,
    group_col: str,
    key_col: str,
    label_col: str,
    width: int,
    loss_factor: float,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Fit a model on unscaled, non-null ``features`` for each value of the integer ``group_col``.

    Returns each group's ``row_count``, ``positives``, minimised ``objective`` and ``coefficients``
    (intercept first). The last two are null for a group with only one class.
    """
    examples_df = to_training_examples(df, key_col, label_col, F.col(group_col))
    count_exprs = (F.expr("count(*) AS row_count"), F.expr("sum(label) AS positives"))
    counts_df = materialize(examples_df.groupBy("fold").agg(*count_exprs))

    def fit_in_task(table: pa.Table) -> pa.Table:
        objective, coefficients = _fit_single_group(table, loss_factor)
        columns = {
            "fold": table["fold"][:1],
            "objective": pa.array([objective], pa.float64()),
            "coefficients": pa.array([coefficients], pa.list_(pa.float64())),
        }
        return pa.table(columns)

    large_df = counts_df.filter(F.col("row_count") * width > max_values_per_task)
    small_examples_df = measured_join(
        examples_df, large_df.select("fold"), ["fold"], "left_anti"
    )
    fit_dfs = [small_examples_df.groupBy("fold").applyInArrow(fit_in_task, _FIT_SCHEMA)]
    for batch in _iter_group_batches(
        large_df.filter("positives BETWEEN 1 AND row_count - 1")
    ):
        fit_dfs.append(_fit_distributed(examples_df, batch, width, loss_factor))
    models_df = counts_df.join(reduce(DataFrame.union, fit_dfs), "fold", "left")
    return models_df.withColumnRenamed("fold", group_col)


def score_by_group(
    df: DataFrame, models: DataFrame, group_col: str, key_col: str, width: int
) -> DataFrame:
    """Add a ``probability`` column using each group's stored model, or null if it has none."""
    terms = [
        f"get(features, {index}) * get(coefficients, {index + 1})"
        for index in range(width)
    ]
    probability = F.expr(probability_sql(["get(coefficients, 0)", *terms]))
    joined_df = measured_join(
        df, models.select(group_col, "coefficients"), [group_col], salt_by=key_col
    )
    return joined_df.withColumn("probability", probability).drop("coefficients")


def _fit_single_group(
    table: pa.Table, loss_factor: float
) -> tuple[float | None, np.ndarray | None]:
    labels = table["label"].to_numpy()
    weights = table["weight"].to_numpy()
    if not np.bincount(labels, weights, minlength=2).all():
        return None, None
    features = feature_matrix(table["features"].combine_chunks())
    solver = fit_in_memory(features, labels, weights, loss_factor)
    return solver.objective, solver.coefficients


def _iter_group_batches(groups: DataFrame) -> Iterator[list[int]]:
    remaining_df = groups.select("fold")
    while batch := [
        row.fold for row in remaining_df.orderBy("fold").take(_GROUPS_PER_PASS)
    ]:
        yield batch
        remaining_df = groups.select("fold").filter(F.col("fold") > batch[-1])


def _fit_distributed(
    examples: DataFrame, groups: Sequence[int], width: int, loss_factor: float
) -> DataFrame:
    setting = LogisticSetting(loss_factor, Spread.NONE)
    batch_df = examples.filter(f"fold IN ({', '.join(map(str, groups))})")
    with TrainingSet.cached(batch_df, width) as training_set:
        models = fit_logistic(training_set, [(setting, [group]) for group in groups])
    rows = [
        (group, model.objective, _uncenter_coefficients(model))
        for group, model in zip(groups, models)
    ]
    return materialize(small_table(examples.sparkSession, rows, _FIT_SCHEMA))


def _uncenter_coefficients(model: LogisticModel) -> list[float]:
    intercept = model.coefficients[0]
    slopes = model.coefficients[1:]
    return [intercept - slopes @ model.scaling.center, *slopes]
