"""Row numbering and reproducible random splits that are independent of a table's physical layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapcast.operators.day_offsets import offset_site_dates
from trapcast.operators.ordering import take_first_rows, add_row_numbers
from trapcast.operators.splits import (
    DEFAULT_SEED,
    exact_holdout,
    shuffle_and_cut,
    stable_holdout,
)
from trapcast.plans.dataset import Dataset
from trapcast.plans.features import LAGGED_OFFSETS, add_lagged_features
from trapcast.plans.observations import CATCH_KEY, filter_labelled
from trapcast.plans.weather import (
    build_peer_filled_readings,
    filter_reports_for_peer_fill,
)
from trapcast.runtime import materialize
from trapcast.schema import LABEL_COLUMN, LAGGED_MEASURES
from trapcast.sources.tables import read_table


def sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number requests from 1 to n in arrival order, for outputs matched by position."""
    requests = read_table(spark, data_dir, "trap_requests").select(
        "request_id", *CATCH_KEY
    )
    return add_row_numbers(requests, ["request_id"], "row_no").select(
        "request_id", "row_no", *CATCH_KEY
    )


def shuffle_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly order all results and split into training and holdout sets (80/20 by default)."""
    results = read_table(spark, data_dir, "trap_results").select(
        "result_id", LABEL_COLUMN
    )
    shuffled = shuffle_and_cut(results, "result_id", train_share, seed)
    return shuffled.select("result_id", "shuffle_no", "split", LABEL_COLUMN)


def random_holdout(
    spark: SparkSession, data_dir: str, *, share: float = 0.33, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly flag an exact fraction of labelled results as holdout, rounding the count up."""
    results = filter_labelled(read_table(spark, data_dir, "trap_results"))
    is_holdout = exact_holdout(results, "result_id", share, seed)
    return results.select("result_id", is_holdout.alias("held_out"), LABEL_COLUMN)


def approximate_holdout(
    spark: SparkSession, data_dir: str, *, share: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag about ``share`` of all results as holdout. Assignments are stable as the table grows."""
    is_holdout = stable_holdout("result_id", share, seed).alias("held_out")
    return read_table(spark, data_dir, "trap_results").select(
        "result_id", is_holdout, LABEL_COLUMN
    )


def head_rows(spark: SparkSession, data_dir: str, *, count: int = 100) -> DataFrame:
    """Return the first ``count`` labelled results with lagged features, for a quick trial fit.

    Weather is cleaned only for the districts and dates these rows need.
    """
    dataset = Dataset.from_folder(spark, data_dir)
    results = filter_labelled(dataset.results).select(
        "result_id", *CATCH_KEY, "latitude", "longitude", LABEL_COLUMN
    )
    first_rows = materialize(
        dataset.locate(take_first_rows(results, "result_id", count, "row_no"))
    )
    reports = filter_reports_for_peer_fill(
        dataset.weather, dataset.stations, offset_site_dates(first_rows, LAGGED_OFFSETS)
    )
    readings = build_peer_filled_readings(reports, dataset.peers, LAGGED_MEASURES)
    features = add_lagged_features(first_rows, readings, dataset.species_flags)
    return features.select("result_id", "row_no", "features", LABEL_COLUMN)
