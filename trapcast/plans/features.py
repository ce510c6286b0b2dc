"""The three feature sets. Results and requests share the same code, so their layouts match.

Each builder takes observations that already have their nearest ``station``, and preserves their
rows and columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.functions import dates
from trapcast.functions.arrays import finite_array_sql
from trapcast.functions.numeric import weight_from_count
from trapcast.models.bundles import Bundles, bundle_rows
from trapcast.operators.day_offsets import attach_day_offsets
from trapcast.operators.encoding import attach_codes, ordinal_codes, risk_rank_codes
from trapcast.operators.scaling import SplitFeatures, compute_feature_moments
from trapcast.plans.observations import (
    UNSPECIFIED_SPECIES,
    attach_same_day_readings,
    find_id_column,
    filter_labelled,
    aggregate_catches,
    with_default_count,
)
from trapcast.runtime import with_pushdown_barrier, materialize
from trapcast.schema import (
    FLAG_COLUMNS,
    LABEL_COLUMN,
    LAGGED_MEASURES,
    MEASURES,
    SAME_DAY_MEASURES,
    STATION_DAY_KEY,
)

ENCODED_COLUMNS = ("species", "trap")

# Day offsets of the weather features relative to the observation date, in feature order.
LAGGED_OFFSETS = range(-1, -8, -1)
CENTERED_OFFSETS = range(-7, 8)


def _weather_feature_names(
    offsets: Sequence[int], measures: Sequence[str]
) -> list[str]:
    """Return names such as ``tmax_m3`` (three days before) and ``tmax_p3`` (three days after)."""
    suffixes = [f"m{-offset}" if offset < 0 else f"p{offset}" for offset in offsets]
    return [f"{measure}_{suffix}" for suffix in suffixes for measure in measures]


_COORDINATE_COLUMNS = ("latitude", "longitude")
_CENTERED_ROW_FEATURES = (
    "species_code",
    "trap_code",
    *_COORDINATE_COLUMNS,
    "address_accuracy",
    "num_mosquitos",
)
_CENTERED_SHARED_FEATURES = (
    "obs_year",
    "obs_month",
    "obs_day",
    "day_of_year",
    "iso_week",
    "station",
)
_CENTERED_BASE_FEATURES = (*_CENTERED_ROW_FEATURES, *_CENTERED_SHARED_FEATURES)

SAME_DAY_FEATURES = ("num_mosquitos", *FLAG_COLUMNS, *SAME_DAY_MEASURES)
LAGGED_FEATURES = (
    *_COORDINATE_COLUMNS,
    *_weather_feature_names(LAGGED_OFFSETS, LAGGED_MEASURES),
    *FLAG_COLUMNS,
)
CENTERED_FEATURES = (
    *_CENTERED_BASE_FEATURES,
    *_weather_feature_names(CENTERED_OFFSETS, MEASURES),
)


def _feature_array_sql(prefix: str, daily_measures: str, suffix: str = "") -> str:
    """Return SQL that flattens a prefix, each day's measures and a suffix into one array."""
    return f"flatten(concat(array({prefix}), {daily_measures}, array({suffix})))"


def add_same_day_features(
    observations: DataFrame, readings: DataFrame, species_flags: DataFrame
) -> DataFrame:
    """Add the twelve :data:`SAME_DAY_FEATURES` columns and ``has_reading``, without imputation."""
    with_weather = attach_same_day_readings(with_default_count(observations), readings)
    return with_weather.join(species_flags, "species", "left")


def with_same_day_array(df: DataFrame) -> DataFrame:
    """Assemble the :data:`SAME_DAY_FEATURES` columns into the array ``features``."""
    return df.selectExpr("*", f"{finite_array_sql(SAME_DAY_FEATURES)} AS features")


def add_lagged_features(
    observations: DataFrame, readings: DataFrame, species_flags: DataFrame
) -> DataFrame:
    """Add the 57 :data:`LAGGED_FEATURES` as the array ``features``, and ``obs_year``.

    ``readings`` must be peer-filled. Only readings from before the observation date are used.
    """
    features_expr = _feature_array_sql(
        finite_array_sql(_COORDINATE_COLUMNS), "days", finite_array_sql(FLAG_COLUMNS)
    )
    id_col = find_id_column(observations)
    return (
        attach_day_offsets(
            observations, readings, LAGGED_OFFSETS, LAGGED_MEASURES, salt_by=id_col
        )
        .join(species_flags, "species", "left")
        .selectExpr(
            *observations.columns,
            "year(obs_date) AS obs_year",
            f"{features_expr} AS features",
        )
    )


def lagged_bundles(
    observations: DataFrame,
    readings: DataFrame,
    species_flags: DataFrame,
    fold: Column,
    weight: Column | None = None,
) -> Bundles:
    """Bundle labelled results and their :data:`LAGGED_FEATURES` by station and day."""
    row_features = (*_COORDINATE_COLUMNS, *FLAG_COLUMNS)
    with_flags = observations.join(species_flags, "species", "left")
    bundles = bundle_rows(
        with_flags,
        STATION_DAY_KEY,
        row_features,
        "result_id",
        LABEL_COLUMN,
        fold,
        weight,
    )
    with_weather = attach_day_offsets(
        bundles, readings, LAGGED_OFFSETS, LAGGED_MEASURES
    )
    table = with_weather.selectExpr(*bundles.columns, "flatten(days) AS shared")
    return Bundles(table, [LAGGED_FEATURES.index(name) for name in row_features])


def lacks_lagged_weather(features_col: str = "features") -> Column:
    """Return whether all weather values in a lagged feature array are null."""
    weather = F.slice(
        features_col,
        len(_COORDINATE_COLUMNS) + 1,
        len(LAGGED_OFFSETS) * len(LAGGED_MEASURES),
    )
    return F.array_max(weather).isNull()


def update_lagged_features(existing: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply revised readings to the ``features`` of existing lagged rows.

    Only values for the revised days are replaced, so no other weather data is read.
    ``changed_entries`` counts the array elements that changed.
    """
    num_measures = len(LAGGED_MEASURES)
    existing_day_expr = f"slice(features, {len(_COORDINATE_COLUMNS) + 1} + place * {num_measures}, {num_measures})"
    revised_expr = _feature_array_sql(
        f"slice(features, 1, {len(_COORDINATE_COLUMNS)})",
        f"transform(days, (day, place) -> coalesce(day, {existing_day_expr}))",
        f"slice(features, {-len(FLAG_COLUMNS)}, {len(FLAG_COLUMNS)})",
    )
    change_count_expr = "size(array_remove(zip_with(features, revised, (old, new) -> old <=> new), true))"
    with_revisions = attach_day_offsets(
        existing,
        revisions,
        LAGGED_OFFSETS,
        LAGGED_MEASURES,
        pad_absent=False,
        salt_by="result_id",
    )
    return (
        with_pushdown_barrier(with_revisions, f"{revised_expr} AS revised")
        .withColumn("changed_entries", F.expr(change_count_expr))
        .withColumn("features", F.col("revised"))
        .select(*existing.columns, "changed_entries")
    )


def fit_category_codes(results: DataFrame) -> DataFrame:
    """Fit alphabetical ordinal codes for species and trap, as used by the retrospective model."""
    return ordinal_codes(
        results, ENCODED_COLUMNS, reserved={"species": UNSPECIFIED_SPECIES}
    )


def add_centered_features(
    observations: DataFrame,
    readings: DataFrame,
    codes: DataFrame,
    *,
    week_based_days: bool = False,
) -> DataFrame:
    """Add the 267 :data:`CENTERED_FEATURES` as the array ``features``, and ``obs_year``.

    ``readings`` must be gap-filled. The features include the week after each observation, so they
    are suitable for retrospective analysis but not forecasting. ``week_based_days`` replaces the
    day of year with the week-based day number that older models were trained on.
    """
    calendar_cols = dates.calendar_parts(F.col("obs_date"))
    if week_based_days:
        calendar_cols["day_of_year"] = dates.week_based_day(F.col("obs_date"))
    id_col = find_id_column(observations)
    encoded = _encode_categories(observations, codes)
    features_expr = _feature_array_sql(
        finite_array_sql(_CENTERED_BASE_FEATURES), "days"
    )
    return (
        attach_day_offsets(
            encoded, readings, CENTERED_OFFSETS, MEASURES, salt_by=id_col
        )
        .withColumns(calendar_cols)
        .selectExpr(*observations.columns, "obs_year", f"{features_expr} AS features")
    )


def build_centered_bundles(
    observations: DataFrame, readings: DataFrame, codes: DataFrame, fold: Column
) -> Bundles:
    """Bundle labelled results and their :data:`CENTERED_FEATURES` by station and day."""
    bundles = bundle_rows(
        _encode_categories(observations, codes),
        STATION_DAY_KEY,
        _CENTERED_ROW_FEATURES,
        "result_id",
        LABEL_COLUMN,
        fold,
    )
    return Bundles(
        _with_station_day_features(bundles, readings),
        range(len(_CENTERED_ROW_FEATURES)),
    )


def split_centered_features(
    observations: DataFrame,
    readings: DataFrame,
    codes: DataFrame,
    by: Sequence[str] = (),
) -> SplitFeatures:
    """Build :data:`CENTERED_FEATURES` for statistics, with shared values once per station-day."""
    row_features = _encode_categories(observations, codes).selectExpr(
        *by, f"{finite_array_sql(_CENTERED_ROW_FEATURES)} AS features"
    )
    station_days = observations.groupBy(*by, *STATION_DAY_KEY).agg(
        F.count("*").alias("row_count")
    )
    shared_features = _with_station_day_features(
        station_days, readings
    ).withColumnRenamed("shared", "features")
    return SplitFeatures(row_features, shared_features, len(_CENTERED_ROW_FEATURES))


def _encode_categories(observations: DataFrame, codes: DataFrame) -> DataFrame:
    id_col = find_id_column(observations)
    return attach_codes(
        with_default_count(observations), codes, ENCODED_COLUMNS, salt_by=id_col
    )


def _with_station_day_features(
    station_days: DataFrame, readings: DataFrame
) -> DataFrame:
    """Add ``shared``, the retrospective features that depend only on station and date."""
    shared_expr = _feature_array_sql(
        finite_array_sql(_CENTERED_SHARED_FEATURES), "days"
    )
    return (
        attach_day_offsets(station_days, readings, CENTERED_OFFSETS, MEASURES)
        .withColumns(dates.calendar_parts(F.col("obs_date")))
        .selectExpr(*station_days.columns, f"{shared_expr} AS shared")
    )


def summarise_features_by_year(features: DataFrame) -> DataFrame:
    """Compute row, label and null counts and feature means per ``obs_year``."""
    counts = features.groupBy("obs_year").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({LABEL_COLUMN} IN (0, 1)) AS labelled"),
        F.expr(f"count_if({LABEL_COLUMN} = 1) AS positives"),
    )
    sorted_means_expr = "sort_array(collect_list(struct(feature_no, mean_value)))"
    feature_stats = (
        compute_feature_moments(features, by=["obs_year"])
        .groupBy("obs_year")
        .agg(
            F.expr("sum(null_count) AS null_entries"),
            F.expr(f"{sorted_means_expr}.mean_value AS feature_means"),
        )
    )
    return counts.join(feature_stats, "obs_year")


def build_catch_features(results: DataFrame) -> DataFrame:
    """Aggregate labelled catches, adding risk-ranked species and trap codes and a count weight."""
    catches = materialize(
        filter_labelled(aggregate_catches(results)).drop(
            *_COORDINATE_COLUMNS, "batch_count"
        )
    )
    codes = risk_rank_codes(catches, ENCODED_COLUMNS, LABEL_COLUMN)
    encoded = attach_codes(catches, codes, ENCODED_COLUMNS, salt_by="result_id")
    return encoded.withColumn("row_weight", weight_from_count(F.col("num_mosquitos")))
