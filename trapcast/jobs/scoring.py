"""Batch scoring with a previously fitted model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.audit import Audit
from trapcast.functions.numeric import apply_threshold
from trapcast.jobs.inputs import Inputs
from trapcast.models.estimators import Classifier
from trapcast.models.linear import LinearModel
from trapcast.operators.scaling import FeatureScaler
from trapcast.plans.dataset import Dataset
from trapcast.plans.features import (
    CENTERED_FEATURES,
    LAGGED_FEATURES,
    SAME_DAY_FEATURES,
    with_same_day_array,
)
from trapcast.runtime import run_concurrently, materialize_and_clean_up, materialize
from trapcast.sources.csv_layouts import HEADER_PARSERS, POSITIONAL_PARSERS
from trapcast.sources.csv_records import LINE_KEY
from trapcast.sources.predictions import write_decisions, write_probabilities
from trapcast.sources.store import StoredTable

# Weather files have a fixed column layout, while the layout of request files varies by exporter.
SEASON_CSV_STYLE = replace(HEADER_PARSERS, weather=POSITIONAL_PARSERS.weather)

SavedModel = LinearModel | Classifier


def run(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    *,
    model: str,
    dictionaries: str | None = None,
    own_statistics: bool = False,
    strict: bool = False,
    single_file: bool = False,
    below: bool = False,
) -> DataFrame:
    """Score a season's requests using its weather data and a saved model.

    Supports any model saved by this library; models trained on the retrospective features also
    need the ``dictionaries`` path. Writes ``probabilities``, ``decisions`` and, for CSV input,
    ``audit`` under ``output``. Returns each request's ``probability`` and ``predicted``, plus
    ``margin`` for tree, neural network and SVM models. For ``own_statistics``, see
    :func:`with_request_statistics`.
    """

    def score_season() -> DataFrame:
        dataset = inputs.open(spark, SEASON_CSV_STYLE, Audit(f"{output}/audit", strict))
        requests, saved_model = build_season_features(dataset, model, dictionaries)
        if own_statistics:
            requests = materialize(
                requests.select(*request_id_columns(requests), "features")
            )
            saved_model = with_request_statistics(requests, saved_model)
        return predict_probabilities(requests, saved_model)

    scored = materialize_and_clean_up(spark, score_season)
    return write_predictions(scored, output, single_file=single_file, below=below)


def build_season_features(
    dataset: Dataset, model: str, dictionaries: str | None = None
) -> tuple[DataFrame, SavedModel]:
    """Load a saved model and build the features it needs. Returns the requests and the model."""
    spark = dataset.spark
    saved_model = load_model(spark, model)
    num_features = len(saved_model.scaling.center)
    feature_sets = (
        [CENTERED_FEATURES] if dictionaries else [LAGGED_FEATURES, SAME_DAY_FEATURES]
    )
    if num_features not in map(len, feature_sets):
        expected = " or ".join(str(len(names)) for names in feature_sets)
        raise ValueError(
            f"the model at {model} has {num_features} features, not {expected}"
        )

    requests, _ = run_concurrently(
        spark, [lambda: dataset.requests, lambda: dataset.weather]
    )
    if num_features == len(SAME_DAY_FEATURES):
        return with_same_day_array(dataset.same_day(requests)), saved_model
    if num_features == len(LAGGED_FEATURES):
        return dataset.lagged(requests), saved_model
    dataset.use_codes(StoredTable(spark, dictionaries).read())
    return dataset.centered_requests(), saved_model


def with_request_statistics(requests: DataFrame, model: SavedModel) -> SavedModel:
    """Return a model that imputes and scales with request statistics, not training statistics.

    Legacy prediction files were produced this way. It masks distribution shift between seasons and
    makes each score depend on the other requests. The same-day model does no scaling, so only its
    imputed values change.
    """
    num_features = len(model.scaling.center)
    ignore_missing = isinstance(model, LinearModel) and num_features == len(
        CENTERED_FEATURES
    )
    scaler = FeatureScaler.fit(requests, num_features, fill_first=not ignore_missing)
    if isinstance(model, LinearModel) and num_features == len(SAME_DAY_FEATURES):
        return model.filling_with(scaler.center)
    return replace(model, scaling=scaler)


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load a saved model of any type, or a file of lagged model terms, from ``path``."""
    table = StoredTable(spark, path)
    if not table.exists():
        return load_lagged_model(spark, path)
    df = table.read()
    if "weight" in df.columns:
        return LinearModel.from_terms(df, df.count() - 1)
    classifier = Classifier.load(spark, path)
    if classifier.model is None:
        raise ValueError(
            "the model was never fitted, as its training rows lacked a class"
        )
    return classifier


def load_lagged_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the 57-feature lagged model from a job's output or from a file of model terms."""
    return LinearModel.load(spark, path, len(LAGGED_FEATURES))


def request_id_columns(requests: DataFrame) -> list[str]:
    """Return the columns that identify a request: its id, plus source file and line if present."""
    return [
        name
        for name in ("request_id", *LINE_KEY, "id_text")
        if name in requests.columns
    ]


def predict_probabilities(features: DataFrame, model: SavedModel) -> DataFrame:
    """Return each request's ids and ``probability``, plus ``margin`` if the model provides it."""
    requests = features.select(*request_id_columns(features), "features")
    scored = (
        model.predict(requests)
        if isinstance(model, Classifier)
        else model.score(requests)
    )
    return scored.drop("features")


def score(features: DataFrame, model: SavedModel) -> DataFrame:
    """Materialize :func:`predict_probabilities` to avoid recomputing it for each sorted output."""
    return materialize(predict_probabilities(features, model))


def write_predictions(
    scored: DataFrame, output: str, *, single_file: bool = False, below: bool = False
) -> DataFrame:
    """Write both prediction files and return the materialized scores with ``predicted`` added."""
    run_concurrently(
        scored.sparkSession,
        [
            lambda: write_probabilities(
                scored, f"{output}/probabilities", single_file=single_file
            ),
            lambda: write_decisions(
                scored, f"{output}/decisions", below=below, single_file=single_file
            ),
        ],
    )
    return scored.withColumn("predicted", apply_threshold(F.col("probability")))
