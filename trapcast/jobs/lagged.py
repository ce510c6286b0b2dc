"""Forecasting job: predict virus presence from the week of weather before a trap observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.audit import Audit, write_report
from trapcast.jobs.inputs import Inputs
from trapcast.jobs.scoring import (
    predict_probabilities,
    request_id_columns,
    write_predictions,
)
from trapcast.jobs.settings import LAGGED_MODEL
from trapcast.models.bundles import Bundles
from trapcast.models.logistic import LogisticModel, fit_logistic, predict
from trapcast.models.training import HOLDOUT, TRAIN, TrainingSet
from trapcast.operators.metrics import roc_auc
from trapcast.operators.splits import DEFAULT_SEED, exact_holdout
from trapcast.plans import quality
from trapcast.plans.dataset import Dataset
from trapcast.plans.features import LAGGED_FEATURES, lacks_lagged_weather
from trapcast.plans.observations import filter_labelled
from trapcast.runtime import (
    run_concurrently,
    materialize_and_clean_up,
    materialize,
    short_lived_scratch,
)
from trapcast.schema import LABEL_COLUMN, LAGGED_MEASURES, STATION_DAY_KEY
from trapcast.sources.csv_layouts import HEADER_PARSERS

HOLDOUT_FRACTION = 0.33


def run(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    *,
    strict: bool = False,
    seed: int = DEFAULT_SEED,
    single_file: bool = False,
    below: bool = False,
) -> DataFrame:
    """Validate the 57-feature model on a holdout, refit it on all rows, and score the requests.

    Writes ``probabilities``, ``decisions``, ``model``, ``auc`` and ``audit`` under ``output``.
    Returns each request's ``probability`` and ``predicted``, with the ``holdout_auc``.
    """
    scored = materialize_and_clean_up(
        spark, lambda: _fit_and_score(spark, inputs, output, strict, seed)
    )
    predictions = write_predictions(
        scored, output, single_file=single_file, below=below
    )
    return predictions.selectExpr("* EXCEPT (holdout_auc)", "holdout_auc")


def fit_and_save(dataset: Dataset, path: str) -> DataFrame:
    """Fit the lagged model on all labelled rows, save it to ``path`` and return its terms."""
    with short_lived_scratch(dataset.spark):
        bundles = dataset.lagged_bundles(filter_labelled(dataset.results), F.lit(TRAIN))
        training_set = TrainingSet.stored(bundles, len(LAGGED_FEATURES))
        [model] = fit_logistic(training_set, [(LAGGED_MODEL, [TRAIN])])
    return model.save(dataset.spark, path, LAGGED_FEATURES)


def _fit_and_score(
    spark: SparkSession, inputs: Inputs, output: str, strict: bool, seed: int
) -> DataFrame:
    audit = Audit(f"{output}/audit", strict)
    dataset = inputs.open(spark, HEADER_PARSERS, audit)

    def materialize_results() -> Bundles:
        results = filter_labelled(dataset.results)
        is_holdout = exact_holdout(results, "result_id", HOLDOUT_FRACTION, seed)
        bundles = dataset.lagged_bundles(results, is_holdout)
        return bundles._replace(table=materialize(bundles.table))

    def materialize_requests() -> DataFrame:
        columns = (*request_id_columns(dataset.requests), *STATION_DAY_KEY, "features")
        return materialize(dataset.lagged(dataset.requests).select(*columns))

    with audit.checking(
        **quality.build_feed_checks(dataset.weather, dataset.stations, LAGGED_MEASURES)
    ):
        results, requests = run_concurrently(
            spark, [materialize_results, materialize_requests]
        )

    results_without_weather = (
        results.table.filter("array_max(shared) IS NULL")
        .selectExpr("inline(members)", *STATION_DAY_KEY)
        .selectExpr("row_id AS result_id", f"label AS {LABEL_COLUMN}", *STATION_DAY_KEY)
    )
    unknown_species = quality.find_categories_without_flags(
        dataset.results, dataset.requests, dataset.species_flags
    )
    with audit.noting(
        unknown_species=unknown_species,
        results_without_weather=results_without_weather,
        requests_without_weather=requests.filter(lacks_lagged_weather()).drop(
            "features"
        ),
        rows_without_label=quality.find_unlabelled_rows(dataset.results),
    ):
        model, holdout_auc = _validate_and_refit(results, f"{output}/auc")
        model.save(spark, f"{output}/model", LAGGED_FEATURES)

    scored = predict_probabilities(requests, model)
    return scored.withColumn("holdout_auc", F.lit(holdout_auc).cast("double"))


def _validate_and_refit(
    results: Bundles, report_path: str
) -> tuple[LogisticModel, float | None]:
    fit_specs = [(LAGGED_MODEL, [TRAIN]), (LAGGED_MODEL, [TRAIN, HOLDOUT])]
    with TrainingSet.cached(results, len(LAGGED_FEATURES)) as training_set:
        validation_model, final_model = fit_logistic(training_set, fit_specs)
        scored = predict(training_set, [(validation_model, [HOLDOUT])]).withColumn(
            "split", F.lit("holdout")
        )
        metrics = write_report(
            roc_auc(scored, "score", "label", ["split"]), report_path
        ).first()
    return final_model, metrics.auc if metrics else None
