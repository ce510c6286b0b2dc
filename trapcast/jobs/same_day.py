"""Same-day job: predict virus presence from catch size, species and that day's weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.audit import Audit, write_report
from trapcast.jobs.inputs import Inputs
from trapcast.jobs.settings import SAME_DAY_MODEL
from trapcast.models.logistic import fit_logistic, predict
from trapcast.models.training import HOLDOUT, TRAIN, TrainingSet, to_training_examples
from trapcast.operators.metrics import roc_auc
from trapcast.operators.splits import DEFAULT_SEED, exact_holdout, split_name
from trapcast.plans import quality
from trapcast.plans.features import SAME_DAY_FEATURES, with_same_day_array
from trapcast.plans.observations import filter_labelled
from trapcast.runtime import materialize, short_lived_scratch
from trapcast.schema import LABEL_COLUMN, SAME_DAY_MEASURES, STATION_DAY_KEY
from trapcast.sources.csv_layouts import POSITIONAL_PARSERS
from trapcast.sources.store import StoredTable

HOLDOUT_FRACTION = 0.2


def run(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    *,
    strict: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the 12-feature model on 80% of the labelled rows, then score every labelled row.

    Writes ``model``, ``predictions``, ``auc`` and ``audit`` under ``output``. Returns each row's
    label, ``split`` and ``probability``, with the AUC of its split.
    """
    with short_lived_scratch(spark):
        predictions = _check_and_fit(spark, inputs, output, strict, seed)
        metrics = write_report(
            roc_auc(predictions, "probability", LABEL_COLUMN, ["split"]),
            f"{output}/auc",
        )
    auc_by_split = F.broadcast(metrics.selectExpr("split", "auc AS split_auc"))
    return predictions.join(auc_by_split, "split").select(
        *predictions.columns, "split_auc"
    )


def _check_and_fit(
    spark: SparkSession, inputs: Inputs, output: str, strict: bool, seed: int
) -> DataFrame:
    audit = Audit(f"{output}/audit", strict)
    dataset = inputs.open(spark, POSITIONAL_PARSERS, audit)
    with audit.checking(
        repeated_station_days=quality.repeated_station_days(dataset.weather),
        unreadable_cells=quality.find_unparseable_cells(
            dataset.weather, SAME_DAY_MEASURES
        ),
        unknown_species=quality.find_species_without_flags(
            dataset.results, dataset.species_flags
        ),
    ):
        features = with_same_day_array(
            dataset.same_day(filter_labelled(dataset.results))
        )
        columns = (
            "result_id",
            *STATION_DAY_KEY,
            "has_reading",
            LABEL_COLUMN,
            "features",
        )
        table = materialize(features.select(*columns))

    with audit.noting(
        rows_without_reading=table.filter("NOT has_reading").select(
            "result_id", *STATION_DAY_KEY
        ),
        rows_without_label=quality.find_unlabelled_rows(dataset.results),
    ):
        return _fit_and_score(table, seed, output)


def _fit_and_score(table: DataFrame, seed: int, output: str) -> DataFrame:
    spark = table.sparkSession
    is_holdout = exact_holdout(table, "result_id", HOLDOUT_FRACTION, seed)
    training_set = TrainingSet(
        to_training_examples(table, "result_id", LABEL_COLUMN, is_holdout),
        len(SAME_DAY_FEATURES),
    )
    [model] = fit_logistic(training_set, [(SAME_DAY_MODEL, [TRAIN])])
    model.save(spark, f"{output}/model", SAME_DAY_FEATURES)
    scored = predict(training_set, [(model, [TRAIN, HOLDOUT])]).select(
        F.col("row_id").alias("result_id"),
        F.col("label").alias(LABEL_COLUMN),
        split_name(F.col("fold") == HOLDOUT).alias("split"),
        F.col("score").alias("probability"),
    )
    return StoredTable(spark, f"{output}/predictions").replace(scored).read()
