"""End-to-end jobs, plus scoring and evaluation with the model saved in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.audit import Audit
from trapcast.functions.numeric import apply_threshold
from trapcast.jobs import centered, lagged, same_day, scoring
from trapcast.jobs.inputs import Inputs, parse_csv_table
from trapcast.models.linear import LinearModel
from trapcast.operators.metrics import approximate_roc_auc, count_errors, roc_auc
from trapcast.plans.dataset import Dataset
from trapcast.plans.observations import filter_labelled
from trapcast.runtime import new_shared_path, small_table
from trapcast.schema import LABEL_COLUMN
from trapcast.sources.csv_records import LINE_KEY
from trapcast.sources.predictions import write_decisions, write_probabilities
from trapcast.sources.tables import read_table, table_path


def same_day_training_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit the same-day model on 80% of the labelled results and report its AUC on both splits.

    See :func:`trapcast.jobs.same_day.run`, which also takes CSV files and can fail on invalid input.
    """
    output = output or new_shared_path(spark, "same-day")
    return same_day.run(spark, Inputs.from_folder(data_dir), output)


def lagged_prediction_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate and refit the lagged model, and write probabilities and decisions for requests.

    See :func:`trapcast.jobs.lagged.run`, which also takes CSV files and can fail on invalid input.
    """
    return lagged.run(
        spark, Inputs.from_folder(data_dir), output or new_shared_path(spark, "lagged")
    )


def centered_prediction_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate the retrospective model by year, refit it, and write probabilities for requests.

    See :func:`trapcast.jobs.centered.run`, which also takes CSV files and can fail on invalid input.
    """
    output = output or new_shared_path(spark, "centered")
    return centered.run(spark, Inputs.from_folder(data_dir), output)


def csv_scoring_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score a new season directly from its archived weather and request CSV lines.

    Returns one row per valid request line, and writes both prediction files and the rejected lines
    under ``output``. :func:`trapcast.jobs.scoring.run` does the same from two directories of files.
    """
    output = output or new_shared_path(spark, "scoring")
    audit = Audit(f"{output}/audit")
    csv_tables = {"weather": "weather_csv", "trap_requests": "requests_csv"}

    def load_table(table: str) -> DataFrame:
        if table not in csv_tables:
            return read_table(spark, data_dir, table)
        lines = read_table(spark, data_dir, csv_tables[table])
        return parse_csv_table(lines, table, scoring.SEASON_CSV_STYLE, audit)

    model_path = table_path(data_dir, "model_terms")
    features, model = scoring.build_season_features(
        Dataset(spark, load_table), model_path
    )
    scored = scoring.write_predictions(scoring.score(features, model), output)
    return scored.select(*LINE_KEY, "id_text", "probability", "predicted")


def score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Score requests with the saved model, write the probabilities and return the written rows.

    A null feature adds nothing to the score, so every request gets a probability.
    """
    output = output or new_shared_path(spark, "probabilities")
    scored = _score_requests(spark, data_dir)
    probability_output = write_probabilities(scored, output, single_file=single_file)
    return probability_output.read().toDF("request_id", "probability")


def threshold_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut: float = 0.5,
    below: bool = False,
) -> DataFrame:
    """Write a boolean decision per request, and return it with above- and below-threshold flags.

    Both comparisons are strict. The decision is True above ``cut``, or below it if ``below`` is set.
    """
    scored = _score_requests(spark, data_dir)
    output = output or new_shared_path(spark, "decisions")
    decisions = write_decisions(scored, output, cut=cut, below=below).read()
    return scored.join(decisions.toDF("request_id", "decision"), "request_id").select(
        "request_id",
        apply_threshold(F.col("probability"), cut).alias("above_cut"),
        apply_threshold(F.col("probability"), cut, below=True).alias("below_cut"),
        "decision",
    )


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC over all labelled results for the saved model and for catch size alone.

    Catch size is the baseline that a model has to beat; rows with a null count are excluded from it.
    """
    scorers = {"model": "probability", "count": "double(num_mosquitos)"}
    stack_args = ", ".join(
        f"'{scorer}', {score_expr}" for scorer, score_expr in scorers.items()
    )
    scores = _score_results(spark, data_dir).selectExpr(
        LABEL_COLUMN, f"stack({len(scorers)}, {stack_args}) AS (scorer, score)"
    )
    all_scorers = small_table(spark, [[scorer] for scorer in scorers], "scorer string")
    aucs = all_scorers.join(
        roc_auc(scores, "score", LABEL_COLUMN, ["scorer"]), "scorer", "left"
    )
    return aucs.fillna(0, ["positives", "negatives"])


def roc_auc_by_trap_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's exact AUC per trap and year, to show where it ranks poorly.

    A trap-year with only one class is kept with a null AUC.
    """
    scored = _score_results(spark, data_dir)
    row_count = read_table(spark, data_dir, "trap_results").count()
    return roc_auc(
        scored, "probability", LABEL_COLUMN, ["trap", "obs_year"], row_count=row_count
    )


def roc_auc_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved model's AUC per year to within 0.002, without sorting the scores."""
    aucs = approximate_roc_auc(
        _score_results(spark, data_dir), "probability", LABEL_COLUMN, ["obs_year"]
    )
    return aucs.withColumnRenamed("auc", "auc_estimate")


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved model's false positives and false negatives per year.

    A labelled result is predicted positive when its probability exceeds 0.5.
    """
    predicted = apply_threshold(F.col("probability"))
    return count_errors(
        _score_results(spark, data_dir), predicted, LABEL_COLUMN, ["obs_year"]
    )


def _load_saved_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return scoring.load_lagged_model(spark, table_path(data_dir, "model_terms"))


def _score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset.from_folder(spark, data_dir)
    return scoring.score(
        dataset.lagged(dataset.requests), _load_saved_model(spark, data_dir)
    )


def _score_results(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset.from_folder(spark, data_dir)
    return _load_saved_model(spark, data_dir).score(
        dataset.lagged(filter_labelled(dataset.results))
    )
