"""Test feature table logic against small, hand-computed examples."""

from __future__ import annotations

from datetime import date, timedelta

from trapcast.operators.encoding import ordinal_codes, risk_rank_codes
from trapcast.operators.latest import apply_updates
from trapcast.operators.ordering import bucket_index_sql
from trapcast.plans.dataset import Dataset
from trapcast.plans.weather import FORECAST_TRACE, RETROSPECTIVE_TRACE, parse_reports
from trapcast.schema import TABLE_SCHEMAS


def test_reserved_species_is_encoded_after_observed_categories(table):
    def fit_codes(*species: str | None) -> dict[str, int]:
        df = table(zip(species), "species string")
        codes_df = ordinal_codes(df, ["species"], reserved={"species": "B"})
        return dict(codes_df.select("category", "code").collect())

    assert fit_codes("C", "A", "a", "C", None) == {"A": 1, "C": 2, "a": 3, "B": 4}
    assert fit_codes("C", "A", "B") == {"A": 1, "C": 3, "B": 4}


def test_risk_rank_breaks_ties_by_name(table):
    labels = {
        "low": [0, 0],
        "tie b": [1, 0],
        "tie a": [1, 1, 0, 0, None],
        "top": [1],
        "no": [None],
    }
    df = table(
        [(name, label) for name in labels for label in labels[name]],
        "trap string, label int",
    )
    ranked_df = (
        risk_rank_codes(df, ["trap"], "label").orderBy("code").drop("dictionary")
    )
    assert ranked_df.collect() == [
        ("top", 1, 1, 1.0),
        ("tie a", 2, 4, 0.5),
        ("tie b", 3, 2, 0.5),
        ("low", 4, 2, 0.0),
    ]


def test_forecast_and_retrospective_trace_precipitation_rules(table):
    raw_values = ["T", "  T", " T ", "t", "M", "0.25"]
    reports_df = table(
        zip(raw_values, raw_values), "precip_total string, snow_fall string"
    ).coalesce(1)

    def parse_columns(rule) -> list[tuple]:
        return list(zip(*parse_reports(reports_df, reports_df.columns, rule).collect()))

    rain, snow = parse_columns(FORECAST_TRACE)
    assert rain == (0.001, 0.001, 0.001, None, None, 0.25)
    assert snow == (None, None, None, None, None, 0.25)
    assert (
        parse_columns(RETROSPECTIVE_TRACE)
        == [(None, 0.005, None, None, None, 0.25)] * 2
    )


def test_upsert_reports_all_four_outcomes(table):
    schema = "key int, a string, b string"
    target_df = table([(1, "x", "y"), (2, "x", None), (3, "x", "y")], schema)
    updates_df = table([(2, "x", None), (3, None, "y"), (4, "z", "z")], schema)
    assert sorted(apply_updates(target_df, updates_df, ["key"]).collect()) == [
        (1, "x", "y", "kept"),
        (2, "x", None, "confirmed"),
        (3, None, "y", "revised"),
        (4, "z", "z", "inserted"),
    ]


def test_centered_feature_vector_order(spark, table):
    # Weather column c (1 to 20) holds 100 * day of month + c.
    obs_date = date(2011, 6, 10)
    days = [obs_date + timedelta(offset) for offset in range(-8, 9)]
    rows_by_table = {
        "stations": [(4, 1, 41.0, -87.0)],
        "weather": [
            (dt.day, 4, dt, *(str(100 * dt.day + c) for c in range(1, 21)))
            for dt in days
        ],
        "trap_results": [
            (1, obs_date, None, "B", None, None, "T001", None, 41.5, -87.5, 8.0, 33, 1),
            (2, obs_date, None, "A", None, None, "T002", None, 41.5, -87.5, 9.0, 1, 0),
        ],
    }
    dataset = Dataset(
        spark, lambda name: table(rows_by_table[name], TABLE_SCHEMAS[name])
    )
    features = (
        dataset.centered(dataset.results).filter("result_id = 1").first().features
    )

    assert features[:12] == [2, 1, 41.5, -87.5, 8, 33, 2011, 6, 10, 161, 23, 4]
    measure_indices = [*range(1, 11), *range(14, 21)]
    assert features[12:] == [
        100 * day + c for day in range(3, 18) for c in measure_indices
    ]


def test_bucket_index_sql_assigns_values_to_buckets(table):
    values_df = table(zip([None, -9, 0, 1, 2, 4, 5, 7, 99]), "value int").coalesce(1)
    buckets_df = values_df.selectExpr(
        bucket_index_sql("value", ["0", "2", "2", "5", "7"])
    )
    assert [bucket for (bucket,) in buckets_df.collect()] == [0, 0, 1, 1, 3, 3, 4, 5, 5]
