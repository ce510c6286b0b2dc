"""Check that each query with reference SQL matches it on sample and edge-case data."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, run_sql, run_named_sql
from trapcast.queries import sql
from trapcast.queries.catalog import QUERIES
from trapcast.schema import WEATHER_CELLS

QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


@pytest.fixture(scope="module", autouse=True)
def start_selected_queries(request, results):
    for item in request.session.items:
        if item.originalname == test_query_agrees_with_its_statement.__name__:
            params = item.callspec.params
            results.start(params["name"], request.getfixturevalue(params["folder"]))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_query_agrees_with_its_statement(request, results, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = run_named_sql(name, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results(name, data_dir), expected)


def test_csv_scoring_matches_loaded_table_scoring(results, awkward_dir):
    row_number_expr = "row_number() OVER (ORDER BY file_name, line_no)"
    cast_exprs = ", ".join(f"{column}::varchar AS {column}" for column in WEATHER_CELLS)
    weather = run_sql(
        f"""SELECT {row_number_expr} AS reading_id, station, obs_date, {cast_exprs}
            FROM ({sql.build_statement("load_weather_csv")})""",
        awkward_dir,
    )
    requests = run_sql(
        f"""SELECT {row_number_expr} AS request_id, *, 0.0::double AS address_accuracy
            FROM ({sql.build_statement("load_requests_csv")})""",
        awkward_dir,
    )
    scores = run_named_sql(
        "stream_score_requests", awkward_dir, weather=weather, trap_requests=requests
    )
    columns = ["file_name", "line_no", "id_text", "probability", "predicted"]
    expected = requests.join(scores, "request_id").select(columns)
    assert_same_rows(results("csv_scoring_job", awkward_dir), expected)
