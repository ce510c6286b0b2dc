"""Leave-one-out evaluation of the gap-filling methods.

Each known value is held out and estimated from the rest. All three estimates have a closed form,
so the imputation does not need to be rerun for each value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from trapcast.operators.fill import add_leave_one_out_means, add_interpolation_estimates
from trapcast.operators.joins import has_skewed_key
from trapcast.operators.latest import keep_latest
from trapcast.operators.peers import PeerGroups
from trapcast.plans.weather import STATION_YEAR_KEY, get_latest_readings
from trapcast.runtime import repartition_by_row_count, materialize
from trapcast.schema import DISTRICT_DAY_KEY, STATION_DAY_KEY


def compare_fill_methods(
    reports: DataFrame, stations: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute the mean absolute error of ``mean``, ``peer`` and ``interpolate`` per measure."""
    row_count = reports.count()
    peers = PeerGroups(stations)
    # Deduplicate before repartitioning so that a heavily resent station-day cannot overload a task.
    if has_skewed_key(reports, STATION_DAY_KEY, "reading_id"):
        reports = keep_latest(reports, STATION_DAY_KEY, "reading_id")
    reports = repartition_by_row_count(reports, row_count, *STATION_DAY_KEY)
    matched = get_latest_readings(reports, measures).join(
        stations.select("station"), "station"
    )
    readings = materialize(matched).selectExpr("*", "year(obs_date) AS obs_year")
    peer_input = readings
    interpolation_input = repartition_by_row_count(
        readings, row_count, *STATION_YEAR_KEY
    )
    if peers.histories_fit_a_task:
        peer_input = repartition_by_row_count(
            peers.with_group(readings), row_count, *DISTRICT_DAY_KEY
        )
    estimates = {
        "mean": add_leave_one_out_means(readings, measures),
        "peer": peers.estimate(peer_input, measures),
        "interpolate": add_interpolation_estimates(
            interpolation_input, STATION_YEAR_KEY, "obs_date", measures
        ),
    }
    errors = [
        _summarise_errors(method, df, measures) for method, df in estimates.items()
    ]
    return reduce(DataFrame.unionByName, errors)


def _summarise_errors(
    method: str, estimates: DataFrame, measures: Sequence[str]
) -> DataFrame:
    summary_exprs = [f"""struct(
            '{name}' AS measure,
            '{method}' AS method,
            count({name}) AS known_count,
            count({name} - {name}_estimate) AS estimated_count,
            avg(abs({name} - {name}_estimate)) AS mean_abs_error
        )""" for name in measures]
    aggregated = estimates.selectExpr(f"array({', '.join(summary_exprs)}) AS summaries")
    return aggregated.selectExpr("inline(summaries)")
