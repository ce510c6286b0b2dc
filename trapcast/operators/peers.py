"""Imputation of missing values from same-day readings of other sites in the group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.operators.joins import fits_broadcast, lookup_join
from trapcast.runtime import materialize

MAX_SITES_PER_WINDOW = 10_000

# Maximum group size for which one task may process the group's full history.
_MAX_SITES_PER_HISTORY = 16

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class PeerGroups:
    """Site groups for imputation. The donor is the site with the lowest id that has a value.

    The methods expect one row per site and date, and drop sites that are not in ``sites``. If all
    groups are small, donors are found with one window partitioned by group and date. Otherwise
    aggregation is used, which takes more shuffles but never sends a whole group to one task.
    """

    def __init__(
        self,
        sites: DataFrame,
        *,
        site: str = "station",
        group: str = "district",
        date: str = "obs_date",
        max_sites_per_window: int = MAX_SITES_PER_WINDOW,
    ) -> None:
        self._site = site
        self._group = group
        self._date = date
        self._members = sites.select(site, group)
        group_sizes = sites.groupBy(group).count()
        self._small = group_sizes.filter(f"count > {max_sites_per_window}").isEmpty()

    @cached_property
    def histories_fit_a_task(self) -> bool:
        """Whether site ids are unique and every group is small enough to process in one task."""
        duplicate_sites = self._members.groupBy(self._site).count().filter("count > 1")
        group_sizes = self._members.groupBy(self._group).count()
        large_groups = group_sizes.filter(f"count > {_MAX_SITES_PER_HISTORY}")
        return (
            self._small
            and duplicate_sites.select("count")
            .union(large_groups.select("count"))
            .isEmpty()
        )

    @cached_property
    def fills_in_place(self) -> bool:
        """Whether :meth:`fill_days` can preserve the input partitioning given by ``within``."""
        return self._small and fits_broadcast(self._members)

    def with_group(self, readings: DataFrame) -> DataFrame:
        """Add the group column by an inner join on site, unless the column is already present."""
        if self._group in readings.columns:
            return readings
        return readings.join(self._members, self._site)

    def fill_values(self, readings: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Fill each null measure from its donor. Non-null values are unchanged."""
        fill_exprs = [f"coalesce({name}, _{name}_1) AS {name}" for name in measures]
        keys = [
            key
            for key in (self._site, self._date, self._group)
            if key in readings.columns
        ]
        return self._with_donors(readings, measures, 1).selectExpr(*keys, *fill_exprs)

    def fill_days(
        self, readings: DataFrame, measures: Sequence[str], within: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`fill_values`, but also add rows for missing sites, flagged ``borrowed_row``.

        Rows are added only for dates on which at least one site in the group reports. ``within``
        names columns, derived from the group and date, by which the readings are already
        partitioned. These columns are kept, and the readings are not shuffled again.
        """
        if within and not self.fills_in_place:
            raise ValueError(
                "too many sites, or too large a group, to fill the days in place"
            )
        if self._small:
            densified = self._seat_silent_sites(readings, measures, within)
        else:
            densified = self._join_silent_sites(readings, measures)
        fill_exprs = [
            f"coalesce(if(_own, {name}, NULL), _{name}_1) AS {name}"
            for name in measures
        ]
        return densified.selectExpr(
            self._site, self._date, "NOT _own AS borrowed_row", *fill_exprs, *within
        )

    def estimate(self, readings: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Add ``<measure>_estimate``, the leave-one-out estimate from the site's peers."""
        estimate_exprs = [
            f"if({self._site} = _{name}_donor, _{name}_2, _{name}_1) AS {name}_estimate"
            for name in measures
        ]
        return self._with_donors(readings, measures, 2).selectExpr(
            *readings.columns, *estimate_exprs
        )

    def _with_donors(
        self, readings: DataFrame, measures: Sequence[str], num_donors: int
    ) -> DataFrame:
        """Add ``num_donors`` donor values per measure; with two, also the first donor's site id."""
        df = self.with_group(readings)
        if self._small:
            return self._donors_by_window(df, measures, num_donors)
        return self._donors_by_aggregation(materialize(df), measures, num_donors)

    def _day(self, within: Sequence[str]) -> str:
        return f"PARTITION BY {', '.join([*within, self._group, self._date])} ORDER BY {self._site}"

    def _donors_by_window(
        self,
        df: DataFrame,
        measures: Sequence[str],
        num_donors: int,
        within: Sequence[str] = (),
    ) -> DataFrame:
        window = f"OVER ({self._day(within)} {_UNBOUNDED_FRAME})"
        donor_exprs = [
            f"first({name}, true) {window} AS _{name}_1" for name in measures
        ]
        for name in measures if num_donors == 2 else ():
            donor_exprs.append(
                f"min(if({name} IS NULL, NULL, {self._site})) {window} AS _{name}_donor"
            )
            donor_exprs.append(
                f"nth_value({name}, 2) IGNORE NULLS {window} AS _{name}_2"
            )
        return df.selectExpr("*", *donor_exprs)

    def _donors_by_aggregation(
        self, df: DataFrame, measures: Sequence[str], num_donors: int
    ) -> DataFrame:
        site = self._site
        group_keys = [self._group, self._date]
        first_donor_exprs, second_donor_exprs = [], []
        for name in measures:
            eligible_site = f"if({name} IS NULL, NULL, {site})"
            first_donor_exprs += [
                f"min_by({name}, {eligible_site}) AS _{name}_1",
                f"min({eligible_site}) AS _{name}_donor",
            ]
            second_donor_exprs += [
                f"min_by({name}, nullif({eligible_site}, _{name}_donor)) AS _{name}_2"
            ]
        for donor_exprs in (first_donor_exprs, second_donor_exprs)[:num_donors]:
            df = lookup_join(
                df, df.groupBy(*group_keys).agg(*map(F.expr, donor_exprs)), group_keys
            )
        return df

    def _seat_silent_sites(
        self, readings: DataFrame, measures: Sequence[str], within: Sequence[str]
    ) -> DataFrame:
        """Add rows for missing sites by numbering each group's sites and exploding the gaps.

        Each reporting site generates the rows for the gap after it, and the first one also for
        the gap before it, so the readings are scanned and shuffled only once.
        """
        site = self._site
        group = self._group
        window = self._day(within)
        numbered_sites = self._members.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {group} ORDER BY {site}) AS _seat",
            f"int(count(*) OVER (PARTITION BY {group})) AS _seats",
        )
        if within:
            numbered_sites = F.broadcast(numbered_sites)
        numbered_readings = readings.join(numbered_sites, site)
        with_ranges = self._donors_by_window(
            numbered_readings, measures, 1, within
        ).selectExpr(
            f"* EXCEPT ({site}, _seat, _seats)",
            "_seat AS _own_seat",
            f"if(lag(_seat) OVER ({window}) IS NULL, 1, _seat) AS _first_seat",
            f"coalesce(lead(_seat) OVER ({window}) - 1, _seats) AS _last_seat",
        )
        return (
            with_ranges.selectExpr(
                "*", "explode(sequence(_first_seat, _last_seat)) AS _seat"
            )
            .join(numbered_sites, [group, "_seat"])
            .selectExpr("*", "_seat = _own_seat AS _own")
        )

    def _join_silent_sites(
        self, readings: DataFrame, measures: Sequence[str]
    ) -> DataFrame:
        reported = materialize(readings).selectExpr("*", "true AS _own")
        group_dates = (
            reported.join(self._members, self._site)
            .select(self._group, self._date)
            .distinct()
        )
        expected_keys = lookup_join(
            self._members, group_dates, [self._group], "inner", salt_by=self._site
        )
        densified = expected_keys.join(
            reported, [self._site, self._date], "left"
        ).fillna({"_own": False})
        return self._donors_by_aggregation(materialize(densified), measures, 1)
