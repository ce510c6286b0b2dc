"""Attach a site's readings at arbitrary calendar-day offsets with a single join."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.functions.arrays import concat_sql
from trapcast.operators.joins import lookup_join
from trapcast.runtime import materialize

# Readings are aggregated into one array per site and date bucket of this many days.
_BUCKET_DAYS = 32

# Beyond this many date ranges a filter costs more than it saves, so they are merged into one.
_MAX_DATE_RANGES = 32

# Maximum hash slots for the 64-day bitmasks, which bounds the broadcast for any number of days.
_MASK_SLOTS = 2**21

# An inclusive (start, end) range in days since the Unix epoch.
Span = tuple[int, int]


def offset_date_filter(
    df: DataFrame, offsets: Sequence[int], date: str = "obs_date"
) -> Column:
    """Build a filter that covers all offset dates of ``df`` and excludes other seasons."""
    return date_span_filter(offset_date_spans(df, offsets, date), date)


def offset_date_spans(
    df: DataFrame, offsets: Sequence[int], date: str = "obs_date"
) -> list[Span]:
    """Return spans covering all offset dates, one per calendar year in ``df``."""
    days_df = df.selectExpr(
        f"year({date}) AS year", f"unix_date({date}) AS day"
    ).dropna()
    spans = sorted(
        days_df.groupBy("year").agg(F.min("day"), F.max("day")).drop("year").collect()
    )
    if len(spans) > _MAX_DATE_RANGES:
        spans = [(spans[0][0], spans[-1][1])]
    return [(start + min(offsets), end + max(offsets)) for start, end in spans]


def date_span_filter(
    spans: Sequence[Span], date: str = "obs_date", *, whole_years: bool = False
) -> Column:
    """Build a pushdown-compatible filter for the spans, or for the whole years they overlap."""
    predicates = []
    for span in spans:
        start, end = (f"date_from_unix_date({day})" for day in span)
        if whole_years:
            start = f"trunc({start}, 'year')"
            end = f"make_date(year({end}), 12, 31)"
        predicates.append(f"{date} >= {start} AND {date} <= {end}")
    return F.expr(" OR ".join(predicates) or "false")


def offset_site_dates(
    df: DataFrame, offsets: Sequence[int], site: str = "station", date: str = "obs_date"
) -> DataFrame:
    """Return the distinct (site, date) pairs obtained by applying the offsets to each row."""
    shifted_dates_sql = ", ".join(f"date_add({date}, {offset})" for offset in offsets)
    return df.selectExpr(
        site, f"explode(array({shifted_dates_sql})) AS {date}"
    ).distinct()


class SiteDayPrefilter:
    """A broadcast bitmask that prefilters rows by (site, date) without shuffling them.

    Its size is bounded because sites may hash to the same mask. Collisions only cause false
    positives, so an exact join must follow.
    """

    def __init__(
        self, site_dates_df: DataFrame, site: str = "station", date: str = "obs_date"
    ) -> None:
        epoch_day = f"nvl(unix_date({date}), 0)"
        self._slot = f"pmod(xxhash64(bigint({site}), shiftright({epoch_day}, 6)), {_MASK_SLOTS}) AS _slot"
        self._bit = f"shiftleft(1L, {epoch_day} & 63)"
        bits_df = site_dates_df.selectExpr(self._slot, f"{self._bit} AS _bit")
        self._masks = materialize(
            bits_df.groupBy("_slot").agg(F.bit_or("_bit").alias("_mask"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        masked_df = df.selectExpr("*", self._slot).join(
            F.broadcast(self._masks), "_slot", "left"
        )
        is_candidate = F.expr(f"(nvl(_mask, 0L) & {self._bit}) != 0")
        return masked_df.filter(is_candidate).select(df.columns), masked_df.filter(
            ~is_candidate
        ).select(df.columns)


def attach_day_offsets(
    df: DataFrame,
    readings_df: DataFrame,
    offsets: Sequence[int],
    measures: Sequence[str],
    *,
    pad_absent: bool = True,
    salt_by: str | None = None,
    site: str = "station",
    group: str = "district",
    date: str = "obs_date",
) -> DataFrame:
    """Add a ``days`` column with one array of the site's ``measures`` per day offset.

    ``readings_df`` must have one row per site and date. Offsets are in calendar days, and negative
    offsets look back. Missing days are not imputed: they yield an array of nulls, or a null array
    if ``pad_absent`` is false. ``salt_by`` names the row id column used to salt skewed sites.

    Readings are aggregated into one day-indexed array per site and date bucket, including the
    neighbouring days that the offsets need, so each row slices its days from a single array. Each
    reading is shuffled once or twice instead of once per offset, and rows are only widened after
    their last shuffle. Readings already partitioned by their site's ``group`` are aggregated
    without a shuffle.
    """
    if not offsets or not measures:
        raise ValueError("at least one day offset and one measure are needed")
    default_sql = (
        f"array_repeat(double(NULL), {len(measures)})" if pad_absent else "NULL"
    )
    bucket_offsets = range(min(offsets), _BUCKET_DAYS + max(offsets))
    if offsets[0] > offsets[-1]:
        bucket_offsets = bucket_offsets[::-1]

    # If the offsets span at most one bucket width, their min and max cover every bucket needed.
    within_bucket_width = max(offsets) - min(offsets) <= _BUCKET_DAYS
    covering_offsets = (min(offsets), max(offsets)) if within_bucket_width else offsets
    bucket_starts_sql = ", ".join(
        _bucket_start_sql(date, -offset) for offset in covering_offsets
    )
    group_cols = [name for name in (group, site) if name in readings_df.columns]
    buckets_df = (
        readings_df.selectExpr(
            *group_cols,
            f"struct({date}, CAST(array({', '.join(measures)}) AS array<double>)) AS _day",
            f"explode(array_distinct(array({bucket_starts_sql}))) AS _stretch",
        )
        .groupBy(*group_cols, "_stretch")
        .agg(F.expr(f"{_bucket_aggregate_sql(bucket_offsets, default_sql)} AS _packet"))
        .select(site, "_stretch", "_packet")
    )
    keyed_df = df.selectExpr("*", f"{_bucket_start_sql(date, 0)} AS _stretch")
    days_sql = f"coalesce({_slice_days_sql(bucket_offsets, offsets, date)}, array_repeat({default_sql}, {len(offsets)}))"
    joined_df = lookup_join(keyed_df, buckets_df, [site, "_stretch"], salt_by=salt_by)
    return joined_df.selectExpr(*df.columns, f"{days_sql} AS days")


def _bucket_start_sql(date: str, offset: int) -> str:
    return f"date_add({date}, {offset} - pmod(unix_date({date}) + {offset}, {_BUCKET_DAYS}))"


def _bucket_aggregate_sql(bucket_offsets: range, default_sql: str) -> str:
    """Return SQL that aggregates a bucket's readings into a day-indexed array.

    The outer transform only binds the map to a name so that it is built once.
    """
    return f"""
        transform(
            array(map_from_entries(collect_list(_day))),
            by_date -> transform(
                sequence({bucket_offsets[0]}, {bucket_offsets[-1]}),
                day -> coalesce(by_date[date_add(_stretch, day)], {default_sql})
            )
        )[0]
    """


def _slice_days_sql(bucket_offsets: range, offsets: Sequence[int], date: str) -> str:
    """Return SQL that extracts a row's days from its bucket, with one slice per contiguous run."""
    slices = []
    for _, run in groupby(
        enumerate(offsets), lambda entry: bucket_offsets.index(entry[1]) - entry[0]
    ):
        (_, first_offset), *rest = run
        start = f"{bucket_offsets.index(first_offset) + 1} + {bucket_offsets.step} * datediff({date}, _stretch)"
        slices.append(f"slice(_packet, {start}, {1 + len(rest)})")
    return concat_sql(*slices)
