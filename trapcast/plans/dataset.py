"""The input tables of a run and the feature tables derived from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from trapcast.models.bundles import Bundles
from trapcast.operators.day_offsets import offset_date_spans, offset_date_filter
from trapcast.operators.fill import compute_column_means, fill_with_means
from trapcast.operators.nearest import NearestSiteIndex
from trapcast.operators.peers import PeerGroups
from trapcast.operators.scaling import SplitFeatures
from trapcast.plans import features
from trapcast.plans.observations import find_id_column, with_canonical_traps
from trapcast.plans.weather import (
    build_gap_filled_readings,
    get_latest_readings,
    build_peer_filled_readings,
)
from trapcast.runtime import run_concurrently, materialize
from trapcast.schema import LABEL_COLUMN, LAGGED_MEASURES, SAME_DAY_MEASURES
from trapcast.sources.tables import read_table

T = TypeVar("T")


class Dataset:
    """Lazily loaded input tables, so that a job requires only the tables it reads.

    ``loader`` returns the DataFrame for a table name in :data:`trapcast.schema.TABLE_SCHEMAS`. It
    is called once per table, even under concurrent access. Cached values live as long as the
    intermediate files of the context in which the dataset was created.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]) -> None:
        self.spark = spark
        self._load = loader
        self._made: dict[str, Any] = {}
        self._locks: dict[str, Lock] = {}
        self._home = copy_context()

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Dataset:
        """Create a dataset from the Parquet tables in ``data_dir``."""
        return cls(spark, partial(read_table, spark, data_dir))

    @property
    def stations(self) -> DataFrame:
        """The weather stations with their districts and coordinates."""
        return self._table("stations")

    @property
    def weather(self) -> DataFrame:
        """The raw daily weather reports."""
        return self._table("weather")

    @property
    def results(self) -> DataFrame:
        """The tested batches of mosquitos."""
        return self._table("trap_results")

    @property
    def requests(self) -> DataFrame:
        """The rows to score."""
        return self._table("trap_requests")

    @property
    def species_flags(self) -> DataFrame:
        """The static species lookup table."""
        return self._table("species_flags")

    @property
    def peers(self) -> PeerGroups:
        """The stations grouped by district, for peer imputation."""
        return self._once("peers", lambda: PeerGroups(self.stations))

    @property
    def codes(self) -> DataFrame:
        """The species and trap codes for the retrospective features, fitted on all results."""
        return self._once("codes", lambda: features.fit_category_codes(self.results))

    def use_codes(self, codes: DataFrame) -> None:
        """Use the category codes saved with a model, so that the results table is not needed."""
        self._made["codes"] = codes

    def locate(self, observations: DataFrame) -> DataFrame:
        """Add each observation's nearest ``station`` and its ``squared_distance``."""
        site_index = self._once(
            "sites", lambda: NearestSiteIndex(self.stations, remember=True)
        )
        return self._home.copy().run(
            site_index.attach, observations, find_id_column(observations)
        )

    def weather_around(
        self, observations: DataFrame, offsets: Sequence[int]
    ) -> DataFrame:
        """Filter the reports to the seasons covered by the observation dates plus day offsets."""
        return self.weather.filter(offset_date_filter(observations, offsets))

    def same_day(self, observations: DataFrame) -> DataFrame:
        """Add the twelve same-day features to the observations, without imputing nulls."""

        def build_readings() -> DataFrame:
            return get_latest_readings(
                self.weather_around(observations, [0]), SAME_DAY_MEASURES
            )

        inputs = run_concurrently(
            self.spark, [partial(self.locate, observations), build_readings]
        )
        return features.add_same_day_features(*inputs, self.species_flags)

    def filled_same_day(self) -> DataFrame:
        """Return the results' ids, stations, labels and mean-imputed same-day features."""
        columns = ("result_id", "station", *features.SAME_DAY_FEATURES, LABEL_COLUMN)
        unfilled = materialize(self.same_day(self.results).selectExpr(*columns))
        return fill_with_means(
            unfilled, compute_column_means(unfilled, features.SAME_DAY_FEATURES)
        )

    def filled_same_day_requests(self) -> DataFrame:
        """Return request ids, stations and same-day features, imputed with the results' means."""
        means, unfilled = run_concurrently(
            self.spark,
            [
                lambda: compute_column_means(
                    self.same_day(self.results), features.SAME_DAY_FEATURES
                ),
                lambda: self.same_day(self.requests),
            ],
        )
        return fill_with_means(
            unfilled.selectExpr("request_id", "station", *means), means
        )

    def lagged(self, observations: DataFrame) -> DataFrame:
        """Add the 57 lagged features to the observations."""
        return features.add_lagged_features(*self._lagged_inputs(observations))

    def lagged_bundles(
        self, results: DataFrame, fold: Column, weight: Column | None = None
    ) -> Bundles:
        """Return labelled results with their lagged features, as compact training bundles."""
        return features.lagged_bundles(*self._lagged_inputs(results), fold, weight)

    def centered(
        self,
        observations: DataFrame,
        *,
        store_weather: bool = False,
        week_based_days: bool = False,
    ) -> DataFrame:
        """Add the 267 retrospective features to the observations.

        ``store_weather`` eagerly materializes the gap-filled weather; use it if the output is read
        more than once. The weather is far smaller than the wide rows, which one join rebuilds.
        """
        inputs = self._centered_inputs(observations, store_weather)
        return features.add_centered_features(*inputs, week_based_days=week_based_days)

    def centered_bundles(self, results: DataFrame, fold: Column) -> Bundles:
        """Return labelled results with retrospective features, as compact training bundles."""
        return features.build_centered_bundles(*self._centered_inputs(results), fold)

    def split_centered(
        self, observations: DataFrame, by: Sequence[str] = ()
    ) -> SplitFeatures:
        """Return the retrospective features split into per-row and shared parts, for statistics."""
        return features.split_centered_features(
            *self._centered_inputs(observations), by
        )

    def centered_requests(self, *, store_weather: bool = False) -> DataFrame:
        """Return the requests' retrospective features, mapping satellite traps to their parents."""
        return self.centered(
            with_canonical_traps(self.requests), store_weather=store_weather
        )

    def _lagged_inputs(self, observations: DataFrame) -> list[DataFrame]:
        def build_readings() -> DataFrame:
            reports = self.weather_around(observations, features.LAGGED_OFFSETS)
            return build_peer_filled_readings(reports, self.peers, LAGGED_MEASURES)

        inputs = run_concurrently(
            self.spark, [partial(self.locate, observations), build_readings]
        )
        return [*inputs, self.species_flags]

    def _centered_inputs(
        self, observations: DataFrame, store_weather: bool = False
    ) -> list[DataFrame]:
        def build_readings() -> DataFrame:
            date_spans = offset_date_spans(observations, features.CENTERED_OFFSETS)
            filled = build_gap_filled_readings(
                self.weather, self.peers, date_spans, keep_district=True
            )
            return materialize(filled) if store_weather else filled

        tasks = [partial(self.locate, observations), build_readings, lambda: self.codes]
        return run_concurrently(self.spark, tasks)

    def _table(self, name: str) -> DataFrame:
        return self._once(name, partial(self._load, name))

    def _once(self, name: str, factory: Callable[[], T]) -> T:
        with self._locks.setdefault(name, Lock()):
            if name not in self._made:
                self._made[name] = self._home.copy().run(factory)
            return self._made[name]
