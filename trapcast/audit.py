"""Record a run's data quality violations and metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.runtime import run_concurrently, new_shared_path, in_background
from trapcast.sources.store import StoredTable

log = logging.getLogger(__name__)


class DataQualityError(ValueError):
    """Raised when input fails a data quality check in strict mode."""


@dataclass
class Audit:
    """Write each check's violations to a table under ``folder`` and log a warning if any exist.

    In ``strict`` mode, fatal violations raise an error instead, after being written. ``counts``
    holds the violation count of each check run so far.
    """

    folder: str
    strict: bool = False
    counts: dict[str, int] = field(default_factory=dict)

    @classmethod
    def lenient(cls, spark: SparkSession) -> Audit:
        """Create a warn-only audit that writes violations to a new shared directory."""
        return cls(new_shared_path(spark, "audit"))

    def check(
        self, name: str, violations_df: DataFrame, fatal: Column | bool = True
    ) -> DataFrame:
        """Write one check's violations and return them as read back from storage.

        ``fatal`` selects the violations that raise in strict mode; by default all do.
        """
        table = StoredTable(violations_df.sparkSession, f"{self.folder}/{name}")
        stored_df = table.replace(violations_df).read()
        self.counts[name] = count = stored_df.count()
        if count and self.strict and not stored_df.filter(F.lit(fatal)).isEmpty():
            raise DataQualityError(f"{name}: {count} found, see {table.path}")
        if count:
            log.warning("%s: %d found, see %s", name, count, table.path)
        return stored_df

    def check_all(self, **checks: DataFrame) -> None:
        """Run checks concurrently. In strict mode, all checks finish before an error is raised."""
        self._record(checks, fatal=True)

    @contextmanager
    def checking(self, **checks: DataFrame) -> Iterator[None]:
        """Run checks in the background during a ``with`` block, or before it in strict mode."""
        if self.strict:
            self.check_all(**checks)
        with nullcontext() if self.strict else self.noting(**checks):
            yield

    def noting(self, **checks: DataFrame) -> AbstractContextManager[None]:
        """Run warn-only checks in the background during a ``with`` block."""
        return in_background(
            _get_spark_session(checks), partial(self._record, checks, fatal=False)
        )

    def _record(self, checks: dict[str, DataFrame], fatal: bool) -> None:
        tasks = [partial(self.check, *check, fatal) for check in checks.items()]
        run_concurrently(_get_spark_session(checks), tasks)


def _get_spark_session(checks: dict[str, DataFrame]) -> SparkSession:
    return next(iter(checks.values())).sparkSession


def write_report(metrics_df: DataFrame, path: str) -> DataFrame:
    """Write and log a small metrics table, such as AUC per year, and return the stored rows."""
    stored_df = StoredTable(metrics_df.sparkSession, path).replace(metrics_df).read()
    if log.isEnabledFor(logging.INFO):
        for row in stored_df.collect():
            log.info("%s: %s", path, row.asDict())
    return stored_df
