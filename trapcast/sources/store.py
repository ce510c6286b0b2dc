"""Versioned output tables with atomic commits and idempotent batch writes.

An in-place overwrite loses the existing rows if the job fails midway, and cannot read from the
data it replaces. Each write therefore goes to a new folder and only becomes visible once a small
manifest listing the table's current folders is published::

    table/_manifests/00000002.json
    table/data/commit=00000001-3fa2c1d0/obs_year=2007/part-....parquet
    table/data/commit=00000002-9b41e77a/obs_year=2009/part-....parquet

Tables support one writer at a time. Use ``table.replace(table.read())`` to compact a table after
many appends. Only :class:`ExpiringTable` deletes files, and only those it wrote itself.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trapcast.filesystem import Folder

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    partition: str | None = None
    folders: list[str] = field(default_factory=list)
    last_batch: int = -1


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


@contextmanager
def _with_concurrent_writers(rows: DataFrame, count: int) -> Iterator[DataFrame]:
    """Yield ``rows`` in a separate session that allows ``count`` concurrent file writers per task.

    Changing this setting in the caller's session would break concurrent writes. If ``count`` is
    zero or the setting is already configured, ``rows`` is yielded unchanged.
    """
    spark = rows.sparkSession
    if not count or spark.conf.get(_MAX_WRITERS_CONF, None) is not None:
        yield rows
        return
    write_session = spark.newSession()
    view = f"trapcast_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        # Application-level configs cannot be set on a session, but already apply to it.
        with suppress(AnalysisException):
            write_session.conf.set(key, value)
    write_session.conf.set(_MAX_WRITERS_CONF, count)
    rows.createGlobalTempView(view)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path``, optionally partitioned by a non-null integer or date column.

    Every write accepts an optional streaming ``batch_id`` and is a no-op if that batch is already
    committed, so replaying a batch after a restart is idempotent.

    Spark sorts each task's rows by partition before writing, which makes wide rows spill. A task
    that writes fewer than ``open_files`` partitions skips the sort.
    """

    spark: SparkSession
    path: str
    partition: str | None = None
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    open_files: int = field(default=0, kw_only=True)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._manifest().version > 0

    def folders(self) -> list[str]:
        """Return the current version's data folders. Others under ``data`` can be deleted."""
        return [f"{self._data}/{folder}" for folder in self._manifest().folders]

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        manifest = self._manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        folders = manifest.folders
        if partitions is not None:
            requested = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in requested
            ]
        reader = (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(schema)
        )
        paths = [f"{self._data}/{folder}" for folder in folders]
        return reader.option("basePath", self._data).load(paths).select(*schema.names)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        values = rows.select(self.partition).distinct()
        return [value for (value,) in values.select(values[0].cast("string")).collect()]

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> StoredTable:
        """Overwrite the entire table with ``rows``."""
        return self._commit(rows, batch_id, lambda old, new: new)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> StoredTable:
        """Append ``rows`` atomically."""
        return self._commit(rows, batch_id, lambda old, new: old + new)

    def replace_partitions(
        self, rows: DataFrame, batch_id: int | None = None
    ) -> StoredTable:
        """Overwrite the partitions present in ``rows``, leaving the others untouched."""

        def merge_folders(old: list[str], new: list[str]) -> list[str]:
            rewritten = {_parse_partition_value(folder) for folder in new}
            return [
                folder
                for folder in old
                if _parse_partition_value(folder) not in rewritten
            ] + new

        if self.partition is None:
            raise ValueError(f"the table at {self.path} is not partitioned")
        return self._commit(rows, batch_id, merge_folders)

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _manifests(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_manifests")

    def _manifest(self) -> _Manifest:
        folder = self._manifests
        manifest_files = [name for name in folder.names() if name.endswith(".json")]
        if not manifest_files:
            return _Manifest()
        return _Manifest(**json.loads(folder.read_text(manifest_files[-1])))

    def _commit(
        self,
        rows: DataFrame,
        batch_id: int | None,
        merge_folders: Callable[[list[str], list[str]], list[str]],
    ) -> StoredTable:
        current = self._manifest()
        if current.version and current.partition != self.partition:
            raise ValueError(
                f"{self.path} is divided by {current.partition}, not {self.partition}"
            )
        if batch_id is not None and batch_id <= current.last_batch:
            return self
        version = current.version + 1
        new_folders = self._write(rows, f"commit={version:08d}-{uuid.uuid4().hex[:8]}")
        manifest = _Manifest(
            version=version,
            schema=rows.schema.jsonValue(),
            partition=self.partition,
            folders=merge_folders(current.folders, new_folders),
            last_batch=current.last_batch if batch_id is None else batch_id,
        )
        self._publish(manifest)
        return self

    def _publish(self, manifest: _Manifest) -> None:
        self._manifests.publish_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )

    def _write(self, rows: DataFrame, commit_dir: str) -> list[str]:
        target = f"{self._data}/{commit_dir}"
        with _with_concurrent_writers(rows, self.open_files) as df:
            df.write.save(
                target, self.file_format, partitionBy=self.partition, **self.options
            )
        if self.partition is None:
            return [commit_dir]
        names = Folder(self.spark, target).names()
        return [
            f"{commit_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition}=")
        ]


@dataclass(frozen=True)
class ExpiringTable(StoredTable):
    """A table that expires old versions so that streaming writes do not accumulate stale files.

    Files written by this instance are deleted once its last ``kept_versions`` versions no longer
    reference them, so readers must finish within that many commits. Files from earlier runs are
    never deleted.
    """

    kept_versions: int = 2
    _own_versions: list[_Manifest] = field(default_factory=list, init=False, repr=False)
    _own_folders: set[str] = field(default_factory=set, init=False, repr=False)

    def _write(self, rows: DataFrame, commit_dir: str) -> list[str]:
        new_folders = super()._write(rows, commit_dir)
        self._own_folders.update([commit_dir, *new_folders])
        return new_folders

    def _publish(self, manifest: _Manifest) -> None:
        super()._publish(manifest)
        self._own_versions.append(manifest)
        while len(self._own_versions) > max(self.kept_versions, 1):
            self._manifests.discard(_manifest_name(self._own_versions.pop(0).version))
        referenced = {
            folder for version in self._own_versions for folder in version.folders
        }
        commit_dirs = {folder.partition("/")[0] for folder in referenced}
        data_dir = Folder(self.spark, self._data)
        for folder in self._own_folders - referenced - commit_dirs:
            data_dir.discard(folder)
            self._own_folders.remove(folder)
