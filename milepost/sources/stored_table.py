"""A versioned Parquet table with atomic, idempotent commits that tolerate job retries and partial failures."""

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Container, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.sources.filesystem import StoragePath

_MANIFESTS_FOLDER = "_versions"
_COMPACTION_FACTOR = 4

Transform = Callable[[DataFrame], DataFrame]

# Maps each data folder (relative to the table root) to its partition value, or to None if the table is unpartitioned.
_FolderPartitions = dict[str, int | None]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class VersionedTable:
    """A single-writer table with numbered versions.

    Each commit writes only new folders and then publishes a manifest listing the folders in that
    version. As a result, readers never see a partial commit, a commit can read the table it overwrites,
    and writing an existing version is a no-op, which makes retries idempotent.

    Args:
        partition_by: Non-null integer partition column. Partitions can be read and overwritten individually.
        keep_history: If false, only the last two versions are guaranteed to stay readable, and this instance
            deletes any other files it has written.
        resolve: Merge function that reduces rows to the current records, for tables where later rows
            supersede earlier ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        keep_history: bool = True,
        resolve: Transform = _identity,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._keep_history = keep_history
        self._resolve = resolve
        self._written: set[str] = set()

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest version (strictly below `before`, if given), or None if there is none."""
        names = self._file(_MANIFESTS_FOLDER).names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return max(
            (version for version in versions if before is None or version < before),
            default=None,
        )

    def read(
        self,
        partitions: Container[int] | None = None,
        before: int | None = None,
        only: Transform = _identity,
    ) -> DataFrame:
        """Read the snapshot at `latest_version(before)`, optionally pruned to the given partitions.

        `only` filters rows by key before `resolve` is applied.
        """
        folders = self._folders(self.latest_version(before))
        return self._resolve(
            only(self._rows_in(_folders_in_partitions(folders, partitions)))
        )

    def append(
        self, rows: DataFrame, version: int | None = None, gather: bool = True
    ) -> None:
        """Append the rows as the given version, which defaults to the next one.

        Every 4th, 16th, 64th ... version compacts that many recent versions, in partitions with multiple folders.
        This keeps both the folder count per partition and write amplification logarithmic in the number of versions.

        Args:
            gather: Rebalance by the partition column first. If false, each task writes a file per partition it holds.
        """

        def union_with_compacted(
            folders: _FolderPartitions, new_version: int
        ) -> tuple[DataFrame, list[str]]:
            to_compact = _folders_to_compact(folders, new_version)
            return (
                self._typed(rows).union(self._rows_in(to_compact))
                if to_compact
                else rows
            ), to_compact

        self._commit(union_with_compacted, version, gather)

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partitions: Container[int] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with the rows."""
        self._commit(
            lambda folders, _: (rows, _folders_in_partitions(folders, partitions)),
            version,
        )

    def _commit(
        self,
        prepare: Callable[[_FolderPartitions, int], tuple[DataFrame, list[str]]],
        version: int | None,
        gather: bool = True,
    ) -> None:
        """Commit a new version. `prepare` returns the rows to write and the folders they replace."""
        latest = self.latest_version()
        if version is None:
            version = 0 if latest is None else latest + 1
        elif latest is not None and version <= latest:
            if not self._file(_manifest_path(version)).exists():
                raise ValueError(
                    f"{self._path} is at version {latest} and cannot take the older version {version}"
                )
            return
        old_manifest = self._folders(latest)
        rows, replaced = prepare(old_manifest, version)
        new_manifest = {
            name: old_manifest[name] for name in old_manifest.keys() - replaced
        } | self._write(rows, version, gather)
        self._file(_manifest_path(version)).publish_text(json.dumps(new_manifest))
        self._written.add(_manifest_path(version))
        if not self._keep_history:
            retained_commits = {
                folder.split("/")[0] for folder in old_manifest | new_manifest
            }
            self._remove_written(
                but={*retained_commits, _manifest_path(latest), _manifest_path(version)}
            )

    def _rows_in(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/{folder}" for folder in folders]
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(0).select(*null_cols).limit(0)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[F.col(field.name).cast(field.dataType) for field in self._schema]
        )

    def _write(self, rows: DataFrame, version: int, gather: bool) -> _FolderPartitions:
        commit_dir = f"commit=v{version}-{uuid.uuid4().hex}"
        rows = self._typed(self._resolve(rows))
        if self._partition_by and gather:
            rows = rows.hint("rebalance", self._partition_by)
        rows.write.parquet(f"{self._path}/{commit_dir}", partitionBy=self._partition_by)
        self._written.add(commit_dir)
        if self._partition_by is None:
            return {commit_dir: None}
        prefix = f"{self._partition_by}="
        partition_dirs = [
            name for name in self._file(commit_dir).names() if name.startswith(prefix)
        ]
        return {
            f"{commit_dir}/{name}": int(name.removeprefix(prefix))
            for name in partition_dirs
        }

    def _remove_written(self, but: set[str]) -> None:
        for name in self._written - but:
            self._file(name).remove()
        self._written &= but

    def _folders(self, version: int | None) -> _FolderPartitions:
        return (
            {}
            if version is None
            else json.loads(self._file(_manifest_path(version)).read_text())
        )

    def _file(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._path}/{name}")


def _folders_in_partitions(
    folders: _FolderPartitions, partitions: Container[int] | None
) -> list[str]:
    return [
        name
        for name, partition in folders.items()
        if partitions is None or partition in partitions
    ]


def _folders_to_compact(folders: _FolderPartitions, version: int) -> list[str]:
    span = 1
    while span <= version and (version + 1) % (span * _COMPACTION_FACTOR) == 0:
        span *= _COMPACTION_FACTOR
    recent_folders = [
        name
        for name in folders
        if int(re.match(r"commit=v(-?\d+)", name)[1]) > version - span
    ]
    folders_per_partition = Counter(folders[name] for name in recent_folders)
    return [name for name in recent_folders if folders_per_partition[folders[name]] > 1]


def _manifest_path(version: int | None) -> str:
    return f"{_MANIFESTS_FOLDER}/{version}.json"
