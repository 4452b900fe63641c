"""A Parquet table that merges batches incrementally with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.joins import join_lookup
from geneweft.sources import files
from geneweft.sources.scratch import materialize

# Compaction thresholds: the number of deltas, and their total size relative to the snapshot.
MAX_CHANGE_FOLDERS = 16
MAX_CHANGE_RATIO = 0.5

_FILE_COLUMNS = ("file_name", "file_path")


@dataclass(frozen=True)
class IngestResult:
    """The result of ingesting a batch of files. Truthy if any new file was merged."""

    n_merged: int
    # The ``(file_name, file_path)`` of files that had already been merged.
    skipped: DataFrame

    def __bool__(self) -> bool:
        return self.n_merged > 0


@dataclass(frozen=True)
class MergeTable:
    """Versioned Parquet directories: a ``full`` snapshot followed by ``change`` deltas.

    ``merge`` reduces any rows of the table to one row per key, and must be associative and
    commutative. Each batch therefore only has to write its own merged rows, and the table is
    compacted into a new snapshot only when enough deltas have accumulated.

    Each directory is committed with a single rename, so an interrupted merge leaves the table
    unchanged. Concurrent writers are not supported. See ``superseded`` and ``expire_own_copies``
    for cleaning up old versions.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    _publisher: files.Publisher = field(
        default_factory=files.Publisher, init=False, repr=False
    )

    def read(self) -> DataFrame:
        """Return the current rows, one per key."""
        active_dirs = self._live()
        if not active_dirs:
            raise FileNotFoundError(f"nothing has been merged into {self.path} yet")
        df = self._read(active_dirs, "rows")
        return df if len(active_dirs) == 1 else self.merge(df)

    def applied_files(self) -> DataFrame:
        """Return the ``(file_name, file_path)`` of every file ingested by ``apply_files``."""
        manifest_paths = (
            files.join_path(self.path, name, "files") for name in self._live()
        )
        return self.spark.read.schema("file_name string, file_path string").parquet(
            *manifest_paths
        )

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need, for use by a retention policy."""
        active_dirs = self._live()
        return [
            files.join_path(self.path, name)
            for name in self._folders()
            if name not in active_dirs
        ]

    def expire_own_copies(self) -> None:
        """Delete superseded directories written by this instance, to limit a stream's storage use.

        The previous snapshot and its deltas are retained for in-flight readers.
        """
        superseded_paths = self.superseded()
        prev_snapshot_idx = max(
            (i for i, path in enumerate(superseded_paths) if path.endswith("-full")),
            default=0,
        )
        self._publisher.withdraw(self.spark, superseded_paths[:prev_snapshot_idx])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Merge a micro-batch unless it is a replay; return whether it was merged."""
        if batch_id < self._next_number():
            return False
        self._commit(batch_id, batch_df)
        return True

    def apply_files(
        self, delivery: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> IngestResult:
        """Merge the rows of ``delivery`` whose source files have not been ingested yet.

        A file is identified by ``file_name`` and ``file_path``, or by name alone if it was merged
        without a path. ``transform`` converts input rows to table rows. The file manifest is
        stored in the same directory as the rows, so both are committed atomically.
        """
        if "file_path" not in delivery.columns:
            delivery = delivery.withColumn("file_path", F.lit(None).cast("string"))
        input_files_df = new_files_df = materialize(
            delivery.select(*_FILE_COLUMNS).distinct()
        )
        if self._live():
            join_condition = F.expr(
                "file_name = name AND (path IS NULL OR file_path = path)"
            )
            new_files_df = input_files_df.join(
                self.applied_files().toDF("name", "path"), join_condition, "left_anti"
            )
            new_files_df = materialize(new_files_df)
        result = IngestResult(
            new_files_df.count(), input_files_df.subtract(new_files_df)
        )
        if result:
            file_key = F.struct(*_FILE_COLUMNS).alias("_file")
            new_rows_df = join_lookup(
                delivery.select("*", file_key),
                new_files_df.select(file_key),
                "_file",
                "left_semi",
            )
            self._commit(
                self._next_number(),
                transform(new_rows_df.drop("_file", "file_path")),
                new_files_df,
            )
        return result

    def _commit(
        self, version: int, df: DataFrame, manifest_df: DataFrame | None = None
    ) -> None:
        active_dirs = self._live()
        is_snapshot = not active_dirs or self._changes_have_piled_up(active_dirs)
        if is_snapshot and active_dirs:
            df = df.unionByName(self._read(active_dirs, "rows"))
            if manifest_df is not None:
                manifest_df = manifest_df.unionByName(self.applied_files())
        version_path = files.join_path(
            self.path, f"{version:010d}-{'full' if is_snapshot else 'change'}"
        )
        with self._publisher.publishing(self.spark, version_path) as staging_path:
            self.merge(df).write.parquet(files.join_path(staging_path, "rows"))
            if manifest_df is not None:
                manifest_df.write.parquet(files.join_path(staging_path, "files"))

    def _changes_have_piled_up(self, active_dirs: list[str]) -> bool:
        snapshot_size, *delta_sizes = (
            files.size_in_bytes(self.spark, files.join_path(self.path, n))
            for n in active_dirs
        )
        return (
            len(delta_sizes) >= MAX_CHANGE_FOLDERS
            or sum(delta_sizes) > MAX_CHANGE_RATIO * snapshot_size
        )

    def _folders(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [name for name in names if name.endswith(("-full", "-change"))]

    def _live(self) -> list[str]:
        version_dirs = self._folders()
        latest_snapshot_idx = max(
            (i for i, n in enumerate(version_dirs) if n.endswith("-full")), default=0
        )
        return version_dirs[latest_snapshot_idx:]

    def _next_number(self) -> int:
        version_dirs = self._folders()
        return int(version_dirs[-1].split("-")[0]) + 1 if version_dirs else 0

    def _read(self, version_dirs: list[str], subdir: str) -> DataFrame:
        return self.spark.read.parquet(
            *(files.join_path(self.path, name, subdir) for name in version_dirs)
        )
