"""A versioned Parquet table for streaming upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.operators.frames import create_empty_df
from tillstar.sources import files
from tillstar.sources.tables import store

_VERSION_COLUMN = "_version"


class UpsertTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``merge`` reduces rows to one per key and must be commutative and associative. Each version is
    a delta holding one batch's merged rows, except that a full snapshot is written after every
    ``max_changes`` deltas. Reads merge the latest snapshot with all subsequent deltas.

    Versions are stored in a ring buffer of folders and expire by being overwritten. Readers have
    a grace period of at least ``grace`` further batches to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        max_changes: int = 20,
        grace: int = 10,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._max_changes = max_changes
        # Reserve slots for a snapshot, its deltas, the in-progress write and the grace period.
        self._slots = max_changes + 2 + grace

    def read(self, before_batch: float = float("inf")) -> DataFrame:
        """Read the current rows, or those preceding the latest batch if given its id.

        Uncommitted versions are ignored.
        """
        folders = self._current_folders(before=before_batch + 1)
        df = self._scan(folders)
        return self._merge(df) if len(folders) > 1 else df

    def initialize(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot unless the table already has a committed version."""
        if not self._current_folders():
            self._write(build_initial_df(), version=0)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the next batch. A retried batch overwrites its earlier attempt."""
        self._write(df, version=batch_id + 1)

    def _write(self, df: DataFrame, version: int) -> None:
        df = df.to(self._schema)
        folder = f"{self._path}/{version % self._slots}"
        prior_folders = self._current_folders(before=version)
        is_snapshot = not 0 < len(prior_folders) <= self._max_changes
        store(
            self._merge(
                df.unionByName(self._scan(prior_folders)) if is_snapshot else df
            ),
            folder,
        )
        commit = {"version": version, "is_snapshot": is_snapshot}
        files.write_record(self._spark, f"{folder}/{_VERSION_COLUMN}", commit)

    def _current_folders(self, before: float = float("inf")) -> list[str]:
        commits = {
            folder.path: files.read_json_record(
                self._spark, f"{folder.path}/{_VERSION_COLUMN}"
            )
            for folder in files.list_entries(self._spark, self._path)
            if files.exists(self._spark, f"{folder.path}/{_VERSION_COLUMN}")
        }
        prior_commits = {
            path: commit
            for path, commit in commits.items()
            if commit["version"] < before
        }
        snapshot_version = max(
            (c["version"] for c in prior_commits.values() if c["is_snapshot"]),
            default=0,
        )
        return [
            path
            for path, commit in prior_commits.items()
            if commit["version"] >= snapshot_version
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)
