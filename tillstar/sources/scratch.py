"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import is_single_process
from tillstar.sources import files

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")
_local_folder_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    A local session with no checkpoint directory uses a temporary folder, removed on process exit.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    with _local_folder_lock:
        return f"file:{Path(_get_local_folder().name).resolve()}"


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillstar-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tillstar-{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder in the shared folder and return its path.

    It is removed when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = new_scratch_path(spark, "step")
    files.make_temporary_folder(spark, folder)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove scratch folders created in this context on exit. Results must be written elsewhere."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.remove_temporary_folder(spark, folder)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a folder from :func:`create_scratch_folder` and read them back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it gives Spark
    accurate size statistics for join planning and allows column pruning downstream.
    """
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder, mode="append", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
