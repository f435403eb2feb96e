"""Directory operations and small-file I/O for any Hadoop-compatible file system."""

import json
import posixpath
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str
    size: int

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _iter_entries(
    spark: SparkSession, path: str, hidden: bool = False
) -> Iterator[FileEntry]:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        entry = FileEntry(status.getPath().toString(), status.getLen())
        if hidden or not entry.name.startswith(("_", ".")):
            yield entry


def list_entries(
    spark: SparkSession, path: str, hidden: bool = False
) -> list[FileEntry]:
    """List a directory's entries, sorted by name.

    A file path returns that file's entry, and a missing path returns an empty list.
    """
    return sorted(_iter_entries(spark, path, hidden))


def get_any_entry(spark: SparkSession, path: str) -> FileEntry | None:
    """Return an arbitrary non-hidden entry, or ``None`` if there is none.

    Cheaper than :func:`list_entries` for directories with many part files.
    """
    return next(_iter_entries(spark, path), None)


def can_move(spark: SparkSession, source: str, target: str) -> bool:
    """Return whether the target is on the source's file system and does not exist yet."""
    (source_fs, _), (target_fs, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    return source_fs.getUri().equals(target_fs.getUri()) and not target_fs.exists(
        target_path
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist, but its parent directory must."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. The path must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by :func:`make_temporary_folder`, raising for any other path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.cancelDeleteOnExit(hadoop_path):
        raise ValueError(f"{path} is not a temporary folder of this application")
    fs.delete(hadoop_path, True)


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Atomically create a single-line JSON file by writing a temporary file and renaming it."""
    parent_dir, name = posixpath.split(path)
    temp_path = f"{parent_dir}/_{name}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(record) + "\n", "utf-8"))
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any]:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def get_parquet_column_type(spark: SparkSession, path: str, column: str) -> str:
    """Return a column's type from the Parquet footer, such as ``optional int32 t_dat (DATE)``.

    This also works for types that Spark's schema inference does not support.
    """
    _, hadoop_path = _get_filesystem_and_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        schema = reader.getFileMetaData().getSchema()
        return schema.getType(schema.getFieldIndex(column)).toString()
    finally:
        reader.close()
