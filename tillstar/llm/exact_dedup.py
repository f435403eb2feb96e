"""Streaming exact deduplication of Parquet files, with state that never expires.

Two streams share an output directory, and both resume from their checkpoints:

* :func:`start_digest_stream` reads each text once and records its id, digest and *locator* (file
  path and row index). Source files must not be moved.
* :func:`start_match_stream` stores the id and locator of each digest's first document in RocksDB.
  When a digest repeats, it fetches both texts, compares them in full and writes the result to a
  ledger. The state is an aggregate, so heavily duplicated texts are combined before the shuffle.

Texts are equal if they are identical after ASCII lowercasing; null is treated as empty.
"""

import re
from collections.abc import Callable
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType
from pyspark.sql.streaming import StreamingQuery

from tillstar.llm.columns import lower_ascii, text_or_empty, with_positional_names
from tillstar.llm.joins import skew_aware_lookup, disable_broadcast
from tillstar.operators.joins import lookup_join
from tillstar.operators.sieve import split_by_possible_match
from tillstar.schemas import struct
from tillstar.session import preferring
from tillstar.sources import files
from tillstar.sources.scratch import materialize, create_scratch_folder
from tillstar.sources.tables import read_if_present, store
from tillstar.streaming.runner import read_file_stream, start, start_foreach_batch

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An executor holds one state store per partition, and each would preallocate unused megabytes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_LOCATOR_SCHEMA = struct(file=StringType(), row=LongType())
_CONTENT_SCHEMA = struct(doc_id=LongType(), text=StringType())
_DIGEST_SCHEMA = struct(doc_id=LongType(), digest=BinaryType(), locator=_LOCATOR_SCHEMA)
# ``variant`` holds the normalised text on a hash collision with the digest's first document.
_LEDGER_SCHEMA = struct(
    *_DIGEST_SCHEMA,
    first_id=LongType(),
    first_locator=_LOCATOR_SCHEMA,
    variant=StringType(),
)

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def start_digest_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    every: str | None = None,
    digest: Digest = sha256,
) -> StreamingQuery:
    """Start a stream that writes the digest and locator of every document under ``source``."""
    docs = read_file_stream(spark, source, _CONTENT_SCHEMA)
    digests = docs.select(
        "doc_id", digest(_normalised_text()).alias("digest"), _locator(docs)
    )
    files.make_folder(spark, _digest_table_path(output_dir))
    writer = digests.writeStream.format("parquet").option(
        "path", _digest_table_path(output_dir)
    )
    return start(writer, f"{output_dir}/digests", every)


def start_match_stream(
    spark: SparkSession,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that matches new digests against all earlier ones and writes the ledger."""
    digests = read_file_stream(
        spark, _digest_table_path(output_dir), _DIGEST_SCHEMA, files_per_batch
    )
    # current_timestamp() is fixed per micro-batch, so later batches never replace a first document.
    timestamped = digests.withColumn("arrived", F.current_timestamp())
    state = timestamped.groupBy("digest").agg(
        F.min(F.struct("arrived", "locator", "doc_id")).alias("first")
    )

    def write_ledger_batch(batch: DataFrame, batch_id: int) -> None:
        store(
            _verify_digest_matches(materialize(batch)),
            f"{output_dir}/ledger/batch={batch_id}",
        )

    # Each micro-batch contains its new rows plus the state row for each of their digests.
    digests_with_state = digests.unionByName(state, allowMissingColumns=True)
    with preferring(spark, _ROCKSDB_STATE_CONF):
        return start_foreach_batch(
            digests_with_state, write_ledger_batch, output_dir, every
        )


def read_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every document processed so far, with a ``kept`` flag for the row to retain.

    Each duplicate group keeps exactly one row: the one with the largest id (``keep_id``), with null
    ids sorting lowest. Repeated rows all count towards ``group_size``. ``first_id`` identifies the
    first document seen with the ``digest`` and is never changed by later batches.
    """
    ledger = read_if_present(spark, f"{output_dir}/ledger", _LEDGER_SCHEMA)
    members = ledger.withColumn("group", F.struct("first_locator", "variant"))
    row_key = F.struct("doc_id", "locator")
    groups = members.groupBy("group").agg(
        F.max(row_key).alias("keep"), F.count("*").alias("size")
    )
    joined = lookup_join(
        members, materialize(groups.where(F.col("size") > 1)), "group", how="left"
    )
    keep_key = F.coalesce("keep", row_key)
    return joined.select(
        "doc_id",
        keep_key.doc_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (keep_key.locator == F.col("locator")).alias("kept"),
        "digest",
        "first_id",
        "locator",
    )


def backfill(
    spark: SparkSession, source: str, output_dir: str, num_batches: int = 3
) -> DataFrame:
    """Process existing ``source`` files in about ``num_batches`` batches and return the decisions."""
    start_digest_stream(spark, source, output_dir).awaitTermination()
    num_files = len(files.list_entries(spark, _digest_table_path(output_dir)))
    start_match_stream(
        spark, output_dir, files_per_batch=ceil(num_files / num_batches)
    ).awaitTermination()
    return read_decisions(spark, output_dir)


def filter_kept_rows(source_df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop rows marked as duplicates. ``source_df`` must be a direct read of the streamed files."""
    duplicates = materialize(decisions.where(~F.col("kept")).select("locator"))
    keyed = source_df.select(F.struct("*").alias("row"), _locator(source_df))
    candidates, unmatched = split_by_possible_match(keyed, duplicates, "locator")
    return unmatched.unionByName(candidates.join(duplicates, "locator", "anti")).select(
        "row.*"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet, stream it, and deduplicate with :func:`filter_kept_rows`."""
    spark = docs.sparkSession
    renamed = with_positional_names(docs, "doc_id", "text")
    staging_dir = create_scratch_folder(spark)
    renamed.write.parquet(staging_dir, mode="append")
    decisions = backfill(spark, staging_dir, create_scratch_folder(spark))
    return filter_kept_rows(
        spark.read.schema(renamed.schema).parquet(staging_dir), decisions
    ).toDF(*docs.columns)


def _digest_table_path(output_dir: str) -> str:
    return f"{output_dir}/digests/rows"


def _normalised_text() -> Column:
    return lower_ascii(text_or_empty())


def _locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return F.struct(
        metadata.file_path.alias("file"), metadata.row_index.alias("row")
    ).alias("locator")


def _verify_digest_matches(batch: DataFrame) -> DataFrame:
    """Build a batch's ledger rows, checking each digest match against the first document's text."""
    first_docs = batch.where(F.isnotnull("first")).select(
        "digest",
        F.col("first.doc_id").alias("first_id"),
        F.col("first.locator").alias("first_locator"),
    )
    joined = materialize(
        lookup_join(batch.where(F.isnull("first")).drop("first"), first_docs, "digest")
    )
    is_candidate = F.col("locator") != F.col("first_locator")
    candidates = joined.where(is_candidate)
    texts = _fetch_texts(
        candidates.select(
            F.explode(F.array("locator", "first_locator")).alias("locator")
        )
    )
    with_text = candidates.join(disable_broadcast(texts), "locator", "left")
    first_texts = texts.toDF("first_locator", "first_text")
    text_pairs = skew_aware_lookup(
        with_text, first_texts, "first_locator", probe=candidates
    )
    is_missing = F.isnull("text") | F.isnull("first_text")
    variant = F.when(
        is_missing, F.raise_error("a source file has changed since it was read")
    ).when(F.col("text") != F.col("first_text"), F.col("text"))
    verified = text_pairs.withColumn("variant", variant).select(*_LEDGER_SCHEMA.names)
    return verified.unionByName(joined.where(~is_candidate), allowMissingColumns=True)


def _fetch_texts(locators: DataFrame) -> DataFrame:
    """Fetch the normalised ``text`` for each ``locator``, reading only the referenced files.

    As in any scan, only file paths are collected to the driver, never document rows.
    """
    file_uris = locators.select("locator.file").distinct().collect()
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for (uri,) in file_uris]
    source_df = locators.sparkSession.read.schema(_CONTENT_SCHEMA).parquet(*paths)
    candidates, _ = split_by_possible_match(
        source_df.select(_locator(source_df), "text"), locators, "locator"
    )
    return materialize(candidates.select("locator", _normalised_text().alias("text")))
