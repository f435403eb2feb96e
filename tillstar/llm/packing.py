"""Pack tokenised documents into training sequences with little padding and few splits.

Documents are split into chunks no longer than one sequence. The histogram of chunk lengths, whose
size depends only on the capacity, is solved as a cutting-stock problem. Chunks of each length are
then ranked and assigned to the slots that the selected patterns reserve for that length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    SMALL_ARROW_BATCH_CONF,
    to_bytes_and_offsets,
    from_bytes,
    release_memory,
    sliding_windows,
)
from tillstar.llm.columns import integer_divide, text_or_empty
from tillstar.llm.cutting_stock import plan_patterns
from tillstar.llm.joins import disable_broadcast
from tillstar.llm.offsets import with_offsets
from tillstar.llm.tokens import ID_TYPE, WordwiseEncoder
from tillstar.operators.sieve import split_by_possible_match
from tillstar.session import preferring
from tillstar.sources.scratch import materialize

# Lengths are rounded up into at most this many buckets, one per row of the linear program.
LENGTH_CLASSES = 256

_ID_BYTES = ID_TYPE.itemsize
_PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "chunk",
]
# Chunks that tie on these columns are indistinguishable, so reruns produce the same pieces.
_SHUFFLE_SORT_COLUMNS = ["draw", "doc_id", "start"]


class PackingResult(NamedTuple):
    """The ``pieces`` of all sequences and the materialized ``chunks`` that hold their token ids.

    A piece covers ``length`` tokens from position ``start`` in a document of ``doc_tokens`` tokens.
    It is placed at ``offset`` in sequence ``sequence_id``; both are zero-based with no gaps.
    ``ids_crc32`` is the checksum of its token ids as little-endian 32-bit integers.
    """

    pieces: DataFrame
    chunks: DataFrame
    capacity: int

    def sequences(self, padding_id: int = 0) -> DataFrame:
        """Return each sequence's ``ids``, padded to capacity unless its length is a power of two."""
        joined = self.pieces.join(
            disable_broadcast(self.chunks.select("chunk", "ids")), "chunk"
        )
        part = F.struct("offset", _slice_piece_ids(self.capacity).alias("ids"))
        grouped = joined.groupBy("sequence_id").agg(
            F.sum("length").alias("tokens"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        num_tokens = F.col("tokens")
        padded_length = F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(
            self.capacity
        )
        concatenated = F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        ids = F.rpad(
            concatenated,
            (padded_length * _ID_BYTES).cast("int"),
            F.lit(_token_id_to_bytes(padding_id)),
        )
        return grouped.select("sequence_id", num_tokens, ids.alias("ids"))


def pack(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
) -> PackingResult:
    """Tokenise each row with a :func:`read_tokenizer` definition, append ``eos_id`` and pack it.

    Every token belongs to exactly one piece. Patterns whose padding fraction would exceed
    ``max_padding`` are skipped; their chunks are concatenated and split at sequence boundaries. A
    null or empty text yields only ``eos_id``. Rows with null or duplicate ids are packed as usual.
    """
    chunks = _tokenize_documents(docs, tokenizer, eos_id, capacity).withColumns(
        {
            "length": integer_divide(F.octet_length("ids"), _ID_BYTES),
            "ids_crc32": F.crc32("ids"),
            "chunk": F.monotonically_increasing_id(),
        }
    )
    with preferring(docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        chunks = materialize(chunks, compression="zstd")
    bucket_width = -(-capacity // LENGTH_CLASSES)
    scaled_capacity = capacity // bucket_width
    bucketed = chunks.drop("ids").withColumns(
        {
            "size": F.least(
                integer_divide(F.col("length") + bucket_width - 1, bucket_width),
                F.lit(scaled_capacity),
            ),
            "draw": F.xxhash64("doc_id", "start", "doc_tokens", "ids_crc32"),
        }
    )
    placements, num_sequences = _plan_placements(
        bucketed, scaled_capacity, capacity * (1 - max_padding)
    )
    ranked = with_offsets(bucketed, "size", _SHUFFLE_SORT_COLUMNS, F.lit(1), "rank")
    rank_offset = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("size") == F.col("for_size"))
        & (rank_offset >= 0)
        & (rank_offset < F.col("ranks"))
    )
    sequence_id = F.col("first_sequence") + integer_divide(
        rank_offset, F.col("per_sequence")
    )
    assigned = ranked.join(F.broadcast(placements), join_condition, "left")
    assigned = materialize(
        assigned.select(*bucketed.columns, sequence_id.alias("sequence_id"))
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        *_SHUFFLE_SORT_COLUMNS, "chunk"
    )
    offset = F.sum("length").over(sequence_window) - F.col("length")
    packed = assigned.where(F.isnotnull("sequence_id")).withColumn("offset", offset)
    remainder = _pack_remaining_chunks(
        assigned.where(F.isnull("sequence_id")), chunks, num_sequences, capacity
    )
    return PackingResult(
        packed.select(*_PIECE_COLUMNS).union(remainder.select(*_PIECE_COLUMNS)),
        chunks,
        capacity,
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return np.array(token_id, ID_TYPE).tobytes()


def _slice_piece_ids(capacity: int) -> Column:
    start_byte = F.col("start") % capacity * _ID_BYTES + 1
    num_bytes = F.col("length") * _ID_BYTES
    return F.substring("ids", start_byte.cast("int"), num_bytes.cast("int"))


def _tokenize_documents(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document into chunks of ``capacity`` ids; the last chunk may be shorter."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in WordwiseEncoder(tokenizer).encode(batches):
            yield _split_into_chunks(encoded, eos_id, capacity)
        release_memory()

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, start long, doc_tokens long, ids binary"
    )


def _split_into_chunks(
    encoded: pa.RecordBatch, eos_id: int, capacity: int
) -> pa.RecordBatch:
    eos, separator = (
        pa.scalar(value, pa.large_binary())
        for value in (_token_id_to_bytes(eos_id), b"")
    )
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(encoded["ids"], eos, separator)
    )
    offsets //= _ID_BYTES
    spans, chunk_offsets = sliding_windows(offsets, capacity, capacity)
    row_indices = np.repeat(np.arange(len(encoded)), np.diff(chunk_offsets))
    ids = from_bytes(data, np.r_[0, spans[:, 1]] * _ID_BYTES, pa.large_binary())
    return pa.record_batch(
        {
            "doc_id": encoded["doc_id"].take(row_indices),
            "start": spans[:, 0] - offsets[row_indices],
            "doc_tokens": np.diff(offsets)[row_indices],
            "ids": ids.cast(pa.binary()),
        }
    )


def _plan_placements(
    bucketed: DataFrame, scaled_capacity: int, min_tokens: float
) -> tuple[DataFrame, int]:
    """Return the chunk rank range for each pattern and size, and the total number of sequences.

    There is one row per size in each pattern, and the pattern count scales with the number of sizes.
    """
    histogram = sorted(
        bucketed.groupBy("size").agg(F.count("*"), F.sum("length")).collect()
    )
    sizes, demand, token_counts = np.array(histogram, np.int64).reshape(-1, 3).T
    placements = []
    next_rank = np.zeros_like(demand)
    num_sequences = 0
    for pattern, num_bins in plan_patterns(sizes, demand, scaled_capacity):
        if pattern @ (token_counts / demand) >= min_tokens:
            for i in np.flatnonzero(pattern):
                placements.append(
                    (
                        sizes[i],
                        next_rank[i],
                        pattern[i] * num_bins,
                        pattern[i],
                        num_sequences,
                    )
                )
            next_rank += pattern * num_bins
            num_sequences += num_bins
    names = ["for_size", "first_rank", "ranks", "per_sequence", "first_sequence"]
    table = pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(names)).T), names=names
    )
    return bucketed.sparkSession.createDataFrame(table), num_sequences


def _pack_remaining_chunks(
    unassigned: DataFrame, chunks: DataFrame, first_sequence_id: int, capacity: int
) -> DataFrame:
    """Pack chunks not assigned to a pattern into new sequences, splitting each at most once."""
    single_group = unassigned.withColumn("all", F.lit(0))
    chunk_offsets = with_offsets(
        single_group, "all", _SHUFFLE_SORT_COLUMNS, F.col("length"), "at"
    )
    candidates, _ = split_by_possible_match(
        chunks.select("chunk", "ids"), unassigned, "chunk"
    )
    chunk_start = F.col("at")
    chunk_end = F.col("at") + F.col("length")
    sequence_indices = F.sequence(
        integer_divide(chunk_start, capacity), integer_divide(chunk_end - 1, capacity)
    )
    sequence_start = F.col("number") * capacity
    piece_start = F.greatest(chunk_start, sequence_start)
    pieces = chunk_offsets.join(disable_broadcast(candidates), "chunk").withColumn(
        "number", F.explode(sequence_indices)
    )
    return pieces.withColumns(
        {
            "start": F.col("start") + piece_start - chunk_start,
            "length": F.least(chunk_end, sequence_start + capacity) - piece_start,
            "sequence_id": first_sequence_id + F.col("number"),
            "offset": piece_start - sequence_start,
        }
    ).withColumn("ids_crc32", F.crc32(_slice_piece_ids(capacity)))
