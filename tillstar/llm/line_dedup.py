"""Corpus-wide deduplication of passages of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import (
    WORD_PATTERN,
    document_key,
    index_range,
    let,
    text_or_empty,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.sieve import sparse_left_join
from tillstar.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start:int,end:int>>"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every window of ``window_size`` consecutive lines that duplicates an earlier one.

    Lines are split on line feeds and compared exactly. Windows are ordered by ``doc_id``, nulls
    last, then by line number. All-blank windows are ignored, and texts shorter than a window are
    unchanged. Rows with the same id and text are treated as one document and get the same result.

    Each output row has the ``doc_id``, the remaining ``text`` (empty for null), the original number
    of ``lines``, the number of ``removed_lines`` and the ``removed`` line spans (zero-based, end
    exclusive).
    """
    keyed = docs.select(document_key(), text_or_empty().alias("text"))
    removals = materialize(
        _merge(_find_duplicate_windows(keyed, window_size), window_size)
    )
    removed = F.coalesce("removed", F.array().cast(_SPANS_TYPE)).alias("removed")
    joined = sparse_left_join(keyed, removals, "key").select(
        "key.doc_id", _split_lines().alias("lines"), removed
    )
    removed_count = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return joined.select(
        "doc_id",
        F.array_join(
            _lines_outside_spans(F.col("lines"), F.col("removed")), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("lines"),
        removed_count.cast("long").alias("removed_lines"),
        "removed",
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_line_windows(lines: Column, window_size: int) -> Column:
    """Return each window's start ``line`` and hash; 128 bits avoid collisions among trillions."""

    def build_hash_struct(line: Column, window_text: Column) -> Column:
        return F.struct(
            line.alias("line"),
            F.xxhash64(window_text).alias("high"),
            F.xxhash64(F.lit(window_size), window_text).alias("low"),
            window_text.rlike(WORD_PATTERN).alias("has_words"),
        )

    def hash_window(line: Column) -> Column:
        window_text = F.concat_ws(
            "\n", *(lines[line + offset] for offset in range(window_size))
        )
        return let(window_text, lambda text: build_hash_struct(line, text))

    return F.transform(index_range(F.size(lines) - window_size + 1), hash_window)


def _find_duplicate_windows(keyed: DataFrame, window_size: int) -> DataFrame:
    """Return the document ``key`` and start ``line`` of each window except first occurrences."""
    windows = keyed.select(
        "key",
        F.inline(
            let(_split_lines(), lambda lines: _hash_line_windows(lines, window_size))
        ),
    )
    windows = materialize(windows.where("has_words").drop("has_words"))
    position = F.struct("key", "line")
    hash_groups = windows.groupBy("high", "low").agg(
        F.min(position).alias("first"), F.count("*").alias("seen")
    )
    repeated_hashes = materialize(hash_groups.where(F.col("seen") > 1).drop("seen"))
    duplicates = lookup_join(windows, repeated_hashes, "high", "low").where(
        position != F.col("first")
    )
    return duplicates.select("key", "line")


def _merge(duplicates: DataFrame, window_size: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    starts = F.col("starts")

    def is_span_boundary(line: Column, neighbour_index: Column) -> Column:
        return F.coalesce(
            F.abs(F.get(starts, neighbour_index) - line) > window_size, F.lit(True)
        )

    spans = F.zip_with(
        F.filter(starts, lambda line, i: is_span_boundary(line, i - 1)),
        F.filter(starts, lambda line, i: is_span_boundary(line, i + 1)),
        lambda first, last: F.struct(
            first.alias("start"), (last + window_size).alias("end")
        ),
    )
    starts_by_doc = duplicates.groupBy("key").agg(
        F.sort_array(F.collect_list("line")).alias("starts")
    )
    return starts_by_doc.select("key", spans.alias("removed"))


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span, using a boolean mask to run in linear time."""

    def build_span_mask(span: Column, i: Column) -> Column:
        gap = span.start - F.coalesce(F.get(spans, i - 1).end, F.lit(0))
        covered = F.array_repeat(F.lit(True), span.end - span.start)
        return F.concat(F.array_repeat(F.lit(False), gap), covered)

    return let(
        F.flatten(F.transform(spans, build_span_mask)),
        lambda mask: F.filter(lines, lambda _, i: ~F.get(mask, i).eqNullSafe(True)),
    )
