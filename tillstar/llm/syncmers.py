"""Document fingerprinting with closed syncmers (Edgar, 2021), using only Spark SQL functions.

A k-mer is a substring of ``k`` code points. It is a closed syncmer if its first or last s-mer
(substring of length ``s``) has the smallest hash of all its s-mers. Selection depends only on the
k-mer, so a passage yields the same anchors at any position. About 2 in ``k - s + 1`` positions are
anchors, and any shared passage of ``2 * k - s - 1`` code points contains at least one.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import index_range, let, text_or_empty

KMER_LENGTH = 20
SMER_LENGTH = 6
# Anchors are context-independent, so long texts are hashed in segments of this many positions.
SEGMENT_LENGTH = 2**16
# UTF-32 allows constant-time indexing, whereas Spark would scan a string from the start.
_BYTES_PER_CODE_POINT = 4


def anchors(text: Column, k: int = KMER_LENGTH, s: int = SMER_LENGTH) -> Column:
    """Return a text's closed syncmers in order, each with a zero-based ``position`` and a ``hash``.

    A first or last s-mer that ties for the smallest hash qualifies. A text with no syncmers (always
    shorter than ``2 * k - s - 1``) gets one anchor for the whole text. Null is treated as empty.
    """
    if not 0 < s < k:
        raise ValueError(
            "the inner substring must be shorter than the k-mer, and not empty"
        )

    def extract_anchors(code_points: Column) -> Column:
        def scan_segment(start: Column) -> Column:
            segment = F.substring(
                code_points,
                start * _BYTES_PER_CODE_POINT + 1,
                (SEGMENT_LENGTH + k - 1) * _BYTES_PER_CODE_POINT,
            )
            return let(
                segment,
                lambda bound_segment: _segment_anchors(bound_segment, start, k, s),
            )

        starts = F.sequence(
            F.lit(0),
            (F.octet_length(code_points) / _BYTES_PER_CODE_POINT).cast("int"),
            F.lit(SEGMENT_LENGTH),
        )
        fallback = F.array(_anchor(F.lit(0), code_points))
        return let(
            F.flatten(F.transform(starts, scan_segment)),
            lambda syncmers: F.when(F.size(syncmers) > 0, syncmers).otherwise(fallback),
        )

    return let(F.encode(F.coalesce(text, F.lit("")), "UTF-32"), extract_anchors)


def _anchor(position: Column, content: Column) -> Column:
    return F.struct(position.alias("position"), F.xxhash64(content).alias("hash"))


def _segment_anchors(segment: Column, start: Column, k: int, s: int) -> Column:
    last_smer_pos = F.greatest(
        F.octet_length(segment) - s * _BYTES_PER_CODE_POINT + 1, F.lit(1)
    )
    smer_hashes = F.transform(
        F.sequence(F.lit(1), last_smer_pos, F.lit(_BYTES_PER_CODE_POINT)),
        lambda byte_pos: F.xxhash64(
            F.substring(segment, byte_pos, s * _BYTES_PER_CODE_POINT)
        ),
    )
    return F.transform(
        let(smer_hashes, lambda hashes: _closed_syncmer_positions(hashes, k - s)),
        lambda i: _anchor(
            start + i,
            F.substring(
                segment, i * _BYTES_PER_CODE_POINT + 1, k * _BYTES_PER_CODE_POINT
            ),
        ),
    )


def _closed_syncmer_positions(hashes: Column, max_offset: int) -> Column:
    """Return the start of each window of ``max_offset + 1`` hashes with its minimum at either end."""

    def is_closed(i: Column) -> Column:
        first, last = hashes[i], hashes[i + max_offset]

        def is_minimum(boundary_hash: Column) -> Column:
            # Short-circuits at the first smaller hash, usually after a few comparisons.
            comparisons = (
                boundary_hash <= hashes[i + offset] for offset in range(1, max_offset)
            )
            return reduce(and_, comparisons, F.lit(True))

        return F.exists(F.array(F.least(first, last)), is_minimum)

    return F.filter(index_range(F.size(hashes) - max_offset), is_closed)


def fingerprint_documents(
    docs_df: DataFrame, k: int = KMER_LENGTH, s: int = SMER_LENGTH
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`anchors`, and their :func:`digest` as ``fingerprint``.

    Rows are processed independently with no shuffle. Null and duplicate IDs are preserved.
    """
    anchors_df = docs_df.select(
        "doc_id", anchors(text_or_empty(), k, s).alias("anchors")
    )
    return anchors_df.withColumn("fingerprint", digest(F.col("anchors")))


def digest(anchor_array: Column) -> Column:
    """Return the SHA-256 hex digest of an anchor sequence. Identical texts have the same digest."""
    return F.sha2(F.array_join(anchor_array.hash.cast("array<string>"), ","), 256)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' distinct anchor hashes, from 0 to 1."""
    intersection = F.array_intersect(left.hash, right.hash)
    union = F.array_union(left.hash, right.hash)
    return F.size(intersection) / F.size(union)


def matching_positions(left: Column, right: Column) -> Column:
    """Return the ``left`` and ``right`` positions of shared anchors, sorted by ``left``.

    All matches within a shared passage have the same position offset. A repeated anchor yields one
    match, pairing its last occurrence on the left with its first on the right.
    """

    def tag_with_side(anchor_array: Column, side: int) -> Column:
        return F.transform(
            anchor_array,
            lambda anchor: F.struct(
                anchor.hash.alias("hash"),
                F.lit(side).alias("side"),
                anchor.position.alias("position"),
            ),
        )

    def find_matches(merged: Column) -> Column:
        def is_match(i: Column) -> Column:
            current, following = merged[i], merged[i + 1]
            return (current.hash == following.hash) & (current.side < following.side)

        def to_position_pair(i: Column) -> Column:
            current, following = merged[i], merged[i + 1]
            return F.struct(
                current.position.alias("left"), following.position.alias("right")
            )

        return F.sort_array(
            F.transform(
                F.filter(index_range(F.size(merged) - 1), is_match), to_position_pair
            )
        )

    return let(
        F.sort_array(F.concat(tag_with_side(left, 0), tag_with_side(right, 1))),
        find_matches,
    )
