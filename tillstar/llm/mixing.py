"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated up to its target, and split into blocks
with a fixed word count. The mix is a sequence of slots. Slot *i* takes the *i*-th van der Corput
point, which the cumulative shares map to a source, and the source's *n*-th slot receives its *n*-th
block. Any contiguous range of slots therefore approximates the final source proportions.

Sizes are word counts. No per-source data is collected to the driver, so any number of sources works.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import (
    document_key,
    integer_divide,
    text_or_empty,
    with_positional_names,
    words,
)
from tillstar.llm.joins import disable_broadcast
from tillstar.llm.offsets import with_offsets
from tillstar.operators.frames import shuffle_partitions
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import add_row_numbers, add_running_totals
from tillstar.sources.scratch import materialize

# Bucket points and source intervals into cells of this width to turn a range join into an equi-join.
_POINTS_PER_CELL = 1024


class MixPlan(NamedTuple):
    """A sampling plan for a mix of sources.

    ``documents`` has one row per input row: its ``doc_id``, ``source`` and ``size``, and the
    source's ``source_size`` and ``target``. ``pieces`` lists the spans to read in ``slot`` and
    ``offset`` order: ``length`` words of a document starting at ``first_word``, in a given ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled, including repeats."""
        word_counts = self.pieces.groupBy("serial").agg(F.sum("length").alias("taken"))
        return self.documents.join(word_counts, "serial", "left").fillna(0, "taken")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus size across sources by their ``weight`` in ``weights``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight. Each source contributes exactly its rounded target, so its last block may be partial.
    Null is a valid source. Sources without a positive weight and texts without words contribute
    nothing. Rows with null or duplicate ids all count. The plan is independent of row order.
    """
    doc_sizes = materialize(
        docs.select(
            document_key("source"),
            _source_join_key(),
            F.size(words(text_or_empty())).cast("long").alias("size"),
        )
    )
    targets = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    quota = F.round("target").cast("long")
    num_blocks = integer_divide(quota + block_words - 1, block_words)
    sources, totals = add_running_totals(
        targets.withColumns({"quota": quota, "blocks": num_blocks}),
        ["origin"],
        upto=F.col("blocks"),
    )
    sources = materialize(sources)

    shuffled = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    doc_offsets = with_offsets(
        shuffled, "origin", ["draw", "key"], F.col("size"), "start"
    )
    doc_offsets = materialize(
        doc_offsets.withColumn("serial", F.monotonically_increasing_id())
    )
    joined = lookup_join(doc_offsets, sources, "origin").select(
        "*", "key.doc_id", "origin.source"
    )
    pieces = _split_into_blocks(joined, block_words).join(
        _schedule_blocks(sources, totals["upto"]), ["origin", "block"]
    )
    return MixPlan(
        joined.select(
            "doc_id", "source", "size", "source_size", "target", "key", "serial"
        ),
        pieces.select(
            "slot",
            "offset",
            "source",
            "block",
            "doc_id",
            "epoch",
            "first_word",
            "length",
            "serial",
        ),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat each whole document as many times as the plan samples it, preserving its id.

    If a source's target ends mid-document, that copy is included when at least half is sampled.
    Rows with the same id, source and text are interchangeable.
    """
    copies = F.sum(F.round(F.try_divide("taken", "size"))).cast("int").alias("copies")
    copy_counts = plan.taken().groupBy("key").agg(copies).where(F.col("copies") > 0)
    renamed = with_positional_names(docs, "doc_id", "text", "source")
    distinct = renamed.select("*", document_key("source")).dropDuplicates(["key"])
    sampled = disable_broadcast(distinct).join(copy_counts, "key")
    repeated = sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*renamed.columns).toDF(*docs.columns)


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the ``index``-th van der Corput point scaled by ``2 ** bits``, using bit reversal."""
    reversed_bits = (
        F.shiftright(index, i).bitwiseAND(1) * 2 ** (bits - 1 - i) for i in range(bits)
    )
    return sum(reversed_bits, F.lit(0))


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: weight times a common level, up to its cap.

    Sources saturate in order of cap-to-weight ratio. Assuming that a prefix of them is saturated
    and splitting the remaining budget among the rest never overestimates the level, and the correct
    prefix gives it exactly, so the level is the maximum of these candidates.
    """
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    weighted = source_sizes.join(
        weights.groupBy(_source_join_key()).agg(F.sum("weight").alias("weight")),
        "origin",
        "left",
    ).withColumn("weight", weight)
    size = F.col("source_size")
    order = [F.try_divide(size, weight).asc_nulls_last(), "origin"]
    cumulative, totals = add_running_totals(
        materialize(weighted), order, sizes=size, weights=weight
    )
    remaining_budget = budget * totals["sizes"] - max_epochs * (F.col("sizes") - size)
    candidate_level = remaining_budget / (totals["weights"] - F.col("weights") + weight)
    level = cumulative.where(weight > 0).agg(F.max(candidate_level)).first()[0] or 0.0
    target = F.least(level * weight, float(max_epochs) * size)
    return cumulative.select("origin", size, target.alias("target"))


def _schedule_blocks(sources: DataFrame, num_blocks: int) -> DataFrame:
    """Map each used ``slot`` to a source and a ``block``, the slot's rank within that source.

    The first ``2 ** bits`` points hit every multiple of ``2 ** -bits`` once, so each source gets
    exactly as many slots as it has blocks. Points beyond the last source leave their slot empty.
    """
    spark = sources.sparkSession
    bits = max(num_blocks - 1, 1).bit_length()
    slot, point = F.col("slot"), F.col("point")
    slots = spark.range(0, 2**bits, 1, shuffle_partitions(spark)).toDF("slot")
    points = slots.withColumn("point", van_der_corput(slot, bits))
    low = F.col("upto") - F.col("blocks")
    high = F.col("upto") - 1
    cells = F.sequence(
        integer_divide(low, _POINTS_PER_CELL), integer_divide(high, _POINTS_PER_CELL)
    )
    intervals = sources.where(F.col("blocks") > 0).withColumn("cell", F.explode(cells))
    candidates = points.withColumn(
        "cell", integer_divide(point, _POINTS_PER_CELL)
    ).join(intervals, "cell")
    assigned = candidates.where(point.between(low, high)).select(
        "origin", slot, F.shiftleft(slot - 2 ** (bits - 1), 64 - bits).alias("spread")
    )
    return with_offsets(assigned, "origin", ["spread"], F.lit(1), "block").drop(
        "spread"
    )


def _split_into_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Repeat documents up to their source's quota and split them at block boundaries."""
    start = F.col("start")
    quota = F.col("quota")
    epoch_size = F.col("source_size")
    doc_epochs = docs.where((F.col("size") > 0) & (start < quota)).withColumn(
        "epoch",
        F.explode(F.sequence(F.lit(0), integer_divide(quota - 1 - start, epoch_size))),
    )
    doc_start = F.col("epoch") * epoch_size + start
    doc_end = F.least(doc_start + F.col("size"), quota)
    block_ids = F.sequence(
        integer_divide(doc_start, block_words), integer_divide(doc_end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(doc_start, block_start)
    return doc_epochs.withColumn("block", F.explode(block_ids)).withColumns(
        {
            "offset": piece_start - block_start,
            "first_word": piece_start - doc_start,
            "length": F.least(doc_end, block_start + block_words) - piece_start,
        }
    )
