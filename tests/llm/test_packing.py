"""Tests that sequence packing assigns each token to exactly one piece, with little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_documents, read_rows
from tillstar.llm import cutting_stock, packing, queries
from tillstar.llm.tokens import WordwiseEncoder, read_tokenizer

TOKENIZER_JSON = read_tokenizer(queries.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = WordwiseEncoder(TOKENIZER_JSON)
FRAGMENTS = [
    *" \n\t  \x85\x1c'sAé1.à\0字\U0001f9f5",
    " ",
    " the",
    "'ll",
    "<|endoftext|>",
]


def expected_token_ids(text: str | None) -> np.ndarray:
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def assert_valid_packing(
    pieces: list, docs: list[tuple], capacity: int = 2048
) -> dict[int, bytes]:
    """Validate the pieces against the documents and return each sequence's token IDs as bytes."""
    encoded, doc_counts = {}, Counter()
    for doc_id, text, *_ in docs:
        ids = expected_token_ids(text)
        encoded[doc_id, len(ids)] = ids
        doc_counts[doc_id, len(ids)] += 1
    coverage = {doc_key: np.zeros(len(ids)) for doc_key, ids in encoded.items()}
    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        doc_key = piece.doc_id, piece.doc_tokens
        span = slice(piece.start, piece.start + piece.length)
        assert 0 < piece.length == len(encoded[doc_key][span])
        assert piece.ids_crc32 == zlib.crc32(encoded[doc_key][span])
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += encoded[doc_key][span].tobytes()
        coverage[doc_key][span] += 1
    assert all(
        (coverage[doc_key] == doc_counts[doc_key]).all() for doc_key in doc_counts
    )
    assert list(sequences) == list(range(len(sequences)))
    lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(lengths, default=0) <= capacity
    assert sum(lengths) >= 0.98 * capacity * (len(lengths) - 1)
    return sequences


def test_query_packs_every_token_once(spark, data_dir):
    assert_valid_packing(
        queries.packed_pieces(spark, data_dir).collect(), read_rows(data_dir)
    )


def test_packing_patterns_rarely_split_chunks(spark, medium_dir):
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert sum(piece.start % 2048 > 0 for piece in pieces) < len(pieces) / 50


def test_chunks_that_fit_no_pattern_are_split_instead_of_padded(spark):
    texts = [" the" * 1100] * 40 + [None] * 3000
    pieces = packing.pack(documents(spark, texts), TOKENIZER_JSON, 1).pieces
    assert_valid_packing(pieces.collect(), list(enumerate(texts)))


def test_sequences_contain_expected_tokens_regardless_of_partitioning(
    clashing, at_scale
):
    packed = packing.pack(clashing, TOKENIZER_JSON, 1, capacity=300)
    expected = assert_valid_packing(packed.pieces.collect(), edge_case_documents(), 300)
    repacked = packing.pack(clashing.repartition(5), TOKENIZER_JSON, 1, capacity=300)
    for sequence_id, num_tokens, ids in repacked.sequences().collect():
        assert ids == expected.pop(sequence_id).ljust(
            0 if num_tokens.bit_count() == 1 else 1200, b"\0"
        )
    assert not expected


@pytest.mark.parametrize(("words", "stored"), [(7, 8), (8, 2048)])
def test_pads_sequence_unless_length_is_power_of_two(spark, words, stored):
    packed = packing.pack(documents(spark, [" the" * words]), TOKENIZER_JSON, 1)
    ids = np.frombuffer(packed.sequences(padding_id=9).first().ids, "<u4")
    assert ids.tolist() == [
        *expected_token_ids(" the" * words),
        *[9] * (stored - words - 1),
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_wordwise_encoder_matches_tokenizer(texts):
    batches = ENCODER.encode(
        [pa.record_batch({"number": range(len(texts)), "text": texts})]
    )
    actual = [ids for batch in batches for ids in batch["ids"].to_pylist()]
    assert actual == [expected_token_ids(text)[:-1].tobytes() for text in texts]


def test_rejects_tokenizer_that_cannot_split_on_spaces():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer("word_bpe_49k.json")


def test_lp_relaxation_is_optimal_and_rounding_wastes_at_most_one_bin():
    # Cutting-stock example with roll width 100 from Chvátal's "Linear Programming".
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert cutting_stock.solve_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(
        452.25
    )
    assert sum(bins for _, bins in cutting_stock.plan_patterns(sizes, demand, 100)) in (
        453,
        454,
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11), min_size=1
    )
)
def test_rounded_patterns_meet_demand_exactly(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    plan = cutting_stock.plan_patterns(sizes, demand, 40)
    assert (sum(pattern * bins for pattern, bins in plan) == demand).all()
    assert all(0 < pattern @ sizes <= 40 for pattern, _ in plan)
    fractional_bins = cutting_stock.solve_relaxation(sizes, demand, 40)[1].sum()
    assert sum(bins for _, bins in plan) <= fractional_bins + len(sizes)
