"""Input features for a word-level network: words and their character n-grams.

N-grams let the network recognise out-of-vocabulary spellings and word forms. Both words and
n-grams are identified by 64-bit codes, so a vocabulary is a plain array.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.batches import (
    to_bytes_and_offsets,
    from_bytes,
    dictionary_encode,
    slice_by_bytes,
)
from tillstar.llm.training import Examples

# Lengths in UTF-8 bytes, including the spaces that mark the word boundaries.
NGRAM_SIZES = range(3, 9)
# Minimum G statistic for a feature to count as associated with a label (p is about 1e-5).
MIN_EVIDENCE = 20.0

_TELLING_INPUTS, _COMMON_INPUTS = 3000, 200
# Pseudocount added to both classes, which shrinks the log odds of rare features towards zero.
_PRIOR_COUNT = 10
_SLOT_BITS = 20
_NGRAM_BATCH_SIZE = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))
_SPACE = ord(" ")
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)],
    np.uint8,
)


class Words(NamedTuple):
    """Dictionary-encoded texts.

    ``numbers`` indexes the ``distinct`` words, and ``bounds`` holds each text's offsets into it.
    """

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase non-null texts and split them on ASCII whitespace and punctuation."""
        encoded, counts = [], []
        for chunk in slice_by_bytes(texts):
            data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts[chunk]))
            normalised = from_bytes(
                _PUNCTUATION_TO_SPACE[data], offsets, pa.large_string()
            )
            word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalised))
            encoded.append(word_lists.flatten().dictionary_encode())
            counts.append(word_lists.value_lengths().to_numpy())
        distinct, word_ids = dictionary_encode(encoded)
        return cls(
            distinct,
            np.r_[np.zeros(0, np.int32), *word_ids],
            np.cumsum(np.r_[0, *counts]),
        )

    def _marked(self) -> tuple[np.ndarray, np.ndarray]:
        space, empty = (pa.scalar(value, pa.large_string()) for value in (" ", ""))
        return to_bytes_and_offsets(
            pc.binary_join_element_wise(space, self.distinct, space, empty)
        )

    def word_codes(self) -> np.ndarray:
        """Compute a polynomial hash of each distinct word."""
        data, offsets = self._marked()
        # Powers accumulate across all words, so divide each word's sum by its starting power.
        terms = np.full(len(data), _HASH_MULTIPLIER)
        np.cumprod(terms, out=terms)
        terms *= data
        return np.add.reduceat(
            terms, offsets[:-1]
        ) * _HASH_MULTIPLIER_INVERSE ** offsets[:-1].astype(np.uint64)

    def run_codes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each n-gram's word ID and packed bytes, in small batches with disjoint n-grams."""
        data, offsets = self._marked()
        num_buckets = min(len(data) // _NGRAM_BATCH_SIZE + 1, 255)
        word_id_by_byte = np.arange(len(self.distinct), dtype=np.int32).repeat(
            np.diff(offsets)
        )
        padded = np.pad(data, (0, 8))
        byte_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
        for bucket in range(num_buckets):
            starts = np.flatnonzero(padded[1 : len(data) + 1] % num_buckets == bucket)
            word_ids = word_id_by_byte[starts]
            codes = byte_windows[starts]
            remaining_bytes = offsets[1:][word_ids] - starts
            for length in NGRAM_SIZES:
                fits_in_word = remaining_bytes >= length
                yield word_ids[fits_in_word], codes[fits_in_word] & np.uint64(
                    256**length - 1
                )


class Vocabulary(NamedTuple):
    """Feature ``codes`` and their log odds for label 1. Row 0 is for out-of-vocabulary codes."""

    codes: np.ndarray
    leanings: np.ndarray
    rows_by_slot: np.ndarray

    @classmethod
    def select(
        cls, batches: Iterable[tuple[np.ndarray, np.ndarray]], positive_rate: float
    ) -> "Vocabulary":
        """Select the most frequent and most informative codes, given their per-label counts.

        ``positive_rate`` is the fraction of all occurrences that have label 1.
        """
        candidates = [
            _select_informative_codes(codes, counts, positive_rate)
            for codes, counts in batches
        ]
        codes, counts = _select_informative_codes(
            *map(np.concatenate, zip(*candidates)), positive_rate
        )
        negative, positive = (
            counts / [1 - positive_rate, positive_rate] + _PRIOR_COUNT
        ).T
        log_odds = np.log(positive / negative)
        # The hash table is sparse. On a collision, keep the more informative code.
        slots, first_indices = np.unique(_slots(codes), return_index=True)
        rows_by_slot = np.zeros(2**_SLOT_BITS, np.int16)
        rows_by_slot[slots] = first_indices + 1
        return cls(np.insert(codes, 0, 0), np.insert(log_odds, 0, 0), rows_by_slot)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        rows = self.rows_by_slot.take(_slots(codes))
        return rows * (self.codes.take(rows) == codes)


def learn_vocabularies(
    words: Words, examples: Examples
) -> tuple[Vocabulary, Vocabulary]:
    """Build the word and n-gram vocabularies, counting each word once per text."""
    counts = np.zeros((len(words.distinct), 2), np.float32)
    for start, stop, label in zip(words.bounds, words.bounds[1:], examples.labels):
        counts[np.unique(words.numbers[start:stop]), int(label)] += 1
    positive_rate = float((counts[:, 1].sum() + 1) / (counts.sum() + 2))
    ngrams = ((codes, counts[word_ids]) for word_ids, codes in words.run_codes())
    return Vocabulary.select(
        [(words.word_codes(), counts)], positive_rate
    ), Vocabulary.select(ngrams, positive_rate)


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * _HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _select_informative_codes(
    codes: np.ndarray, counts: np.ndarray, positive_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct informative or frequent codes and summed counts, highest G statistic first."""
    codes, inverse = np.unique(codes, return_inverse=True)
    counts = np.column_stack(
        [np.bincount(inverse, column, len(codes)) for column in counts.T]
    )
    total = counts.sum(axis=1)
    expected = np.outer(total, [1 - positive_rate, positive_rate])
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    order = np.argsort(-g_statistic, kind="stable")
    is_selected = np.zeros(len(codes), bool)
    is_selected[order[:_TELLING_INPUTS]] = (
        g_statistic[order[:_TELLING_INPUTS]] >= MIN_EVIDENCE
    )
    is_selected[np.argsort(-total, kind="stable")[:_COMMON_INPUTS]] = True
    selected = order[is_selected[order]]
    return codes[selected], counts[selected]
