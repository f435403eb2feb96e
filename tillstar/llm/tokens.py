"""Encode full texts to token IDs with a byte-level BPE tokenizer.

Such a tokenizer never merges a non-whitespace character with following whitespace, or a letter
with following punctuation. Texts are split at these boundaries and each distinct word in a batch
is encoded once, which produces the same IDs several times faster.
"""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tillstar.llm.batches import (
    to_bytes_and_offsets,
    from_bytes,
    dictionary_encode,
    release_memory,
    slice_by_bytes,
)

ID_TYPE = np.dtype("<u4")
# Bytes of text that share one word dictionary. Larger values save encoding but use more memory.
BYTES_PER_VOCABULARY = 12 * 2**20

_WORDS_PER_CALL = 256
_SPACES, _PUNCTUATION = " \n", ".,:;!?)"


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of boundaries no token can span, indexed by [next, previous] byte."""
    # Possible final bytes of a UTF-8 whitespace character. There is no whitespace above U+3000.
    space_end_bytes = [
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    ]
    is_safe = np.zeros((256, 256), bool)
    is_safe[list(_SPACES.encode())] = ~np.isin(np.arange(256), space_end_bytes)
    is_safe[np.ix_(list(_PUNCTUATION.encode()), list(ascii_letters.encode()))] = True
    return is_safe


_SAFE_SPLIT_TABLE = _build_safe_split_table()


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``directory``, which defaults to TOKENIZER_DIR."""
    definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    if not _supports_wordwise_encoding(json.loads(definition)):
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
    return definition


def _supports_wordwise_encoding(config: dict) -> bool:
    """Check for plain byte-level BPE: only vocab, merges and added tokens that span no split."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added = config["added_tokens"]
    unsupported = [
        *(config.get(step) for step in ("normalizer", "truncation", "padding")),
        *(
            value
            for name, value in model.items()
            if name not in ("type", "vocab", "merges")
        ),
        *(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(
            char in token["content"]
            for token in added
            for char in _SPACES + _PUNCTUATION
        ),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
    ]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and "merges" in model
        and not any(unsupported)
    )


class WordwiseEncoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in merges
        ]
        # Disable the cache: words are already deduplicated, and workers would leak one per task.
        self._tokenizer = Tokenizer(BPE(vocabulary, pairs, cache_capacity=0))
        self._tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
        self._tokenizer.add_special_tokens(
            [token["content"] for token in config["added_tokens"]]
        )
        # A byte-level vocabulary uses one character per byte; added tokens are plain text.
        self._token_bytes = np.zeros(
            len(vocabulary) + len(config["added_tokens"]), np.int32
        )
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each non-null ``text`` with its ``ids``, packed as :data:`ID_TYPE`."""
        pending, pending_bytes = [], 0
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            # Copy the other columns, since a slice would keep all the texts in memory.
            other_columns = chunk.drop_columns("text").take(np.arange(len(chunk)))
            pending.append((other_columns, *_split_into_words(chunk["text"])))
            pending_bytes += chunk.nbytes
            if pending_bytes >= BYTES_PER_VOCABULARY:
                yield from self._encode_together(pending)
                pending, pending_bytes = [], 0
        if pending:
            yield from self._encode_together(pending)

    def _encode_together(self, chunks: list[tuple]) -> Iterator[pa.RecordBatch]:
        distinct_words, indices_by_chunk = dictionary_encode(
            [words for _, words, _ in chunks]
        )
        release_memory()
        ids_by_word = self._encode_words(distinct_words)
        for word_indices, (other_columns, _, text_offsets) in zip(
            indices_by_chunk, chunks
        ):
            data, offsets = to_bytes_and_offsets(ids_by_word.take(word_indices))
            ids = from_bytes(data, offsets[text_offsets], pa.large_binary())
            yield other_columns.append_column("ids", ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in bulk where concatenation is safe, then split the IDs by byte length."""
        data, offsets = to_bytes_and_offsets(words)
        boundaries = offsets[1:-1]
        can_concat = _SAFE_SPLIT_TABLE[data[boundaries], data[boundaries - 1]]
        can_concat[::_WORDS_PER_CALL] = False
        chunks = from_bytes(
            data, np.r_[0, boundaries[~can_concat], len(data)], pa.large_string()
        )
        encodings = (
            self._tokenizer.encode_batch_fast(
                [chunk.as_py()], add_special_tokens=False
            )[0]
            for chunk in chunks
        )
        ids = np.concatenate(
            [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return from_bytes(ids, token_offsets * ID_TYPE.itemsize, pa.large_binary())


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words with their leading whitespace, and each text's offsets into them."""
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _SAFE_SPLIT_TABLE.take(
        data[1:].astype(np.uint16) << 8 | data[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = from_bytes(data, boundaries, pa.large_string())
    return words.dictionary_encode(), np.searchsorted(boundaries, offsets)
