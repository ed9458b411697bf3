"""Vectorized tokenization of text batches within a task, avoiding a Python object per token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Tokens:
    """The flattened, dictionary-encoded tokens of a batch of texts.

    Attributes:
        types: The vocabulary of distinct tokens.
        ids: Each token's index in `types`.
        offsets: The start offset of each text in `ids`, followed by the final end offset.
    """

    types: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-token `values` by one token, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.lengths > 0]] = 0
        return shifted

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token `values` within each text."""
        sums = np.zeros(len(self.lengths), values.dtype)
        sums[self.lengths > 0] = np.add.reduceat(
            values, self.offsets[:-1][self.lengths > 0]
        )
        return sums


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about 2 MB of `text` to bound memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = run_starts(np.cumsum(sizes) // _CHUNK_BYTES)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> Tokens:
    """Tokenize texts on ASCII whitespace, lowercasing only A to Z."""
    return _encode(pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(""))))


def split_words_and_punctuation(texts: pa.Array) -> Tokens:
    """Tokenize texts into lowercase alphanumeric runs and runs of punctuation."""
    words = split_words(texts)
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(words.types), r"[^\pL\pN\pM]+", r" \0 "
    )
    subtokens = _encode(pc.utf8_split_whitespace(spaced))
    counts = subtokens.lengths[words.ids]
    ids = subtokens.ids[concat_ranges(subtokens.offsets[words.ids], counts)]
    return Tokens(subtokens.types, ids, lengths_to_offsets(counts)[words.offsets])


def _encode(token_lists: pa.Array) -> Tokens:
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = (
        tokens if non_empty.all() else tokens.filter(non_empty)
    ).dictionary_encode()
    offsets = (
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
        if len(token_lists)
        else np.zeros(1, np.int64)
    )
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    )
    return hashes.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted `keys`, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    positions = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[positions] == queries, positions, -1)


def extend_hash(prefix_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each polynomial prefix hash with the corresponding word hash in `words`."""
    return prefix_hashes * np.int64(0x2545F4914F6CDD1D) + words
