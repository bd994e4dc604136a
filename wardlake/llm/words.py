"""Tokenization and hashing of words and n-grams. Words are delimited by ASCII whitespace."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardlake.llm.batches import Ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Padding symbol for positions before the start of a text.
START_SYMBOL = 0

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize and dictionary-encode texts, returning the distinct words and each text's indexes into them."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indexes = Ragged.of_sizes(
        encoded.indices.to_numpy(), pc.list_value_length(tokens).to_numpy()
    )
    return encoded.dictionary, indexes.keep(
        indexes.values != pc.index(encoded.dictionary, "").as_py()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def sliding_windows(symbols: Ragged, width: int) -> list[np.ndarray]:
    """Return `width` arrays, where array i holds the symbols lagged by i and padded with `START_SYMBOL`."""
    columns = [symbols.values]
    starts = symbols.starts()
    for _ in range(width - 1):
        lagged = np.roll(columns[-1], 1)
        lagged[starts] = START_SYMBOL
        columns.append(lagged)
    return columns


def extend_hash(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash with one more symbol."""
    mixed = hashes + symbols.astype(np.uint64, copy=False)
    mixed += _GOLDEN_RATIO
    mixed *= _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per row across the given columns."""
    return reduce(extend_hash, columns, np.zeros(len(columns[0]), np.uint64))


def sorted_sets(lists: Ragged) -> Ragged:
    """Return each list deduplicated and sorted in ascending order."""
    sorted_lists = lists.with_values(lists.values.copy())
    for index in range(len(sorted_lists)):
        sorted_lists[index].sort()
    is_first_occurrence = sorted_lists.values != np.roll(sorted_lists.values, 1)
    is_first_occurrence[sorted_lists.starts()] = True
    return sorted_lists.keep(is_first_occurrence)
