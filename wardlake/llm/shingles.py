"""Shingle-based Jaccard similarity for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.batches import Ragged
from wardlake.llm.words import (
    hash_columns,
    hash_strings,
    sorted_sets,
    split_words,
    sliding_windows,
)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Documents match if the Jaccard similarity of their sets of `width`-word shingles is at least `percent`.

    ASCII letters are lowercased first. A text shorter than `width` words forms a single shingle.
    A text with no words has an empty set and never matches. Shingles are compared by 64-bit hash,
    and the threshold is checked with integer arithmetic.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the threshold lies between 1 and 100 percent"
            )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        vocabulary, words = split_words(pc.ascii_lower(texts))
        word_hashes = words.with_values(hash_strings(vocabulary)[words.values])
        shingle_hashes = words.with_values(
            hash_columns(sliding_windows(word_hashes, self.width))
        )
        first_shingle_end = np.minimum(words.sizes(), self.width) - 1
        return sorted_sets(
            shingle_hashes.keep(
                words.positions() >= np.repeat(first_shingle_end, words.sizes())
            )
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted shingle sets meet the similarity threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return intersection_size > 0 and 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )

    def largest_difference(
        self, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return the maximum size of the symmetric difference between matching sets of these sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.percent // 100)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent
