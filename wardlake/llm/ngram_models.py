"""Interpolated n-gram models over integer token IDs, counted in Spark and evaluated in vectorized batches.

p(token | context) = own(context, token) + backoff(context) * p(token | shorter context)
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import Ragged, find, slice_texts
from wardlake.llm.training import LABELS
from wardlake.llm.words import extend_hash, hash_columns, sliding_windows


@dataclass(frozen=True)
class NgramCounts:
    """The distinct n-grams of one class, in `sliding_windows` column format, and their counts."""

    columns: Sequence[np.ndarray]
    counts: np.ndarray


def texts_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """Group each batch by label and yield (label, texts) slices."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            yield from (
                (label, texts)
                for texts in slice_texts(batch["text"].filter(labels == label))
            )


def count_ngrams(
    sample: DataFrame, tokenize: Callable[[pa.Array], Ragged], order: int
) -> list[NgramCounts]:
    """Count the n-grams in a bounded (label, text) sample, separately for labels 0 and 1."""
    column_names = [f"back_{lag}" for lag in range(order)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, texts in texts_by_label(batches):
            columns = sliding_windows(tokenize(texts), order)
            _, indices, counts = np.unique(
                hash_columns(columns), return_index=True, return_counts=True
            )
            arrays = [
                np.full(len(indices), label),
                *[column[indices] for column in columns],
                counts,
            ]
            yield pa.record_batch(
                [array.astype(np.int64) for array in arrays],
                ["label", *column_names, "n"],
            )

    partial_df = sample.mapInArrow(
        count_partition,
        ", ".join(f"{name} long" for name in ["label", *column_names, "n"]),
    )
    totals = (
        partial_df.groupBy("label", *column_names).agg(F.sum("n").alias("n")).toArrow()
    )
    labels, *columns, counts = (column.to_numpy() for column in totals.columns)
    return [
        NgramCounts(
            [column[labels == value] for column in columns], counts[labels == value]
        )
        for value in LABELS
    ]


@dataclass(frozen=True)
class _OrderTerms:
    """Discounted probabilities (`own`) and backoff weights for one n-gram order, keyed by sorted hashes."""

    grams: np.ndarray
    own: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


@dataclass(frozen=True)
class NgramModel:
    """An interpolated model with `orders` from unigrams upward. Unigrams back off to the `base` token distribution."""

    base: np.ndarray
    orders: Sequence[_OrderTerms]

    @classmethod
    def kneser_ney(
        cls,
        observed: NgramCounts,
        base: np.ndarray,
        wildcard: int,
        discount: float = 0.75,
    ) -> "NgramModel":
        """Fit a Kneser-Ney model: absolute discounting, with continuation counts for the lower orders.

        The `wildcard` token represents many different tokens, so each occurrence counts as a distinct predecessor.
        """
        hashes = list(_iter_context_and_ngram_hashes(observed.columns))
        orders = []
        for order, (contexts, ngrams) in enumerate(hashes, start=1):
            counts = observed.counts
            if order < len(hashes):
                _, indices = np.unique(hashes[order][1], return_index=True)
                contexts = contexts[indices]
                ngrams = ngrams[indices]
                counts = np.where(
                    observed.columns[order][indices] == wildcard, counts[indices], 1
                )
            table = _Table.of(contexts, ngrams, counts)
            probs = (table.counts - discount) / table.totals[table.context_of]
            orders.append(
                _OrderTerms(
                    table.grams,
                    probs,
                    table.contexts,
                    discount * table.followers / table.totals,
                )
            )
        return cls(base, orders)

    @classmethod
    def variable_order(
        cls, observed: NgramCounts, base: np.ndarray, min_context_count: int
    ) -> "NgramModel":
        """Fit a variable-order Witten-Bell model, pruning contexts seen fewer than `min_context_count` times."""
        orders = []
        for contexts, ngrams in _iter_context_and_ngram_hashes(observed.columns):
            _, context_ids = np.unique(contexts, return_inverse=True)
            is_frequent = (
                np.bincount(context_ids, observed.counts)[context_ids]
                >= min_context_count
            )
            table = _Table.of(
                contexts[is_frequent], ngrams[is_frequent], observed.counts[is_frequent]
            )
            normalizer = table.totals + table.followers
            probs = table.counts / normalizer[table.context_of]
            orders.append(
                _OrderTerms(
                    table.grams, probs, table.contexts, table.followers / normalizer
                )
            )
        return cls(base, orders)

    def probabilities(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return each token's probability given its context, for columns produced by `sliding_windows`."""
        probs = self.base[columns[0]]
        for order, (contexts, ngrams) in zip(
            self.orders, _iter_context_and_ngram_hashes(columns), strict=True
        ):
            probs = (
                find(order.grams, order.own, ngrams, 0)
                + find(order.contexts, order.backoff, contexts, 1) * probs
            )
        return probs


def mean_log_ratio(
    tokens: Ragged, model: NgramModel, baseline: NgramModel
) -> np.ndarray:
    """Return each sequence's mean per-token log-likelihood ratio of `model` to `baseline`, in nats (0 if empty)."""
    columns = sliding_windows(tokens, len(model.orders))
    return tokens.with_values(
        np.log(model.probabilities(columns) / baseline.probabilities(columns))
    ).means()


@dataclass(frozen=True)
class _Table:
    """Counts per distinct n-gram, plus each context's total count and number of distinct next tokens."""

    grams: np.ndarray
    counts: np.ndarray
    context_of: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray

    @classmethod
    def of(
        cls, contexts: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ) -> "_Table":
        ngrams, indices, ngram_ids = np.unique(
            ngrams, return_index=True, return_inverse=True
        )
        counts = np.bincount(ngram_ids, counts)
        contexts, context_ids = np.unique(contexts[indices], return_inverse=True)
        return cls(
            ngrams,
            counts,
            context_ids,
            contexts,
            np.bincount(context_ids, counts),
            np.bincount(context_ids),
        )


def _iter_context_and_ngram_hashes(
    columns: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tokens, *context_columns = columns
    contexts = np.zeros(len(tokens), np.uint64)
    yield contexts, extend_hash(contexts, tokens)
    for column in context_columns:
        contexts = extend_hash(contexts, column)
        yield contexts, extend_hash(contexts, tokens)
