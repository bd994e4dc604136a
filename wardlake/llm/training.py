"""Shared classifier training utilities: fold assignment, bounded sampling and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    crc32,
    isnotnull,
    lit,
    octet_length,
    tanh,
    xxhash64,
)

from wardlake.storage.scratch import materialize

LABELS = (0, 1)

_NEWTON_STEPS = 100

_SCORE_DECIMALS = 4


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size per class in a training sample.

    Model size depends on these limits rather than on corpus size, so the model can be sent to every task.
    """

    rows: int = 5_000
    text_bytes: int = 16 * 2**20


def in_fold(doc_id: Column, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ID string modulo `num_folds` equals `fold`. Null IDs belong to no fold."""
    return (crc32(doc_id.cast("string")) % num_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> DataFrame:
    """Sample `label` and `text` from the `docs` (doc_id, text) labelled 0 or 1 in `labels` (doc_id, label).

    If the input exceeds `bound`, documents are sampled by ID hash. Null labels and null texts are
    ignored, and texts are deduplicated within each label.
    """
    sampled_labels_df = _limit_per_label(
        _get_valid_labels(docs, labels), xxhash64("doc_id"), bound.rows
    )
    return bounded_sample(
        docs.select("doc_id", "text").join(broadcast(sampled_labels_df), "doc_id"),
        bound,
    )


def positive_label_fraction(docs: DataFrame, labels: DataFrame) -> float | None:
    """Return the fraction of positives among all `docs` labelled 0 or 1, or None if there are no such documents.

    This cannot be derived from a `labelled_sample`, because each class is capped independently.
    """
    return (
        _get_valid_labels(docs, labels)
        .filter(col("label").isin(*LABELS))
        .agg(avg("label"))
        .first()[0]
    )


def bounded_sample(
    examples_df: DataFrame, bound: SampleLimits = SampleLimits()
) -> DataFrame:
    """Return distinct (`label`, `text`) rows, downsampled by text hash if they exceed `bound`."""
    distinct_df = (
        examples_df.filter(col("label").isin(*LABELS) & isnotnull("text"))
        .select("label", "text")
        .distinct()
    )
    sampling_columns = {"draw": xxhash64("text"), "bytes": octet_length("text")}
    candidates_df = materialize(
        distinct_df.withColumns(sampling_columns), "examples"
    ).filter(col("bytes") <= bound.text_bytes)

    sample_metadata = (
        _limit_per_label(candidates_df.drop("text"), col("draw"), bound.rows)
        .toArrow()
        .sort_by("draw")
    )
    labels, hashes, sizes = (column.to_numpy() for column in sample_metadata.columns)
    is_sampled = lit(False)
    for label in LABELS:
        sampled_hashes = hashes[labels == label][
            np.cumsum(sizes[labels == label]) <= bound.text_bytes
        ]
        if len(sampled_hashes):
            is_sampled |= (col("label") == label) & (
                col("draw") <= int(sampled_hashes[-1])
            )
    sample_df = candidates_df.filter(is_sampled).select("label", "text")
    return sample_df.repartition(sample_df.sparkSession.sparkContext.defaultParallelism)


def _get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    matched_df = labels.select("doc_id", col("label").cast("int")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return matched_df.distinct()


def _limit_per_label(df: DataFrame, sort_key: Column, max_rows: int) -> DataFrame:
    negative_df, positive_df = (
        df.filter(col("label") == label).orderBy(sort_key).limit(max_rows)
        for label in LABELS
    )
    return negative_df.unionByName(positive_df)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def probability(logit: Column) -> Column:
    return 0.5 + 0.5 * tanh(logit / 2)


def minimize_logistic_loss(
    features: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimize the weighted, L2-regularized logistic loss using damped Newton steps.

    Returns the w that minimizes sum(weights * log(1 + exp(-features @ w))) + ridge * ||w||^2 / 2.
    """

    def loss(w: np.ndarray) -> float:
        return weights @ np.logaddexp(0, -features @ w) + ridge * w @ w / 2

    w = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = sigmoid(-features @ w)
        hessian = (
            features.T * (weights * error_probs * (1 - error_probs))
        ) @ features + ridge * np.eye(len(w))
        step = np.linalg.solve(
            hessian, features.T @ (weights * error_probs) - ridge * w
        )
        while loss(w + step) > loss(w):
            step /= 2
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass(frozen=True)
class Calibration:
    """Platt scaling parameters that map a raw score to the log-odds of label 1."""

    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        scores: np.ndarray,
        labels: np.ndarray,
        prior: float = 0.5,
        counts: np.ndarray | None = None,
    ) -> "Calibration":
        """Fit the calibration, reweighting the classes so that the positive fraction equals `prior`.

        `counts` is the number of examples each score represents (default 1). If either class is
        missing, every score maps to a probability of 0.5.
        """
        counts = np.ones(len(labels), np.int64) if counts is None else counts
        total = int(counts.sum())
        positives = int(counts[labels == 1].sum())
        if positives in (0, total):
            return cls()
        order = np.lexsort([labels, scores])
        scores, counts, is_positive = scores[order], counts[order], labels[order] == 1
        # Scale by the class medians so that outliers do not determine the effective regularization strength.
        neg_median, pos_median = (
            _weighted_median(scores[mask], counts[mask])
            for mask in (~is_positive, is_positive)
        )
        centre = (neg_median + pos_median) / 2
        scale = (
            abs(pos_median - neg_median) / 2
            or np.sqrt(np.cov(scores, fweights=counts, ddof=0))
            or 1.0
        )

        features = np.column_stack([(scores - centre) / scale, np.ones(len(scores))])
        features *= np.where(is_positive, 1, -1)[:, None]
        weights = (
            counts
            * total
            * np.where(
                is_positive, prior / positives, (1 - prior) / (total - positives)
            )
        )
        slope, intercept = minimize_logistic_loss(features, weights, ridge=0.01)
        return cls(float(slope / scale), float(intercept - slope * centre / scale))

    def logit(self, score: Column | np.ndarray) -> Column | np.ndarray:
        return score * self.slope + self.intercept


def calibrate(sample_df: DataFrame, score: Column) -> Calibration:
    """Calibrate a score on a bounded sample using balanced class weights."""
    score_table = sample_df.select(score.alias("score"), "label").toArrow()
    return Calibration.fit(
        score_table["score"].to_numpy(), score_table["label"].to_numpy()
    )


def calibrate_on_all(examples_df: DataFrame, score: Column) -> Calibration:
    """Calibrate a score as in `calibrate`, but on a dataset of any size. The score must have a bounded range.

    Examples are binned by label and score rounded to `_SCORE_DECIMALS`. Each bin is collected as a count and mid-range.
    """
    bins = examples_df.groupBy(F.round(score, _SCORE_DECIMALS), "label")
    histogram = bins.agg((F.min(score) + F.max(score)) / 2, count("*")).toArrow()
    _, labels, scores, counts = (column.to_numpy() for column in histogram.columns)
    return Calibration.fit(scores, labels, counts=counts)


def _weighted_median(sorted_values: np.ndarray, counts: np.ndarray) -> float:
    cum_counts = np.cumsum(counts)
    return sorted_values[
        np.searchsorted(
            cum_counts, [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2], side="right"
        )
    ].mean()
