"""Document quality scoring from pairwise preferences, using the Bradley-Terry model.

A document's strength is a weighted sum of its text features, and it is preferred to another
with probability sigmoid(difference of strengths). Strengths have no natural zero, so the decision
threshold is set at a quantile of the strength distribution over the whole corpus.
"""

import math
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from wardlake.llm.batches import Ragged, make_text_udf, utf8_bytes
from wardlake.llm.training import (
    Calibration,
    minimize_logistic_loss,
    probability,
    sigmoid,
)
from wardlake.llm.words import hash_columns, sorted_sets, split_words, sliding_windows

# The score of a document whose strength equals the model's threshold.
QUALITY_THRESHOLD = 0.7

MAX_PAIRS = 200_000

# Strengths are clipped and rounded so that their exact distribution fits in a small histogram.
_STRENGTH_LIMIT = 100.0
_STRENGTH_DECIMALS = 2

# UTF-8 byte classes. Lead bytes of non-ASCII characters count as letters, and unlisted bytes as symbols.
_BYTE_CLASSES = {
    "letters": ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
    "spaces": b" \t\r",
    "line_breaks": b"\n",
    "capitals": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"",
}
_EXPLICIT_BYTE_CLASS_IDS = {
    byte: class_id
    for class_id, members in enumerate(_BYTE_CLASSES.values())
    for byte in members
}
_BYTE_CLASS_LOOKUP = np.array(
    [_EXPLICIT_BYTE_CLASS_IDS.get(byte, len(_BYTE_CLASSES) - 1) for byte in range(256)]
)
_CHARACTER_RATIO_FEATURES = (
    "line_breaks",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
)

FEATURES = (
    *_CHARACTER_RATIO_FEATURES,
    "doubled_words",
    "repeated_phrases",
    "word_length",
    "length",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Ratios are square-root transformed to spread out small values."""
    encoded = utf8_bytes(texts)
    bin_indices = (
        encoded.owners() * len(_BYTE_CLASSES) + _BYTE_CLASS_LOOKUP[encoded.values]
    )
    counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(-1, len(_BYTE_CLASSES))
    class_counts = dict(zip(_BYTE_CLASSES, counts.T, strict=True))
    n_chars = np.maximum(encoded.sizes() - class_counts["continuation"], 1)

    _, words = split_words(texts)
    n_words = np.maximum(words.sizes(), 1)
    trigrams = sliding_windows(words.with_values(words.values + 1), 3)
    doubled_word_ratio = words.with_values(trigrams[0] == trigrams[1]).means()
    dup_trigram_ratio = (
        words.sizes() - sorted_sets(words.with_values(hash_columns(trigrams))).sizes()
    ) / n_words

    ratios = [
        *[class_counts[name] / n_chars for name in _CHARACTER_RATIO_FEATURES],
        doubled_word_ratio,
        dup_trigram_ratio,
    ]
    word_length = np.minimum(n_chars / n_words, 30)
    return np.column_stack(
        [*np.sqrt(ratios), np.log(word_length), 1 / np.sqrt(n_words)]
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear quality model. When fitted on labels, `calibration` maps strength to the log-odds of high quality."""

    weights: np.ndarray
    centre: np.ndarray
    calibration: Calibration | None = None
    threshold: float = -math.inf

    def strengths(self, features: np.ndarray) -> np.ndarray:
        raw_strengths = ((features - self.centre) * self.weights).sum(axis=1)
        return np.clip(raw_strengths, -_STRENGTH_LIMIT, _STRENGTH_LIMIT).round(
            _STRENGTH_DECIMALS
        )

    def strength(self, text: Column | str) -> Column:
        """Return a column with each text's strength, or null if the text has no words."""

        def kernel(texts: pa.Array) -> pa.Array:
            encoded = utf8_bytes(texts)
            return pa.array(
                self.strengths(extract_text_features(texts)),
                mask=encoded.keep(encoded.values > 0x20).sizes() == 0,
            )

        return make_text_udf(kernel, "double")(text)


def fit_preferences(pairs: DataFrame, max_pairs: int = MAX_PAIRS) -> QualityModel:
    """Fit on (`preferred`, `other`) text pairs, downsampling by hash to at most `max_pairs`."""
    features_df = pairs.select(
        _features_column("preferred"),
        _features_column("other"),
        xxhash64("preferred", "other").alias("draw"),
    )
    sampled = features_df.orderBy("draw").limit(max_pairs).toArrow()
    return _fit_bradley_terry(
        _to_feature_matrix(sampled["preferred"]), _to_feature_matrix(sampled["other"])
    )


def fit_labels(
    sample: DataFrame, max_pairs: int = MAX_PAIRS, *, good_share: float | None = None
) -> QualityModel:
    """Fit on a `labelled_sample`, using up to `max_pairs` pairs that rank a positive (1) above a negative (0).

    `good_share` is the corpus's `positive_label_fraction`; omit it only if the sample contains all labelled texts.
    If either label is missing from the sample, the model accepts every text that has words.
    """
    feature_table = (
        sample.select("label", _features_column("text"), xxhash64("text").alias("draw"))
        .toArrow()
        .sort_by("draw")
    )
    features = _to_feature_matrix(feature_table["text"])
    labels = feature_table["label"].to_numpy()
    positives = features[labels == 1]
    negatives = features[labels == 0]
    if not len(positives) or not len(negatives):
        return _fit_bradley_terry(positives[:0], negatives[:0])
    total_pairs = len(positives) * len(negatives)
    pair_indices = np.random.default_rng(0).choice(
        total_pairs, min(total_pairs, max_pairs), replace=False
    )
    model = _fit_bradley_terry(
        positives[pair_indices // len(negatives)],
        negatives[pair_indices % len(negatives)],
    )
    positive_fraction = labels.mean() if good_share is None else good_share
    return replace(
        model,
        calibration=Calibration.fit(
            model.strengths(features), labels, positive_fraction
        ),
    )


def with_threshold(
    model: QualityModel, docs: DataFrame, quantile: float | None = None
) -> QualityModel:
    """Return a copy of the model with its threshold at a strength quantile of all non-blank `docs`.

    The quantile defaults to the expected fraction of low-quality documents, so nothing is dropped
    from a clean corpus. For a model fitted without labels, that fraction is zero. Tied documents
    all fall on the same side of the threshold, whichever better approximates the quantile.
    """
    histogram_df = (
        docs.select(model.strength("text").alias("strength"))
        .groupBy("strength")
        .count()
    )
    histogram = histogram_df.toArrow().drop_null().sort_by("strength")
    strengths = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    if quantile is not None:
        n_to_reject = quantile * counts.sum()
    else:
        n_to_reject = (
            counts @ sigmoid(-model.calibration.logit(strengths))
            if model.calibration
            else 0
        )
    cutoff_index = int(np.abs(np.cumsum([0, *counts]) - n_to_reject).argmin())

    # All thresholds between adjacent strengths give the same split. The one nearest to even odds generalizes best.
    half_step = 10**-_STRENGTH_DECIMALS / 2
    lower, upper = np.concatenate([[-math.inf], strengths, [math.inf]])[
        cutoff_index : cutoff_index + 2
    ]
    slope, intercept = (
        (model.calibration.slope, model.calibration.intercept)
        if model.calibration
        else (0, 0)
    )
    decision_boundary = -intercept / slope if slope > 0 else -math.inf
    return replace(
        model,
        threshold=float(
            np.clip(decision_boundary, lower + half_step, upper - half_step)
        ),
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `strength` and `score` (0 to 1) columns, replacing any existing columns with those names.

    The score equals `QUALITY_THRESHOLD` at the model's threshold. Only `text` is read, without
    truncation. Null, empty or blank text gets a null strength and a score of 0. Duplicate rows and
    rows with nulls in other columns are scored normally.
    """
    logit = (
        col("strength")
        - model.threshold
        + math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD))
    )
    scored_df = docs.withColumn("strength", model.strength("text"))
    return scored_df.withColumn("score", coalesce(probability(logit), lit(0.0)))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that meet the model's threshold, with their columns unchanged."""
    scored_df = with_quality(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("score") >= QUALITY_THRESHOLD).select("row.*")


def _fit_bradley_terry(preferred: np.ndarray, rejected: np.ndarray) -> QualityModel:
    if not len(preferred):
        return QualityModel(np.zeros(len(FEATURES)), np.zeros(len(FEATURES)))
    features = np.concatenate([preferred, rejected])
    scale = np.maximum(features.std(axis=0), 0.1)
    weights = minimize_logistic_loss(
        (preferred - rejected) / scale,
        np.full(len(rejected), 1 / len(rejected)),
        ridge=1e-4,
    )
    return QualityModel(weights / scale, features.mean(axis=0))


def _features_column(column_name: str) -> Column:
    def kernel(texts: pa.Array) -> pa.Array:
        return Ragged.of_sizes(
            extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
        ).to_arrow()

    return make_text_udf(kernel, "array<double>")(column_name).alias(column_name)


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
