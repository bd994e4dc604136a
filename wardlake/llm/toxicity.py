"""Toxicity scoring using the per-word log-likelihood ratio of toxic and non-toxic Kneser-Ney models.

Toxic documents consist mostly of neutral words, and most words are too rare to estimate per class:
their sampling noise would outweigh the few informative words. A word therefore gets per-class counts
only if the sample shows that its usage differs between classes. Otherwise it backs off to its stem,
and then to counts shared by both classes, which cancel in the ratio. The lowest order of both
models backs off to their pooled continuation counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, log, struct, when

from wardlake.llm.batches import Ragged, find, make_text_udf
from wardlake.llm.ngram_models import (
    NgramCounts,
    NgramModel,
    count_ngrams,
    mean_log_ratio,
    texts_by_label,
)
from wardlake.llm.training import Calibration, calibrate, probability
from wardlake.llm.words import (
    START_SYMBOL,
    hash_columns,
    hash_strings,
    split_words,
    sliding_windows,
)
from wardlake.storage.scratch import materialize

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7

_STEM_LENGTH = 5

# Symbol for out-of-vocabulary words, which use shared counts. Vocabulary symbols are numbered after it.
_SHARED_SYMBOL = START_SYMBOL + 1

# Term types considered during vocabulary selection.
_STEM, _WORD, _PAIR = range(3)


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds that a stem, word or bigram must meet to get per-class counts.

    A term must be at least `ratio` times as frequent in toxic text, with a G-test statistic of at
    least `g_statistic`. Frequency is the continuation count (the number of distinct preceding words),
    as in Kneser-Ney smoothing, so duplicated passages add no evidence.
    """

    ratio: float = 6.0
    g_statistic: float = 20.0


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the words and stems that have per-class counts."""

    words: np.ndarray
    stems: np.ndarray

    def __len__(self) -> int:
        return _SHARED_SYMBOL + 1 + len(self.words) + len(self.stems)

    def symbols(self, texts: pa.Array) -> Ragged:
        words, stems, indexes = _normalized_words(texts)
        word_symbols, stem_symbols = np.split(
            np.arange(_SHARED_SYMBOL + 1, len(self)), [len(self.words)]
        )
        symbols = find(self.words, word_symbols, words, _SHARED_SYMBOL)
        symbols = np.where(
            symbols == _SHARED_SYMBOL,
            find(self.stems, stem_symbols, stems, _SHARED_SYMBOL),
            symbols,
        )
        return indexes.with_values(symbols[indexes.values])


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    ordinary: NgramModel
    toxic: NgramModel
    calibration: Calibration = Calibration()

    def log_ratio(self, text: Column | str) -> Column:
        """Return the full text's toxic to non-toxic log-likelihood ratio in nats per word, or 0 if it has no words."""

        def score_batch(texts: pa.Array) -> np.ndarray:
            return mean_log_ratio(
                self.vocabulary.symbols(texts), self.toxic, self.ordinary
            )

        return make_text_udf(score_batch, "double")(text)


def fit_toxicity(
    sample_df: DataFrame,
    order: int = 2,
    thresholds: EvidenceThresholds = EvidenceThresholds(),
) -> ToxicityModel:
    """Fit the toxic and non-toxic models on a `labelled_sample`, where label 1 is toxic.

    Text with only out-of-vocabulary words, such as text in another language, never scores above 0.5.
    If the sample lacks either label or has no discriminative terms, every text with words scores 0.5.
    """
    vocabulary = _select_discriminative_vocabulary(sample_df, thresholds)
    class_counts = count_ngrams(sample_df, vocabulary.symbols, order)
    pooled_probs = _pooled_continuation_probs(class_counts, len(vocabulary))
    model = ToxicityModel(
        vocabulary,
        *[
            NgramModel.kneser_ney(counts, pooled_probs, _SHARED_SYMBOL)
            for counts in class_counts
        ],
    )
    if len(vocabulary) == _SHARED_SYMBOL + 1:
        return model
    calibration = calibrate(sample_df, model.log_ratio("text"))
    lengths = np.array([*range(1, order), 10_000])
    oov_ratios = mean_log_ratio(
        Ragged.of_sizes(np.full(lengths.sum(), _SHARED_SYMBOL), lengths),
        model.toxic,
        model.ordinary,
    )
    intercept = min(
        calibration.intercept, -float((calibration.slope * oov_ratios).max())
    )
    return replace(model, calibration=Calibration(calibration.slope, intercept))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `log_ratio` and a `score` between 0 and 1, overwriting existing columns with those names.

    Scoring uses only `text`, without truncation. Null or empty text scores 0. Duplicate rows and
    rows with nulls in other columns are scored normally.
    """
    scored_df = docs.withColumn("log_ratio", model.log_ratio("text"))
    has_words = col("text").rlike(r"[\p{L}\p{N}]")
    score = when(
        has_words, probability(model.calibration.logit(col("log_ratio")))
    ).otherwise(0.0)
    return scored_df.withColumn("score", score)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input columns."""
    scored_df = with_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("score") < threshold).select("row.*")


def _normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Lowercase distinct words and strip punctuation, returning word hashes, stem hashes and indexes into them."""
    distinct_words, indexes = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(distinct_words), r"[^\pL\pM\pN]+", ""
    )
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH)
    is_non_empty = pc.binary_length(normalized).to_numpy() > 0
    return (
        hash_strings(normalized),
        hash_strings(stems),
        indexes.keep(is_non_empty[indexes.values]),
    )


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each stem, word and bigram as `last` and `first`, with the preceding word's truncated hash as `before`."""
    for label, texts in texts_by_label(batches):
        words, stems, indexes = _normalized_words(texts)
        word, lag1, lag2 = sliding_windows(
            indexes.with_values(words[indexes.values]), 3
        )
        stem = stems[indexes.values]
        columns_by_kind = {
            _STEM: (stem, stem, lag1),
            _WORD: (word, word, lag1),
            _PAIR: (word, lag1, lag2),
        }
        for kind, columns in columns_by_kind.items():
            _, unique_idx = np.unique(hash_columns(columns), return_index=True)
            last, first, before = (
                column[unique_idx].view(np.int64) for column in columns
            )
            constants = {
                "label": np.full(len(unique_idx), label, np.int32),
                "kind": np.full(len(unique_idx), kind, np.int32),
            }
            yield pa.record_batch(
                {
                    **constants,
                    "last": last,
                    "first": first,
                    "before": before.astype(np.int32),
                }
            )


def _select_discriminative_vocabulary(
    sample_df: DataFrame, thresholds: EvidenceThresholds
) -> Vocabulary:
    terms_df = sample_df.mapInArrow(
        _extract_terms, "label int, kind int, last long, first long, before int"
    ).distinct()
    count_exprs = [
        count_if(col("label") == label).alias(name)
        for label, name in enumerate(["ordinary", "toxic"])
    ]
    counts_df = materialize(
        terms_df.groupBy("kind", "last", "first").agg(*count_exprs), "expressions"
    )

    is_selected = lit(False)
    for kind, ordinary_total, toxic_total in (
        counts_df.groupBy("kind").sum("ordinary", "toxic").collect()
    ):
        if ordinary_total and toxic_total:
            is_selected |= (col("kind") == kind) & _is_discriminative(
                toxic_total / (ordinary_total + toxic_total), thresholds
            )
    selected_terms = counts_df.filter(is_selected).toArrow()

    kind = selected_terms["kind"].to_numpy()
    last, first = (
        selected_terms[name].to_numpy().view(np.uint64) for name in ("last", "first")
    )
    words = last[kind == _WORD]
    # Both words of a discriminative bigram need per-class counts, unless either is already discriminative on its own.
    is_phrase = (kind == _PAIR) & ~np.isin(last, words) & ~np.isin(first, words)
    words = np.unique(np.concatenate([words, last[is_phrase], first[is_phrase]]))
    return Vocabulary(words, np.sort(last[kind == _STEM]))


def _is_discriminative(toxic_fraction: float, thresholds: EvidenceThresholds) -> Column:
    toxic = col("toxic")
    ordinary = col("ordinary")

    def g_test_term(observed: Column, fraction: float) -> Column:
        return when(
            observed > 0, observed * log(observed / ((toxic + ordinary) * fraction))
        ).otherwise(0)

    g_statistic = 2 * (
        g_test_term(toxic, toxic_fraction) + g_test_term(ordinary, 1 - toxic_fraction)
    )
    is_overrepresented = toxic / toxic_fraction >= thresholds.ratio * ordinary / (
        1 - toxic_fraction
    )
    return is_overrepresented & (g_statistic >= thresholds.g_statistic)


def _pooled_continuation_probs(
    class_counts: list[NgramCounts], num_symbols: int
) -> np.ndarray:
    """Return each symbol's fraction of the distinct n-grams pooled across both classes, with add-one smoothing."""
    pooled_counts = 1 + sum(
        np.bincount(counts.columns[0], minlength=num_symbols) for counts in class_counts
    )
    return pooled_counts / pooled_counts.sum()
