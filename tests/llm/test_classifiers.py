"""Tests for the toxicity classifier, quality ranking and their shared utilities."""

import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_tables_equal, to_normalized_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TOXIC_WORDS,
    replace_random_words,
    junk,
    prose,
    table,
    write_corpus,
)
from wardlake.llm import queries
from wardlake.llm.batches import Ragged
from wardlake.llm.ngram_models import NgramCounts, NgramModel
from wardlake.llm.quality_ranking import (
    drop_low_quality,
    fit_labels,
    fit_preferences,
    with_quality,
    with_threshold,
)
from wardlake.llm.queries import quality_scores, toxicity_scores
from wardlake.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from wardlake.llm.training import SampleLimits, labelled_sample
from wardlake.llm.words import sliding_windows

parametrize_queries = pytest.mark.parametrize(
    "query, label, fold, folds",
    [(toxicity_scores, "toxic", 1, 3), (quality_scores, "quality", 2, 4)],
)


def make_labelled_sample(spark, negatives: list[str], positives: list[str]):
    return spark.createDataFrame(
        [(0, text) for text in negatives] + [(1, text) for text in positives],
        "label int, text string",
    )


def make_edge_case_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(0)),
        (50, prose(1)),
        (50, prose(1)),
        (51, prose(2, 200_000)),
    ]
    return table(spark, "documents", rows).withColumns(
        {name: lit("mine") for name in ("score", "row", "strength")}
    )


@parametrize_queries
def test_held_out_documents_are_classified_accurately(
    spark, large_sample, query, label, fold, folds
):
    scores = query(spark, large_sample).toPandas()
    assert len(scores) == pq.read_metadata(f"{large_sample}/documents.parquet").num_rows
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{large_sample}/labels.parquet").to_pandas()
    )
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() > 0.98
        and is_correct.groupby(held_out[label]).mean().min() > 0.9
    )


@parametrize_queries
def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, small_sample, tmp_path, query, label, fold, folds
):
    docs, labels = (
        to_normalized_rows(pq.read_table(f"{small_sample}/{name}.parquet"))
        for name in ("documents", "labels")
    )
    flipped = [
        (i, 1 - a, 1 - b) if zlib.crc32(str(i).encode()) % folds == fold else (i, a, b)
        for i, a, b in labels
    ]
    modified_dir = write_corpus(
        tmp_path, documents=[row[:2] for row in reversed(docs)], labels=flipped
    )
    assert_tables_equal(query(spark, modified_dir), query(spark, small_sample))


def test_detects_toxic_words_and_phrases_at_any_position(spark):
    # In this synthetic data, the phrase "go jump" is toxic but neither word is on its own.
    def make_benign_text(seed: int) -> str:
        return replace_random_words(prose(seed), 6, seed, ["go", "jump"])

    toxic_train = [
        replace_random_words(
            prose(seed), 3, seed, TOXIC_WORDS if seed % 2 else ["go jump"]
        )
        for seed in range(300, 400)
    ]
    model = fit_toxicity(
        make_labelled_sample(
            spark, list(map(make_benign_text, range(300))), toxic_train
        )
    )
    toxic_test = [
        replace_random_words(prose(500), 3, 0, TOXIC_WORDS),
        replace_random_words(prose(501), 3, 0, ["SNARKLE!!", "(Grumbleworts)"]),
        replace_random_words(prose(502), 4, 0, ["go jump"]),
        f"{prose(503)} {' '.join(TOXIC_WORDS * 3)}",
        f"{prose(504, 5000)} {replace_random_words(prose(505, 5000), 400, 0, TOXIC_WORDS)}",
    ]
    docs = table(
        spark,
        "documents",
        enumerate([*toxic_test, *map(make_benign_text, range(600, 640))]),
    )
    assert to_normalized_rows(drop_toxic(docs, model).select("doc_id")) == [
        (doc_id,) for doc_id in range(5, 45)
    ]

    edge_cases = make_edge_case_documents(spark)
    assert_tables_equal(drop_toxic(edge_cases, model), edge_cases)
    assert (
        to_normalized_rows(
            with_toxicity(edge_cases, model).where("doc_id < 3").select("score")
        )
        == [(0.0,)] * 3
    )


def test_kneser_ney_matches_reference_and_smoothed_probabilities_sum_to_one():
    tokens = np.random.default_rng(0).integers(1, 5, 60)
    bigrams = Counter(zip(*sliding_windows(Ragged.of_sizes(tokens, [60]), 2)))
    ngram_counts = NgramCounts(
        list(np.array(list(bigrams)).T), np.array(list(bigrams.values()))
    )
    base_probs = np.full(6, 1 / 6)
    kneser_ney = NgramModel.kneser_ney(ngram_counts, base_probs, wildcard=-1)

    def interpolate(counts: Counter, symbol: int, backoff_prob: float) -> float:
        return (
            (max(counts[symbol] - 0.75, 0) + 0.75 * len(counts) * backoff_prob)
            / counts.total()
            if counts
            else backoff_prob
        )

    for prev_symbol in range(6):
        columns = [np.arange(6), np.full(6, prev_symbol)]
        successor_counts = Counter(
            {
                symbol: count
                for (symbol, context), count in bigrams.items()
                if context == prev_symbol
            }
        )
        continuation_counts = Counter(symbol for symbol, _ in bigrams)
        expected = [
            interpolate(
                successor_counts,
                symbol,
                interpolate(continuation_counts, symbol, 1 / 6),
            )
            for symbol in range(6)
        ]
        assert kneser_ney.probabilities(columns) == pytest.approx(expected)
        for model in (
            NgramModel.kneser_ney(ngram_counts, base_probs, wildcard=1),
            NgramModel.variable_order(ngram_counts, base_probs, 14),
        ):
            assert model.probabilities(columns).sum() == pytest.approx(1)


def test_preference_model_ranks_unseen_documents_and_quantile_sets_drop_rate(spark):
    pairs = spark.createDataFrame(
        [(prose(seed), junk(seed)) for seed in range(40)],
        "preferred string, other string",
    )
    model = fit_preferences(pairs)
    docs = table(
        spark,
        "documents",
        [(seed, junk(seed) if seed < 120 else prose(seed)) for seed in range(100, 200)],
    )
    for quantile, min_retained_id in [(0, 100), (0.2, 120), (1, 200)]:
        filtered = drop_low_quality(docs, with_threshold(model, docs, quantile))
        assert to_normalized_rows(filtered.select("doc_id")) == [
            (doc_id,) for doc_id in range(min_retained_id, 200)
        ]


def test_default_quantile_depends_on_corpus_not_label_distribution(spark):
    model = fit_labels(
        make_labelled_sample(
            spark, list(map(junk, range(40))), list(map(prose, range(40, 100)))
        )
    )
    clean = [(seed, prose(seed)) for seed in range(200, 260)]
    for low_quality in ([], [(seed, junk(seed % 5)) for seed in range(150)]):
        docs = table(spark, "documents", clean + low_quality)
        assert (
            to_normalized_rows(
                drop_low_quality(docs, with_threshold(model, docs)).select(
                    "doc_id", "text"
                )
            )
            == clean
        )

    edge_cases = make_edge_case_documents(spark)
    scores = (
        with_quality(edge_cases, with_threshold(model, edge_cases))
        .select("doc_id", "score")
        .collect()
    )
    assert len(scores) == edge_cases.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (0, 1, 2)] == [0, 0, 0]
    assert drop_low_quality(edge_cases, model).dtypes == edge_cases.dtypes


def test_class_balancing_from_sample_limit_does_not_raise_threshold(
    spark, tmp_path, monkeypatch
):
    # Label 10% of the synthetic prose as low quality, so the classes overlap and their priors determine the odds.
    docs = [(seed, junk(seed) if seed < 40 else prose(seed)) for seed in range(1000)]
    labels = [(seed, int(seed >= 40 and seed % 10 > 0), 0) for seed in range(1000)]
    corpus_dir = write_corpus(tmp_path, documents=docs, labels=labels)

    baseline_count = quality_scores(spark, corpus_dir).where("predicted = 0").count()
    monkeypatch.setattr(
        queries,
        "labelled_sample",
        partial(labelled_sample, bound=SampleLimits(rows=80)),
    )
    assert quality_scores(spark, corpus_dir).where(
        "predicted = 0"
    ).count() == pytest.approx(baseline_count, rel=0.2)


@pytest.mark.parametrize("texts", [[], [prose(0), prose(1)]])
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, texts):
    sample = make_labelled_sample(spark, [], texts)
    docs = table(spark, "documents", [(1, prose(5)), (2, junk(5))])
    assert drop_toxic(docs, fit_toxicity(sample)).count() == 2
    assert drop_low_quality(docs, with_threshold(fit_labels(sample), docs)).count() == 2


def test_labelled_sample_respects_per_label_limits(spark):
    docs = table(
        spark,
        "documents",
        [*[(doc_id, f"{doc_id:0100}") for doc_id in range(100)], (100, None)],
    )
    label_rows = [
        *[(doc_id, int(doc_id < 5)) for doc_id in range(200)],
        (0, 1),
        (7, None),
        (None, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    for limits, n_negatives in [
        (SampleLimits(), 95),
        (SampleLimits(rows=20, text_bytes=1050), 10),
    ]:
        assert to_normalized_rows(
            labelled_sample(docs, labels, limits).groupBy("label").count()
        ) == [(0, n_negatives), (1, 5)]
