import math

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_tables_equal
from tests.llm.made_up import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    runs_python,
    run_reference_sql,
    table,
    write_corpus,
)
from wardlake.llm import quality_rules
from wardlake.llm.quality_rules import (
    COUNT_COLUMNS,
    jensen_shannon_distance,
    apply_quality_rules,
)
from wardlake.llm.queries import rule_verdicts


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_rule_counts_match_reference_sql(spark, small_sample, tmp_path, corpus):
    half_repeated = f"{prose(3, 15)} {prose(4, 30)} {prose(3, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 49),
        prose(1, 50),
        prose(2, 40_000) * 2,
        half_repeated,
    ]
    edge_cases = [
        (doc_id, text, [None, "en"][doc_id % 2]) for doc_id, text in enumerate(texts)
    ]
    corpus_dir = (
        small_sample
        if corpus == "sample"
        else write_corpus(tmp_path, documents=edge_cases if corpus == "odd" else [])
    )
    actual = rule_verdicts(spark, corpus_dir).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_tables_equal(actual, run_reference_sql("base_rule_counts", corpus_dir))


def test_rejects_only_outliers_within_each_language(spark, as_if_large, monkeypatch):
    materialized_dfs = []
    materialize = quality_rules.materialize
    monkeypatch.setattr(
        quality_rules,
        "materialize",
        lambda *args: materialized_dfs.append(args[0]) or materialize(*args),
    )
    keywords = " ".join(
        word for word in prose(7, 600).split() if word not in COMMON_WORDS
    )
    clean = [(seed, prose(seed, 50 + 10 * seed), "en") for seed in range(60)]
    low_quality = [
        (100 + seed, text, "en")
        for seed, text in enumerate([*map(junk, range(4)), keywords])
    ]
    edge_cases = [
        (200, junk(0), None),
        (201, junk(0), "rare"),
        (None, prose(0), "en"),
        clean[0],
    ]
    docs = table(spark, "documents", clean + low_quality + edge_cases).withColumns(
        {"words": lit(1), "kept": lit(0)}
    )

    results = apply_quality_rules(docs)
    rows = results.collect()
    assert len(rows) == docs.count()
    assert {row.doc_id for row in rows if not row.kept} == {
        doc_id for doc_id, *_ in low_quality
    }
    assert {row.doc_id for row in rows if row.word_distance is None} == {200, 201}
    assert not any(map(runs_python, [*materialized_dfs, results]))


def test_rejects_text_without_common_words_at_or_above_minimum_length(spark):
    # Synthetic data: keyword lists, and prose padded with keywords until a sixth of its words are common words.
    def make_keywords(seed: int, count: int) -> str:
        return " ".join(
            [
                word
                for word in prose(seed, 600).split()
                if word.lower().strip(".") not in COMMON_WORDS
            ][:count]
        )

    clean = [
        (seed, f"{prose(seed, 60)} {make_keywords(100 + seed, 50)}", "en")
        for seed in range(40)
    ]
    keyword_lists = [
        (count, make_keywords(200 + count, count), "en") for count in (50, 60, 80)
    ]
    results = apply_quality_rules(
        table(spark, "documents", clean + keyword_lists)
    ).collect()
    assert not any(row.base_failed for row in results)
    assert {row.doc_id for row in results if not row.kept} == {50, 60, 80}


def test_only_whole_words_count_as_common(spark):
    clean = [(doc_id, "für die " * (30 + doc_id), "de") for doc_id in range(20)]
    punctuated_doc = (100, "die,für für, ,die die. " * 20, "de")
    results = apply_quality_rules(table(spark, "documents", [*clean, punctuated_doc]))
    assert {(row.doc_id == 100, row.word_distance) for row in results.collect()} == {
        (False, 0),
        (True, 1),
    }


def test_jensen_shannon_distance(spark):
    def compute_distance(counts: list[int], reference: list[float]) -> float:
        return (
            spark.range(1)
            .select(
                jensen_shannon_distance(lit(counts), lit(sum(counts)), lit(reference))
            )
            .first()[0]
        )

    assert compute_distance([2, 6], [0.25, 0.75]) == 0
    assert compute_distance([5, 0], [0.0, 1.0]) == 1
    assert compute_distance([4, 0], [0.5, 0.5]) == pytest.approx(
        math.sqrt(1.5 - 0.75 * math.log2(3))
    )
