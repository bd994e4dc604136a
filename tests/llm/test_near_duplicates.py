"""Tests for the parity-sketch join and MinHash against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.comparing import to_normalized_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    brute_force_similar_pairs,
    replace_random_words,
    prose,
    shingle_set,
    table,
)
from wardlake.llm import candidates
from wardlake.llm.minhash import fingerprint, estimate_jaccard, near_duplicates
from wardlake.llm.parity_join import (
    jaccard_join,
    compute_segment_keys,
    compute_parity_bits,
)
from wardlake.llm.queries import jaccard_classes, minhash_classes
from wardlake.llm.shingles import ShingleSimilarity

parametrize_searches = pytest.mark.parametrize(
    "search", [jaccard_join, near_duplicates]
)


def make_edge_case_corpus() -> dict[int, str | None]:
    """Build a corpus of near-duplicate edge cases.

    Covers a cluster near the similarity threshold, a transitive chain, exact duplicates, shared
    boilerplate and shingle counts on both sides of a size band boundary.
    """
    base = prose(1, 150)
    chain = [prose(2, 200)]
    boilerplate = prose(3, 60)
    for step in range(8):
        chain.append(replace_random_words(chain[-1], 3, step))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *[base] * 5,
        prose(4, 30_000),
        replace_random_words(prose(4, 30_000), 300, 0),
    ]
    texts += [replace_random_words(base, 1 + seed % 5, seed) for seed in range(50)]
    texts += [f"{boilerplate} {prose(100 + seed, 5 + 3 * seed)}" for seed in range(12)]
    texts += [
        " ".join(prose(5, 200).split()[: n_shingles + 4])
        for n_shingles in (4, 5, 51, 64, 80, 101, 127, 158)
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, start=-3))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 400),
    st.integers(0, 100),
    st.integers(0, 10**6),
    st.sampled_from([30, 50, 80, 95, 100]),
)
def test_sets_at_threshold_share_more_segment_keys_than_can_be_pruned(
    overlap, split_percent, seed, percent
):
    similarity = ShingleSimilarity(width=1, percent=percent)
    difference = overlap * (100 - percent) // percent
    words = [f"{seed}-{i}" for i in range(overlap + difference)]
    offset = difference * split_percent // 100
    sets = similarity.sets(
        pa.array([" ".join(words[: offset + overlap]), " ".join(words[offset:])])
    )
    assert similarity.links(sets[0], sets[1])

    left_bands, right_bands = compute_segment_keys(sets, similarity).to_pylist()
    assert any(
        len({*left["keys"]} & {*right["keys"]}) > left["spare"]
        for left in left_bands
        for right in right_bands
    )
    assert (
        np.bitwise_count(np.bitwise_xor(*compute_parity_bits(sets))).sum() <= difference
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=40), min_size=2, max_size=5))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    sets = ShingleSimilarity().sets(pa.array(texts))
    assert list(sets.sizes()) == [len(shingle_set(text)) for text in texts]
    assert len(np.intersect1d(sets[0], sets[1])) == len(
        shingle_set(texts[0]) & shingle_set(texts[1])
    )


@parametrize_searches
def test_clusters_and_links_are_complete_when_groups_span_many_blocks(
    spark, as_if_large, monkeypatch, search
):
    monkeypatch.setattr(candidates, "BLOCK_DOCUMENTS", 8)
    texts = make_edge_case_corpus()
    result = search(table(spark, "documents", texts.items()))
    assert to_normalized_rows(result.classes()) == brute_force_components(texts)

    representatives = {
        doc_id for (doc_id,) in result.copies.select("representative").collect()
    }
    assert set(to_normalized_rows(result.links())) == brute_force_similar_pairs(
        {doc_id: texts[doc_id] for doc_id in representatives}
    )

    n_links = Counter(
        doc_id for link in brute_force_similar_pairs(texts) for doc_id in link
    )
    assert to_normalized_rows(result.link_counts()) == [
        (doc_id, n_links[doc_id]) for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize("query", [jaccard_classes, minhash_classes])
def test_sample_clusters_match_brute_force(spark, small_sample, query):
    docs = pq.read_table(f"{small_sample}/documents.parquet").to_pydict()
    assert to_normalized_rows(query(spark, small_sample)) == brute_force_components(
        dict(zip(docs["doc_id"], docs["text"]))
    )


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids_and_extra_columns(spark):
    text, other_text = prose(1), prose(2)
    rows = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 1, 0)),
        (3, "short"),
        (3, other_text),
        (4, other_text),
        (None, text),
        (5, None),
    ]
    docs = table(spark, "documents", rows).withColumns(
        {name: lit("mine") for name in ("row", "label", "text_hash")}
    )
    deduplicated = jaccard_join(docs).keep_one_per_class(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_normalized_rows(deduplicated.select("doc_id", "text")) == [
        (None, text),
        (1, text),
        (3, other_text),
        (5, None),
    ]


def test_shared_boilerplate_does_not_create_large_candidate_groups(spark):
    texts = [f"{prose(0, 60)} {prose(1 + i // 2, 150)} ending{i}" for i in range(600)]
    sizes = (
        jaccard_join(table(spark, "documents", enumerate(texts)))
        .members.groupBy("hood")
        .count()
    )
    assert {size for _, size in sizes.collect()} == {2}


@parametrize_searches
def test_empty_input_returns_no_clusters(spark, search):
    assert search(table(spark, "documents", [])).classes().isEmpty()


def test_minhash_estimates_jaccard_similarity(spark):
    text = prose(1, 400)
    pairs = [
        (text, replace_random_words(text, n_edits, n_edits))
        for n_edits in (0, 3, 10, 40, 400)
    ]
    pairs += [(edge_case, edge_case) for edge_case in EDGE_CASE_TEXTS] + [
        (None, ""),
        ("", text),
        (prose(2, 90_000), prose(2, 45_000)),
    ]
    df = spark.createDataFrame(pairs, "one string, other string")
    for left, right, estimate in df.select(
        "*", estimate_jaccard(fingerprint("one"), fingerprint("other"))
    ).collect():
        left = shingle_set(left)
        right = shingle_set(right)
        assert estimate == (
            1
            if left == right
            else pytest.approx(len(left & right) / len(left | right), abs=0.14)
        )


@pytest.mark.parametrize("present", [[], [1], [0, 2]])
def test_jaccard_estimate_is_null_for_null_fingerprint(spark, present):
    signature = fingerprint(lit(prose(1)))
    nullable_signature = when(col("id").isin(present), col("whole"))
    df = (
        spark.range(3, numPartitions=1)
        .withColumn("whole", signature)
        .select("id", estimate_jaccard("whole", nullable_signature))
    )
    assert to_normalized_rows(df) == [
        (row_id, 1.0 if row_id in present else None) for row_id in range(3)
    ]


def test_fetch_texts_does_not_shuffle_after_join(
    spark, as_if_large, monkeypatch, capsys
):
    versions = [(1, prose(1)), (1, prose(1)), (1, "short"), (2, prose(2))]
    docs = spark.createDataFrame(versions, "doc_id long, text string")
    duplicate_groups = candidates.group_exact_duplicates(docs, ShingleSimilarity())
    materialize = candidates.materialize
    monkeypatch.setattr(
        candidates,
        "materialize",
        lambda df, label: df if label == "texts" else materialize(df, label),
    )
    texts = candidates.fetch_texts(docs, duplicate_groups)
    texts.explain()
    post_join_plan, _ = capsys.readouterr().out.split("SortMergeJoin")
    assert "Exchange" not in post_join_plan
    assert to_normalized_rows(texts.select("doc_id", "text")) == [
        (1, prose(1)),
        (2, prose(2)),
    ]
