import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.comparing import assert_tables_equal, to_normalized_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, runs_python, table
from wardlake.llm.mixing import (
    CELLS_PER_TASK,
    Mixture,
    TemperatureTarget,
    sample_mixture,
    resample_documents,
    rake,
)
from wardlake.llm.queries import mixture_draws

TARGETS = {
    "topic": {"legal": 1, "general": 3},
    "lang": {"en": 0.6, None: 0.4},
    "source": {"hot": 0.4, "books": 0.3, "news": 0.3},
}


@pytest.fixture(params=[CELLS_PER_TASK, 0], ids=["few_cells", "many_cells"])
def with_any_number_of_cells(request, monkeypatch) -> None:
    monkeypatch.setattr("wardlake.llm.mixing.CELLS_PER_TASK", request.param)


def make_skewed_documents(spark):
    """Build a corpus skewed towards one source, with a language distribution that varies by source."""
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["hot", "books", "news", "unwanted"], [6, 2, 1.5, 0.5])[0]
        lang = "en" if rng.random() < (0.9 if source == "hot" else 0.5) else None
        rows.append(
            (
                doc_id,
                "License " * (rng.random() < 0.15) + "word " * rng.randint(1, 30),
                lang,
                source,
            )
        )
    return table(spark, "documents", rows)


def test_expected_and_sampled_token_counts_meet_all_targets(
    spark, as_if_large, with_any_number_of_cells
):
    sampled = sample_mixture(
        make_skewed_documents(spark), Mixture(TARGETS, fraction=0.33)
    )
    assert not runs_python(sampled)
    pdf = sampled.toPandas().fillna({"lang": "none"})
    assert len(pdf) == 20_000 and pdf.probability.max() == 1 and pdf.copies.max() == 1
    assert not pdf[pdf.source == "unwanted"].copies.any()
    budget = 0.33 * pdf.n_tokens.sum()
    for dimension, weights in TARGETS.items():
        for value, weight in weights.items():
            group = pdf[pdf[dimension] == (value or "none")]
            target_tokens = budget * weight / sum(weights.values())
            assert group.n_tokens @ group.probability == pytest.approx(
                target_tokens, rel=0.005
            )
            assert group.n_tokens @ group.copies == pytest.approx(
                target_tokens, rel=0.06
            )


def test_raking_matches_iterative_proportional_fitting(spark, with_any_number_of_cells):
    tokens = np.array([[50, 10], [5, 35]])
    row_targets = np.array([0.3, 0.7])
    column_targets = np.array([0.5, 0.5])
    fitted = tokens.astype(float)
    for _ in range(200):
        fitted *= (10 * row_targets / fitted.sum(axis=1))[:, None]
        fitted *= 10 * column_targets / fitted.sum(axis=0)

    rows = [(index, int(count)) for index, count in np.ndenumerate(tokens)]
    cells = spark.createDataFrame(rows, "cell struct<a: int, b: int>, tokens long")
    raked = rake(
        cells,
        Mixture(
            {"a": {0: 3, 1: 7}, "b": TemperatureTarget(0)}, fraction=0.1, tolerance=1e-4
        ),
    )
    actual = to_normalized_rows(
        raked.select("cell.*", col("tokens") * col("probability"))
    )
    assert [n_tokens for *_, n_tokens in actual] == pytest.approx(
        fitted.ravel(), rel=0.01
    )


def test_small_source_is_upsampled_to_max_copies(spark):
    docs = table(
        spark,
        "documents",
        [
            (doc_id, "a b", "en", "small" if doc_id < 5 else "big")
            for doc_id in range(500)
        ],
    )
    resampled = resample_documents(
        docs, Mixture({"source": TemperatureTarget(0)}, max_copies=3)
    )
    assert to_normalized_rows(
        resampled.where("source = 'small'").groupBy("doc_id").count()
    ) == [(doc_id, 3) for doc_id in range(5)]


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice", "en", "s"),
        (50, "twice", "en", "s"),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("topic", "cell", "row", "copies", "probability")
    }
    docs = table(spark, "documents", rows).withColumns(conflicting_columns)
    assert_tables_equal(resample_documents(docs, Mixture(fraction=1e6)), docs)
    assert resample_documents(docs.limit(0)).isEmpty()


def test_default_mixture_samples_half_of_tokens_deterministically(spark, sample):
    sampled = mixture_draws(spark, sample)
    expected, total = sampled.agg(
        F.sum(col("n_tokens") * col("probability")), F.sum("n_tokens")
    ).first()
    assert expected == pytest.approx(total / 2, rel=0.01)
    resampled = resample_documents(
        spark.read.parquet(f"{sample}/documents.parquet").repartition(3)
    )
    assert to_normalized_rows(resampled.select("doc_id")) == to_normalized_rows(
        sampled.where("copies = 1").select("doc_id")
    )
