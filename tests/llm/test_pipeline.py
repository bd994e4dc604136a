import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TOXIC_WORDS,
    replace_random_words,
    junk,
    prose,
    write_corpus,
)
from wardlake.llm.batches import Ragged
from wardlake.llm.queries import load_default_encoding
from wardlake.storage.scratch import materialize

CLEAN = range(200)
JUNK = range(200, 240)
TOXIC = range(240, 280)
COPIES = range(280, 300)
ODD = range(300, 400)


@pytest.fixture
def planted(tmp_path) -> str:
    texts = {doc_id: prose(doc_id) for doc_id in CLEAN} | {
        doc_id: junk(doc_id) for doc_id in JUNK
    }
    texts |= {
        doc_id: replace_random_words(prose(doc_id), 3, doc_id, TOXIC_WORDS)
        for doc_id in TOXIC
    }
    texts |= {
        doc_id: replace_random_words(prose(doc_id % 7), doc_id % 2, doc_id, ["kalo"])
        for doc_id in COPIES
    }
    docs = [
        (doc_id, text, "en", f"source{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in texts
        if doc_id % 5
    ]
    return write_corpus(
        tmp_path,
        documents=[*docs, docs[9], *zip(ODD, EDGE_CASE_TEXTS)],
        labels=[*labels, (0, None, None)],
    )


def test_each_stage_removes_only_its_target_documents(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet").withColumns(
        {"score": lit("mine"), "row": lit(1)}
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted), name)
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(
                doc_id
                for (doc_id,) in docs.select("doc_id").collect()
                if doc_id not in ODD
            )
        )

    assert ids_by_stage[:3] == [
        sorted([9, *CLEAN, *TOXIC, *COPIES]),
        sorted([9, *CLEAN, *COPIES]),
        list(CLEAN),
    ]
    assert set(ids_by_stage[3]) < set(CLEAN) and len(ids_by_stage[3]) == pytest.approx(
        len(CLEAN) / 2, rel=0.25
    )

    encoded = corpus_pipeline.run(spark, planted).orderBy("doc_id").collect()
    token_ids = Ragged.of_sizes(
        np.concatenate([row.token_ids for row in encoded]),
        [row.n_tokens for row in encoded],
    )
    assert load_default_encoding().decode(token_ids) == [
        row.text for row in docs.orderBy("doc_id").collect()
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
