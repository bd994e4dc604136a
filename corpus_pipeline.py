"""Pipeline that turns raw documents into a tokenized training corpus.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory whose `documents`
and `labels` tables are used to train the two classifiers. All stages but the last return rows of
`docs` unchanged. Each result is materialized before the next stage reads it, so losing an executor
only triggers recomputation within one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from wardlake.llm.bpe import encode
from wardlake.llm.mixing import resample_documents
from wardlake.llm.parity_join import jaccard_join
from wardlake.llm.quality_ranking import drop_low_quality
from wardlake.llm.queries import (
    train_quality_model,
    train_toxicity_model,
    load_default_encoding,
)
from wardlake.llm.tables import read_table
from wardlake.llm.toxicity import drop_toxic
from wardlake.session import create_session
from wardlake.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold or have null or blank text."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir, docs))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Rows with no words or a null ID are kept."""
    return jaccard_join(docs).keep_one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing sources, languages and topics. Null counts as a source or language."""
    return resample_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, lang, source, n_tokens and token_ids per document. Null or empty text yields no tokens."""
    encoded = docs.select(
        "doc_id",
        "lang",
        "source",
        encode("text", load_default_encoding()).alias("token_ids"),
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty corpus yields an empty DataFrame."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(create_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
