"""Queries that run each operator on its full input table in a corpus folder, with default settings."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, sha2, size

from wardlake.llm.bpe import BytePairEncoding, decode, encode
from wardlake.llm.minhash import near_duplicates
from wardlake.llm.mixing import sample_mixture
from wardlake.llm.parity_join import jaccard_join
from wardlake.llm.quality_ranking import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_labels,
    with_quality,
    with_threshold,
)
from wardlake.llm.quality_rules import apply_quality_rules
from wardlake.llm.tables import read_table
from wardlake.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    with_toxicity,
)
from wardlake.llm.training import in_fold, positive_label_fraction, labelled_sample
from wardlake.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from wardlake.llm.warc import build_page_index, read_chunks, write_archives
from wardlake.storage.scratch import scratch_path

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

VOCABULARY_FILE = "byte_bpe_50k.json"

# Maps each label to (fold held out from training, number of folds).
HELD_OUT_FOLDS = {"toxic": (1, 3), "quality": (2, 4)}


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference, and quality rule results."""
    return apply_quality_rules(read_table(spark, folder, "documents"))


def minhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using MinHash LSH with every match verified."""
    return near_duplicates(read_table(spark, folder, "documents")).classes()


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using the exact Jaccard join."""
    return jaccard_join(read_table(spark, folder, "documents")).classes()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using `URL_RULES` or a model trained on their decisions."""
    classified_df = classify_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def archived_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Archive all pages in `target` (default: a scratch folder) and return an index of the archive contents."""
    target = target or scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), target)
    return build_page_index(read_chunks(spark, target))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was `held_out` from training."""
    scored_df = with_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    return scored_df.select(
        *_prediction_columns("toxic", TOXICITY_THRESHOLD), "log_ratio"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    scored_df = with_quality(docs, train_quality_model(spark, folder, docs))
    return scored_df.select(
        *_prediction_columns("quality", QUALITY_THRESHOLD), "strength"
    )


def mixture_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's mixture cell, calibrated probability, and number of times sampled."""
    return sample_mixture(read_table(spark, folder, "documents")).drop("row")


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, plus checksums of its token IDs and decoded text for validating shards."""
    encoding = load_default_encoding(tokenizer_dir)
    encoded_df = read_table(spark, folder, "documents").select(
        "doc_id", encode("text", encoding).alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        arrow_udf(_little_endian_digests, "string")("ids").alias("ids_sha256"),
        sha2(decode("ids", encoding), 256).alias("decoded_sha256"),
    )


def load_default_encoding(tokenizer_dir: str | None = None) -> BytePairEncoding:
    """Load `VOCABULARY_FILE` from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return BytePairEncoding.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return fit_toxicity(labelled_sample(*_read_training_tables(spark, folder, "toxic")))


def train_quality_model(
    spark: SparkSession, folder: str, docs: DataFrame
) -> QualityModel:
    """Train a quality model on the folder's labels and set its threshold from `docs`."""
    tables = _read_training_tables(spark, folder, "quality")
    return with_threshold(
        fit_labels(
            labelled_sample(*tables), good_share=positive_label_fraction(*tables)
        ),
        docs,
    )


def _read_training_tables(
    spark: SparkSession, folder: str, label: str
) -> tuple[DataFrame, DataFrame]:
    labels_df = read_table(spark, folder, "labels").filter(~_is_held_out(label))
    return read_table(spark, folder, "documents"), labels_df.select(
        "doc_id", col(label).alias("label")
    )


def _is_held_out(label: str) -> Column:
    return in_fold(col("doc_id"), *HELD_OUT_FOLDS[label])


def _prediction_columns(label: str, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _little_endian_digests(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )
