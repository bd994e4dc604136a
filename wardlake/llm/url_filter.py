"""URL filtering with allow/block rules, falling back to the likelihood ratio of two character n-gram models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substring,
    translate,
    when,
)

from wardlake.llm.batches import make_text_udf, utf8_bytes
from wardlake.llm.ngram_models import NgramCounts, NgramModel
from wardlake.llm.training import Calibration, calibrate_on_all, probability
from wardlake.llm.words import START_SYMBOL, sliding_windows
from wardlake.operators.joins import lookup
from wardlake.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# The alphabet is the start-of-URL symbol plus the 256 byte values.
_NUM_SYMBOLS = START_SYMBOL + 1 + 256

# Shard n-grams by this many symbols preceding the last one, so contexts at least this long never span shards.
_SHARD_SYMBOLS = 2

# Fixed-point unit for log ratios. Summing integers makes the result independent of row order.
_NATS_PER_UNIT = 2.0**-32


@dataclass(frozen=True)
class Rule:
    """An allow/block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule says {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Two Markov models stored in `counts`, a materialized table of `gram` frequencies per verdict.

    The table grows with the corpus, so no process loads it in full. Each task builds the models one shard at a time.
    """

    counts: DataFrame
    order: int
    min_context_count: int
    calibration: Calibration = Calibration()

    def with_log_ratio(self, df: DataFrame) -> DataFrame:
        """Add `log_ratio`, the block-to-allow log-likelihood ratio in nats per byte (0 for a null or empty `url`)."""
        ratios_df = materialize(
            self.log_ratios(df).toDF("url", "_log_ratio"), "url_ratios"
        )
        scored_df = lookup(df, ratios_df, "url", "left").select(df["*"], "_log_ratio")
        return scored_df.withColumn("log_ratio", coalesce("_log_ratio", lit(0.0))).drop(
            "_log_ratio"
        )

    def log_ratios(self, df: DataFrame) -> DataFrame:
        """Return `url` and `log_ratio` for each distinct non-empty URL."""
        distinct_df = df.select("url").filter(col("url") != "").distinct()
        urls_df = materialize(
            distinct_df.withColumn("number", monotonically_increasing_id()), "urls"
        )
        ngrams_df = urls_df.select("number", _url_ngrams(self.order))
        ratios_df = materialize(
            self._gram_ratios(ngrams_df.select("gram").distinct()), "gram_ratios"
        )
        mean_ratio = F.sum("units") * _NATS_PER_UNIT / count("*")
        mean_ratios_df = (
            lookup(ngrams_df, ratios_df, "gram")
            .groupBy("number")
            .agg(mean_ratio.alias("log_ratio"))
        )
        return urls_df.join(mean_ratios_df, "number").drop("number")

    def _gram_ratios(self, ngrams_df: DataFrame) -> DataFrame:
        """Return each distinct n-gram with its fixed-point log ratio in `units`.

        Contexts shorter than the shard key are aggregated across shards. The alphabet size bounds their cardinality.
        """
        order = self.order
        min_context_count = self.min_context_count
        prefix_groups = self.counts.groupBy(
            substring("gram", 1, _SHARD_SYMBOLS).alias("gram")
        )
        prefix_counts = prefix_groups.agg(
            *[F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)]
        ).toArrow()
        global_models = _build_ngram_models(
            prefix_counts, min(order, _SHARD_SYMBOLS), min_context_count
        )

        def score_shard(counts: pa.Table, query_ngrams: pa.Table) -> pa.Table:
            columns = _ngrams_to_columns(query_ngrams["gram"], order)
            allow_probs, block_probs = (
                replace(
                    shard_model,
                    orders=[*global_model.orders, *shard_model.orders[_SHARD_SYMBOLS:]],
                ).probabilities(columns)
                for global_model, shard_model in zip(
                    global_models,
                    _build_ngram_models(counts, order, min_context_count),
                    strict=True,
                )
            )
            units = np.rint(np.log(block_probs / allow_probs) / _NATS_PER_UNIT).astype(
                np.int64
            )
            return pa.table({"gram": query_ngrams["gram"], "units": units})

        shard_key = substring("gram", 2, _SHARD_SYMBOLS)
        count_groups, query_groups = (
            df.withColumn("shard", shard_key).groupBy("shard")
            for df in (self.counts, ngrams_df)
        )
        return count_groups.cogroup(query_groups).applyInArrow(
            score_shard, "gram binary, units long"
        )


def apply_url_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, plus the longest matching `rule` and its `verdict`.

    `rule` and `verdict` are null if no rule matches. Block rules take precedence among rules of equal
    length. A URL that is null or lacks `://` gets an empty host and path.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed_df = pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )

    def get_matching_rule_field(field: str) -> Column:
        values = [
            when(rule.fits(col("host"), col("path")), getattr(rule, field))
            for rule in sorted_rules
        ]
        return coalesce(*values, lit(None).cast("string"))

    return parsed_df.withColumns(
        {
            "rule": get_matching_rule_field("name"),
            "verdict": get_matching_rule_field("verdict"),
        }
    )


def fit_url_model(
    verdicts_df: DataFrame, order: int = 6, min_context_count: int = 4
) -> UrlModel:
    """Fit variable-order Markov models on distinct (`url`, `verdict`) pairs, ignoring null verdicts.

    About 20% of the URLs are held out from training to calibrate the log ratio. If the holdout set
    lacks either verdict, the model predicts 0.5 for every URL.
    """
    labelled_df = verdicts_df.select(
        "url", (col("verdict") == BLOCK).cast("int").alias("label")
    )
    examples_df = materialize(labelled_df.dropna().distinct(), "examples")
    is_held_out = crc32("url") % 5 == 0
    ngram_groups = (
        examples_df.filter(~is_held_out)
        .select("label", _url_ngrams(order))
        .groupBy("gram")
    )
    counts_df = ngram_groups.agg(
        F.sum(1 - col("label")).alias(ALLOW), F.sum("label").alias(BLOCK)
    )
    model = UrlModel(materialize(counts_df, "url_grams"), order, min_context_count)
    holdout_df = examples_df.filter(is_held_out)
    scored_df = holdout_df.join(model.log_ratios(holdout_df), "url", "left")
    return replace(
        model, calibration=calibrate_on_all(scored_df, coalesce("log_ratio", lit(0.0)))
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `apply_url_rules` columns, `log_ratio` and `block_probability` to `pages` (url).

    Existing columns with those names are overwritten. A URL with no matching rule is blocked if its
    probability exceeds the threshold. If `model` is omitted, one is fitted on the rule verdicts.
    Null or empty URLs get a log ratio of 0, and an uncalibrated model predicts 0.5. Duplicate rows are kept.
    Each distinct URL is scored once and joined back, so leave wide columns out of `pages` where possible.
    """
    verdicts_df = apply_url_rules(pages, rules)
    model = model or fit_url_model(verdicts_df)
    scored_df = model.with_log_ratio(verdicts_df)
    block_probability = probability(model.calibration.logit(col("log_ratio")))
    model_verdict = when(block_probability > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.withColumns(
        {
            "block_probability": block_probability,
            "verdict": coalesce("verdict", model_verdict),
        }
    )


def _url_ngrams(order: int) -> Column:
    """Explode `url` into one `gram` per byte, holding that byte's symbol followed by the preceding symbols.

    UTF-8 never uses the value 255, so each symbol still fits in one byte after the offset is added.
    """

    def extract_ngrams(urls: pa.Array) -> pa.Array:
        encoded = utf8_bytes(pc.ascii_lower(urls))
        symbols = np.column_stack(
            sliding_windows(
                encoded.with_values(encoded.values + np.uint8(START_SYMBOL + 1)), order
            )
        )
        packed = pa.Array.from_buffers(
            pa.binary(order), len(symbols), [None, pa.py_buffer(symbols.tobytes())]
        )
        return pa.ListArray.from_arrays(
            pa.array(encoded.offsets, pa.int32()), packed.cast(pa.binary())
        )

    return explode(make_text_udf(extract_ngrams, "array<binary>")("url")).alias("gram")


def _ngrams_to_columns(ngrams: pa.ChunkedArray, order: int) -> list[np.ndarray]:
    """Unpack n-grams into the column layout returned by `sliding_windows`."""
    symbols = (
        utf8_bytes(ngrams.combine_chunks()).values
        if len(ngrams)
        else np.empty(0, np.uint8)
    )
    return list(symbols.reshape(-1, order).T)


def _build_ngram_models(
    counts: pa.Table, order: int, min_context_count: int
) -> list[NgramModel]:
    """Build the n-gram models for allowed and blocked URLs from the given, possibly partial, counts."""
    columns = _ngrams_to_columns(counts["gram"], order)
    uniform_probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    verdict_freqs = [counts[verdict].to_numpy() for verdict in (ALLOW, BLOCK)]
    class_counts = [
        NgramCounts([column[freqs > 0] for column in columns], freqs[freqs > 0])
        for freqs in verdict_freqs
    ]
    return [
        NgramModel.variable_order(ngram_counts, uniform_probs, min_context_count)
        for ngram_counts in class_counts
    ]
