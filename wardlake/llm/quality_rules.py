"""Quality rules using only Spark built-ins: length, repetition, and distance from a per-language reference.

Each document has two histograms: one over character classes, and one over its language's common
words plus an "other" bin. A language's reference distribution is each bin's median frequency in the corpus,
which is robust to a minority of low-quality documents. Texts are scanned twice and never shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    find_in_set,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wardlake.llm.words import WORD_PATTERN
from wardlake.operators.joins import lookup
from wardlake.storage.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Prose punctuation, uppercase letters, digits, and symbols. Whitespace is a fifth class, and all other letters a sixth.
CHARACTER_CLASSES = (
    r"""[.,;:'"()-]""",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[^\p{L}\p{M}\p{N}\s.,;:'"()-]""",
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_HISTOGRAMS = ("characters", "words")

# Round relative frequencies to this many decimals to bound the aggregation state of an exact median.
_SHARE_DECIMALS = 4


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. Histograms below their minimum count are too noisy to evaluate or include in a reference.

    Distance thresholds are specified for long texts. For shorter ones they are relaxed by `noise_allowance`
    times the divergence expected from sampling noise at that length. Noise grows with the number of bins,
    so words are also checked with just two bins (common and other), which is reliable from `min_words` up.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_characters: int = 200
    common_words: int = 16
    min_reference_documents: int = 10
    max_character_distance: float = 0.25
    max_word_distance: float = 0.2
    noise_allowance: float = 2.0


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and flags for every row of `docs` (doc_id, text, lang), including duplicates and null IDs.

    n_words, word_chars  number of words delimited by ASCII whitespace, and their total code points
    n_symbols            number of characters matching `SYMBOL_PATTERN`
    n_dup_lines          number of non-blank lines that duplicate an earlier line
    n_repeat_words       number of words covered by trigrams that occur more than once
    base_failed          the text has too few words or too many repeated words
    kept                 the text passes the base checks, and neither histogram is too far from its reference
    character_distance, word_distance  Jensen-Shannon distances, from 0 to 1

    Null text is treated as empty and fails the length check. A distance is null, and its check is skipped,
    if the text is too short or its language is null or has too few documents. Other columns are ignored.
    """
    texts_df = docs.select("doc_id", "lang", coalesce("text", lit("")).alias("text"))
    # Common words contain no commas, and a comma-separated string is much faster to search than an array.
    common_words_df = common_words(texts_df, rules).withColumn(
        "listed", array_join("common", ",")
    )
    profiles_df = materialize(
        _compute_text_profiles(lookup(texts_df, common_words_df, "lang", "left")),
        "profiles",
    )
    joined_df = lookup(
        profiles_df,
        _compute_reference_distributions(profiles_df, rules),
        "lang",
        "left",
    )

    distances, is_outlier = [], lit(False)
    for name, limit in zip(
        _HISTOGRAMS,
        (rules.max_character_distance, rules.max_word_distance),
        strict=True,
    ):
        distance, exceeds_limit = _compare_to_reference(
            name, col(name), col(f"usual_{name}"), limit, rules
        )
        is_outlier |= exceeds_limit
        distances.append(distance.alias(f"{name.removesuffix('s')}_distance"))
    _, exceeds_limit = _compare_to_reference(
        "words",
        *map(_common_vs_other_counts, ("words", "usual_words")),
        rules.max_word_distance,
        rules,
    )
    is_outlier |= exceeds_limit

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    flags = [
        base_failed.alias("base_failed"),
        (~base_failed & ~is_outlier).alias("kept"),
    ]
    return joined_df.select("doc_id", *COUNT_COLUMNS, *flags, *distances)


def common_words(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the alphabetic words with the highest document frequency per `lang`, in the `common` column."""
    words_df = docs.filter(isnotnull("lang")).select(
        "lang", explode(array_distinct(_split_on_whitespace())).alias("word")
    )
    counts = words_df.groupBy("lang", "word").count()
    # Filtering here would let Spark push the regex below the aggregation and evaluate it on every occurrence.
    is_word = col("word").rlike(r"\A[\p{L}\p{M}]+\z")
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(is_word.desc(), desc("count"), "word")
    )
    # Spark applies the rank limit per task first, so a language's full vocabulary never lands in one partition.
    top_words = (
        counts.withColumn("rank", rank)
        .filter((col("rank") <= rules.common_words) & is_word)
        .groupBy("lang")
    )
    return materialize(
        top_words.agg(sort_array(collect_list("word")).alias("common")), "common_words"
    )


def jensen_shannon_distance(counts: Column, total: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between `counts / total` and `reference`, which must sum to 1."""

    def bin_divergence(count: Column, ref_freq: Column) -> Column:
        freq = count / total
        doc_term, ref_term = (
            when(p > 0, p * log2(2 * p / (freq + ref_freq))).otherwise(0.0)
            for p in (freq, ref_freq)
        )
        return (doc_term + ref_term) / 2

    return sqrt(F.abs(_array_sum(zip_with(counts, reference, bin_divergence))))


def _compare_to_reference(
    name: str, counts: Column, reference: Column, limit: float, rules: QualityRules
) -> tuple[Column, Column]:
    """Return a histogram's distance from the reference, and whether it exceeds the noise-adjusted limit."""
    total = col(f"n_{name}")
    distance = when(
        _is_long_enough(name, rules), jensen_shannon_distance(counts, total, reference)
    )
    sampling_noise = (size(counts) - 1) / (8 * math.log(2) * greatest(total, lit(1)))
    return distance, coalesce(
        distance > sqrt(limit**2 + rules.noise_allowance * sampling_noise), lit(False)
    )


def _common_vs_other_counts(histogram: str) -> Column:
    other_count = element_at(histogram, -1)
    return array(_array_sum(col(histogram)) - other_count, other_count)


def _split_on_whitespace() -> Column:
    """Split `text` on every ASCII whitespace character. The non-empty tokens are its words."""
    return split(regexp_replace("text", r"[\x09-\x0D]", " "), " ")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _compute_text_profiles(texts_df: DataFrame) -> DataFrame:
    """Compute the count metrics and the character and word histograms for each text.

    Every array read inside a lambda is a column referenced more than once, so the optimizer does not inline it.
    """
    words, word_bins = col("words"), col("slots")
    bin_per_word = transform(words, lambda word: find_in_set(word, col("listed")))
    rows = (
        texts_df.withColumn("pieces", _split_on_whitespace())
        .withColumns(
            {"words": array_remove("pieces", ""), "n_spaces": size("pieces") - 1}
        )
        .transform(_with_repeat_words)
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("slots", array_remove(bin_per_word, 0))
        .withColumns(
            {
                "n_characters": length("text"),
                "marks": regexp_replace("text", r"[a-z ]+", ""),
            }
        )
    )

    # `marks` retains only a few percent of the characters, so scanning it once per class is cheap.
    class_counts = [
        regexp_count("marks", lit(pattern)) for pattern in CHARACTER_CLASSES
    ]
    char_histogram = array(
        col("n_characters") - col("n_spaces") - sum(class_counts),
        "n_spaces",
        *class_counts,
    )
    common_word_counts = transform(
        "common", lambda _, i: size(word_bins) - size(array_remove(word_bins, i + 1))
    )
    counts = {
        "n_words": size(words),
        "n_characters": col("n_characters"),
        "word_chars": col("n_characters") - col("n_spaces"),
        "n_symbols": regexp_count("marks", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
    }
    return rows.select(
        "doc_id",
        "lang",
        *[count.cast("long").alias(name) for name, count in counts.items()],
        char_histogram.alias("characters"),
        array_append(common_word_counts, size(words) - size(word_bins)).alias("words"),
    )


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add `n_repeat_words`. Trigrams are compared by 64-bit hash, and sorted only if there are duplicates."""
    words = col("words")
    hashes = col("hashes")
    sorted_hashes = col("in_order")
    trigram_hashes = transform(
        words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
    )
    indexed_hashes = arrays_zip(hashes, sequence(lit(1), size(hashes)).alias("start"))

    def is_repeated(_: Column, i: Column) -> Column:
        return (sorted_hashes[i] == get(sorted_hashes, i - 1)) | (
            sorted_hashes[i] == get(sorted_hashes, i + 1)
        )

    repeat_positions = transform(
        F.filter("windows.start", is_repeated),
        lambda start: array(start, start + 1, start + 2),
    )
    return (
        rows.withColumn(
            "hashes", F.slice(trigram_hashes, 1, greatest(size(words) - 2, lit(0)))
        )
        .withColumn(
            "windows",
            when(
                size(array_distinct(hashes)) < size(hashes), sort_array(indexed_hashes)
            ),
        )
        .withColumn("in_order", coalesce("windows.hashes", array()))
        .withColumn(
            "n_repeat_words",
            coalesce(array_size(array_distinct(flatten(repeat_positions))), lit(0)),
        )
    )


def _is_long_enough(histogram: str, rules: QualityRules) -> Column:
    return col(f"n_{histogram}") >= max(getattr(rules, f"min_{histogram}"), 1)


def _compute_reference_distributions(
    profiles_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return (lang, usual_characters, usual_words), deduplicating documents with identical histograms first."""
    eligible_df = profiles_df.filter(
        _is_long_enough("characters", rules) & _is_long_enough("words", rules)
    )
    distinct_df = eligible_df.select(
        "lang", "n_characters", "n_words", *_HISTOGRAMS
    ).distinct()

    def compute_reference(name: str) -> DataFrame:
        bins_df = distinct_df.select(
            "lang", f"n_{name}", posexplode(name).alias("bin", "count")
        )
        median = F.median(
            F.round(col("count") / col(f"n_{name}"), _SHARE_DECIMALS)
        ).alias("share")
        medians_df = bins_df.groupBy("lang", "bin").agg(
            median, F.count("*").alias("documents")
        )
        by_language = medians_df.filter(
            col("documents") >= rules.min_reference_documents
        ).groupBy("lang")
        freqs_df = by_language.agg(
            sort_array(collect_list(struct("bin", "share")))["share"].alias("shares")
        )
        normalized = transform(
            "shares", lambda freq: try_divide(freq, _array_sum(col("shares")))
        )
        return freqs_df.select("lang", normalized.alias(f"usual_{name}"))

    return materialize(
        compute_reference("characters").join(
            compute_reference("words"), "lang", "left"
        ),
        "references",
    )
