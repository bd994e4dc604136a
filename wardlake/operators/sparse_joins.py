"""Selective joins that prefilter with a Bloom filter to avoid shuffling unmatched rows.

Corrections, orphans and duplicates are a small fraction of a table but quickly grow too large to
broadcast. A Bloom filter of their keys has at most `FILTER_WORDS` rows, so it can always be broadcast.
Rows it rejects skip the shuffle, and the rest are joined exactly. At `MAX_PREFILTER_KEYS` keys the
false positive rate is about 5%; above that, a regular join is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, isnull, lit

from wardlake.operators.joins import (
    fits_broadcast,
    fits_one_task,
    hash_join,
    lookup,
    with_match_flag,
)
from wardlake.operators.summaries import union_all
from wardlake.storage.scratch import materialize

FILTER_WORDS = 2**20
MAX_PREFILTER_KEYS = 10_000_000


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sample: DataFrame | None = None,
    repeated: bool = False,
) -> DataFrame:
    """Return the same result as `lookup`, optimized for a low match rate. Both sides may be read twice."""
    if fits_broadcast(table, repeated):
        return rows.join(broadcast(table), list(keys), how)
    if table.count() > MAX_PREFILTER_KEYS:
        return lookup(rows, table, keys, how, sample=sample, repeated=repeated)

    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({key_hash}, {FILTER_WORDS})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (40, 48, 56)
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )

    probed_df = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = expr(f"(_bits & ({bitmask})) <=> ({bitmask})")
    candidates, unmatched_df = (
        probed_df.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
    joined_df = lookup(
        candidates,
        table,
        keys,
        how,
        sample=rows if sample is None else sample,
        repeated=repeated,
    )
    return (
        union_all([joined_df, unmatched_df])
        if how in ("left", "left_anti")
        else joined_df
    )


def sparse_semi_join(
    rows: DataFrame, lookup_keys: DataFrame, key: str, *, repeated: bool = False
) -> DataFrame:
    """Return rows whose `key` is in the distinct `lookup_keys`, most of which are expected to have no match."""
    if not fits_broadcast(lookup_keys, repeated):
        matched_keys = sparse_lookup(
            rows.select(key),
            materialize(lookup_keys, "wanted"),
            [key],
            "left_semi",
            repeated=repeated,
        )
        lookup_keys = materialize(matched_keys.distinct(), "occurring")
    return sparse_lookup(rows, lookup_keys, [key], "left_semi", repeated=repeated)


def flag_missing_keys(
    rows: DataFrame,
    reference_keys: DataFrame,
    key: str,
    flag_col: str,
    occurring: DataFrame,
    *,
    repeated: bool = False,
) -> DataFrame:
    """Add a boolean `flag_col` marking the few rows whose `key` is not in the distinct `reference_keys`.

    If the reference keys are too large to broadcast, an anti join finds the missing keys instead. This
    shuffles the distinct keys of `occurring` rather than full rows. `occurring` should be cheap to read
    and must contain every key in `rows`. Either way, each task hashes a bounded number of reference keys.
    """
    if fits_one_task(reference_keys, repeated):
        return with_match_flag(rows, reference_keys, key, flag_col).withColumn(
            flag_col, ~col(flag_col)
        )
    distinct_keys = occurring.select(key).distinct()
    if repeated:
        unmatched_keys = distinct_keys.join(
            reference_keys.hint("merge"), key, "left_anti"
        )
    else:
        unmatched_keys = hash_join(distinct_keys, reference_keys, [key], "left_anti")
    missing_keys = materialize(unmatched_keys, "missing")
    flagged_df = sparse_lookup(
        rows,
        missing_keys.withColumn(flag_col, lit(True)),
        [key],
        "left",
        sample=occurring,
    )
    return flagged_df.withColumn(flag_col, isnotnull(flag_col) | isnull(key))
