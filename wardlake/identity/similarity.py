"""Fuzzy matching of patient ids on name, birth date and birthplace.

Two records are similar if two of the three fields are equal and the third differs by a single edit:
first and last name are swapped, day and month are swapped, or the values match after deleting at most
one character from each. Case, accents and punctuation are ignored.

Single-edit matching avoids pairwise comparison. Each record gets a signature for every possible edit.
Similar records share a signature, so grouping by signature finds all of them.

Walk-in records are noisier, so they are also matched with up to four edits across all fields (see the
`slips` module). Candidate pairs are generated with edit-tolerant blocking keys and then verified.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    dayofmonth,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    make_date,
    md5,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    udf,
    unhex,
    when,
    xxhash64,
)

from wardlake.functions.text import normalize_for_matching
from wardlake.identity.documents import (
    find_linked_ids,
    find_shared_document_numbers,
    filter_unlinked_pairs,
    with_document_links,
)
from wardlake.identity.slips import (
    MAX_EDITS,
    are_close,
    letter_masks,
    offered_keys,
    sought_keys,
)
from wardlake.operators.components import with_min_node
from wardlake.operators.joins import lookup
from wardlake.plans.cleansing import filter_complete_rows
from wardlake.plans.records import RecordsLike, open_silver
from wardlake.session import run_concurrently
from wardlake.sources.feeds import PATIENTS
from wardlake.storage.scratch import materialize

PAIR_COLUMNS = ["patient_id", "matched_id"]

# Skewed blocking keys are salted into tiles of about this many profiles to spread comparisons across tasks.
TILE_PROFILES = 200


def propose_matches(
    spark: SparkSession, source: RecordsLike, *, chained: bool = False
) -> DataFrame:
    """Return similar id pairs not already linked by document numbers, for manual review.

    The schema is that of `similar_ids`. With `chained`, pairs that are linked only transitively
    are also included, flagged as `linked_through_others`.
    """
    return _build_match_proposals(
        open_silver(spark, source).raw(PATIENTS), similar_ids, chained
    )


def propose_walk_in_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Like `propose_matches`, with the `close_ids` of the patients and the folder's `walkin_patients.parquet`."""
    walk_ins = spark.read.parquet(f"{folder}/walkin_patients.parquet").select(
        *PATIENTS.columns
    )
    patients = open_silver(spark, folder).raw(PATIENTS).select(*PATIENTS.columns)
    return _build_match_proposals(walk_ins.union(patients), close_ids, chained=False)


def _build_match_proposals(
    bronze: DataFrame, find_pairs: Callable[[DataFrame], DataFrame], chained: bool
) -> DataFrame:
    shared_numbers = find_shared_document_numbers(bronze)
    pairs, linked_ids = run_concurrently(
        bronze.sparkSession,
        lambda: materialize(find_pairs(bronze), "pairs"),
        lambda: find_linked_ids(shared_numbers),
    )
    if not chained:
        return filter_unlinked_pairs(pairs, PAIR_COLUMNS, linked_ids)
    proposals = with_document_links(
        pairs, PAIR_COLUMNS, shared_numbers, linked_ids
    ).filter(~col("share_a_number"))
    return proposals.select(
        *pairs.columns, col("in_one_group").alias("linked_through_others")
    )


def similar_ids(bronze: DataFrame) -> DataFrame:
    """Pair each `patient_id` with `matched_id`, the minimum id that shares a signature with it.

    Ten registrations of one person produce nine pairs, not forty-five. Each pair includes its two
    closest normalized profiles and their `similarity`, which is 1 for an exact match.
    """
    return _with_closest_records(_find_single_edit_links(bronze))


def close_ids(bronze: DataFrame) -> DataFrame:
    """Extend `similar_ids` by pairing each id with the minimum id of every profile within `MAX_EDITS` of its own.

    Any two ids within that distance are paired directly or connected through ids with identical profiles.
    """
    links = run_concurrently(
        bronze.sparkSession,
        lambda: _find_single_edit_links(bronze),
        lambda: _find_multi_edit_links(bronze),
    )
    return _with_closest_records(links[0].unionByName(links[1]))


def _find_single_edit_links(bronze: DataFrame) -> DataFrame:
    # Only the few records that match another id on two fields need signatures.
    partial_matches = with_min_node(_split_into_parts(bronze), ["agreed"], "id")
    candidates = materialize(partial_matches.drop("smallest").distinct(), "candidates")
    # Spark sizes partitions by stored bytes, but each candidate explodes into dozens of signatures.
    repartitioned = candidates.repartition(
        bronze.sparkSession.sparkContext.defaultParallelism, "id", "profile"
    )
    record = struct("id", "profile").alias("record")
    positions = repartitioned.withColumn(
        "position", explode(sequence(lit(0), length("part") + 1))
    )
    signatures = positions.select(
        record, _deletion_signature(col("position")).alias("signature")
    )
    return with_min_node(signatures, ["signature"], "record").selectExpr(
        "record.id AS patient_id",
        "smallest.id AS matched_id",
        "record.profile",
        "smallest.profile AS matched_profile",
    )


def _find_multi_edit_links(bronze: DataFrame) -> DataFrame:
    records = materialize(
        _split_into_parts(bronze).selectExpr("id AS patient_id", "profile").distinct(),
        "records",
    )
    distinct_profiles = records.groupBy("profile").agg(
        F.min("patient_id").alias("smallest")
    )
    # Spark sizes partitions by stored bytes, but each profile expands to more than a hundred blocking keys.
    repartitioned = distinct_profiles.repartition(
        bronze.sparkSession.sparkContext.defaultParallelism, "smallest", "profile"
    )
    features = repartitioned.select(
        monotonically_increasing_id().alias("number"),
        struct("profile", "smallest").alias("record"),
        udf(letter_masks, "array<long>", useArrow=True)("profile").alias("letters"),
        udf(offered_keys, "array<string>", useArrow=True)("profile").alias("offered"),
        udf(sought_keys, "array<string>", useArrow=True)("profile").alias("sought"),
    )
    hashed_keys = {
        name: transform(name, lambda key: xxhash64(key))
        for name in ("offered", "sought")
    }
    profiles = materialize(features.withColumns(hashed_keys), "profiles")

    candidates = pairs = materialize(_find_candidate_pairs(profiles), "candidates")
    for side in ("one", "other"):
        pairs = lookup(
            pairs,
            profiles.select("number", "record").toDF(side, f"{side}_record"),
            side,
            sample=candidates,
        )
    verified_pairs = pairs.filter(
        udf(are_close, "boolean", useArrow=True)(
            "one_record.profile", "other_record.profile"
        )
    )
    directions = [
        struct(col(source_column).alias("own"), col(matched_column).alias("matched"))
        for source_column, matched_column in [
            ("one_record", "other_record"),
            ("other_record", "one_record"),
        ]
    ]
    matches = verified_pairs.select(inline(array(*directions))).selectExpr(
        "own.profile",
        "matched.smallest AS matched_id",
        "matched.profile AS matched_profile",
    )
    return lookup(records, materialize(matches, "matches"), "profile").filter(
        "patient_id > matched_id"
    )


def _find_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return profile number pairs (`one`, `other`) that match on a blocking key and pass the letter bitmask filter."""
    index_keys = profiles.selectExpr(
        "number AS one", "letters AS one_letters", "explode(offered) AS key"
    )
    probe_keys = profiles.selectExpr(
        "number AS other", "letters AS other_letters", "explode(sought) AS key"
    )
    tile_counts = index_keys.groupBy("key").agg(
        ceil(count("*") / TILE_PROFILES).alias("tiles")
    )
    skewed_keys = materialize(tile_counts.filter("tiles > 1"), "crowded")

    num_tiles = coalesce("tiles", lit(1))
    index_keys = lookup(index_keys, skewed_keys, "key", "left").withColumn(
        "tile", pmod(xxhash64("one"), num_tiles)
    )
    probe_keys = lookup(probe_keys, skewed_keys, "key", "left").withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    joined = lookup(probe_keys.drop("tiles"), index_keys.drop("tiles"), ["key", "tile"])

    def count_missing_letters(masks: str, other_masks: str) -> Column:
        return sum(
            expr(f"bit_count({masks}[{part}] & ~{other_masks}[{part}])")
            for part in range(2)
        )

    min_edits = greatest(
        count_missing_letters("one_letters", "other_letters"),
        count_missing_letters("other_letters", "one_letters"),
    )
    candidates = joined.filter((col("one") != col("other")) & (min_edits <= MAX_EDITS))
    return candidates.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    ).distinct()


def _with_closest_records(links: DataFrame) -> DataFrame:
    max_length = greatest(length("profile"), length("matched_profile"))
    similarity = (1 - levenshtein("profile", "matched_profile") / max_length).alias(
        "similarity"
    )
    return (
        links.filter(col("patient_id") != col("matched_id"))
        .distinct()
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max(struct(similarity, "profile", "matched_profile")).alias("closest"))
        .select(*PAIR_COLUMNS, "closest.*")
    )


def _split_into_parts(bronze: DataFrame) -> DataFrame:
    """Explode each record with a name and birth date into three rows, one per field (`part`) that may differ.

    `agreed` is the `profile` with that field masked. `in_order` is the field in canonical order, so swaps match.
    """
    # Some source systems put a lone family name in the preceding column, `middle_name`.
    text_columns = {
        "first": "first_name",
        "last": coalesce("last_name", "middle_name"),
        "place": "birthplace",
    }
    patients = (
        filter_complete_rows(PATIENTS, bronze)
        .select(
            "id",
            "birthdate",
            *[
                coalesce(normalize_for_matching(column), lit("")).alias(name)
                for name, column in text_columns.items()
            ],
        )
        .filter(isnotnull("birthdate") & (concat("first", "last") != ""))
    )
    year = F.year("birthdate")
    month = F.month("birthdate")
    day = dayofmonth("birthdate")
    parts = [
        concat_ws(" ", "first", "last"),
        _format_date(year, month, day),
        col("place"),
    ]
    canonical_parts = [
        concat_ws(" ", least("first", "last"), greatest("first", "last")),
        _format_date(year, least(month, day), greatest(month, day)),
        col("place"),
    ]
    profiles = patients.select(
        "id",
        array(*parts).alias("parts"),
        posexplode(array(*canonical_parts)).alias("at", "in_order"),
    )
    return profiles.selectExpr(
        "id",
        "array_join(parts, '|') AS profile",
        "array_join(transform(parts, (part, index) -> if(index = at, '?', part)), '|') AS agreed",
        "parts[at] AS part",
        "in_order",
    )


def _deletion_signature(position: Column) -> Column:
    """Hash `agreed` with `part` after deleting the character at `position`, if any. Position 0 uses `in_order`."""
    variant = when(position == 0, col("in_order")).otherwise(
        overlay("part", lit(""), position, 1)
    )
    return unhex(md5(concat_ws("=", "agreed", variant)))


def _format_date(year: Column, month: Column, day: Column) -> Column:
    return make_date(year, month, day).cast("string")
