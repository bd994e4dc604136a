"""Deterministic identity resolution: link patient ids through shared document numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
)

from wardlake.functions.text import is_not_blank
from wardlake.operators.components import connected_components, with_min_node
from wardlake.operators.joins import lookup
from wardlake.plans.cleansing import filter_complete_rows
from wardlake.plans.records import RecordsLike, open_silver
from wardlake.sources.feeds import PATIENTS
from wardlake.storage.scratch import materialize

DOCUMENT_TYPES = ("ssn", "drivers", "passport")
DOCUMENT_KEY = ("document", "number")


def identity_groups(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return every patient id with its `master_id` (the minimum id in its group) and `group_size`.

    Two ids are in the same group if they share a document number, directly or transitively.
    """
    records = open_silver(spark, source)
    members = find_linked_ids(find_shared_document_numbers(records.raw(PATIENTS)))
    groups = members.groupBy("component").agg(
        F.min("patient_id").alias("master_id"), count("*").alias("group_size")
    )
    return records.patient_ids.join(
        lookup(members, groups, "component"), "patient_id", "left"
    ).select(
        "patient_id",
        coalesce("master_id", "patient_id").alias("master_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_shared_document_numbers(bronze: DataFrame) -> DataFrame:
    """Find document numbers used by multiple ids.

    Returns `patient_id`, `document`, `number` and `smallest`, the minimum id with that number.
    """
    patients = filter_complete_rows(PATIENTS, bronze).withColumnRenamed(
        "id", "patient_id"
    )
    documents = patients.unpivot("patient_id", DOCUMENT_TYPES, *DOCUMENT_KEY).filter(
        is_not_blank("number")
    )
    return with_min_node(documents, DOCUMENT_KEY, "patient_id")


def find_linked_ids(shared_numbers: DataFrame) -> DataFrame:
    """Assign each `patient_id` from `find_shared_document_numbers` to its connected `component`."""
    return connected_components(shared_numbers.select("patient_id", "smallest")).toDF(
        "patient_id", "component"
    )


def filter_unlinked_pairs(
    pairs: DataFrame, id_columns: Sequence[str], linked_ids: DataFrame
) -> DataFrame:
    """Keep pairs whose ids share no connected component. `linked_ids` comes from `find_linked_ids`."""
    left_id, right_id = id_columns
    with_left = lookup(pairs, linked_ids.toDF(left_id, "_one"), left_id, "left")
    with_both = lookup(
        with_left, linked_ids.toDF(right_id, "_other"), right_id, "left", sample=pairs
    )
    return with_both.filter("(_one = _other) IS NOT TRUE").select(*pairs.columns)


def with_document_links(
    pairs: DataFrame,
    id_columns: Sequence[str],
    shared_numbers: DataFrame,
    linked_ids: DataFrame,
) -> DataFrame:
    """Add the `share_a_number` and `in_one_group` flags to distinct id pairs.

    `shared_numbers` and `linked_ids` come from `find_shared_document_numbers` and `find_linked_ids`.
    Each pair is probed from the id with fewer document numbers, so a heavily skewed id does not
    fan out once for every pair it appears in.
    """
    documents = materialize(
        shared_numbers.selectExpr("patient_id AS holder", *DOCUMENT_KEY).distinct(),
        "numbers",
    )
    holders = (
        documents.groupBy("holder")
        .count()
        .join(linked_ids.toDF("holder", "component"), "holder")
    )
    endpoints = lookup(
        pairs.withColumn("holder", explode(array(*id_columns))),
        holders,
        "holder",
        "left",
    )
    endpoint = struct("count", "holder", "component")
    ordered_pairs = materialize(
        endpoints.groupBy(*pairs.columns).agg(
            F.min(endpoint).alias("fewer"), F.max(endpoint).alias("more")
        ),
        "sides",
    )

    probes = lookup(
        ordered_pairs.withColumn("holder", col("fewer.holder")), documents, "holder"
    )
    matches = lookup(
        probes.withColumn("holder", col("more.holder")),
        documents,
        documents.columns,
        "left_semi",
    )
    direct_links = (
        matches.select(*id_columns).distinct().withColumn("shares", lit(True))
    )
    return ordered_pairs.join(direct_links, list(id_columns), "left").select(
        *pairs.columns,
        isnotnull("shares").alias("share_a_number"),
        coalesce(col("fewer.component") == col("more.component"), lit(False)).alias(
            "in_one_group"
        ),
    )
