"""Cluster bucketed documents into verified near-duplicate classes without enumerating all pairs in a bucket.

1. Documents with identical shingle sets are exact duplicates, represented by their smallest id.
2. Overlapping buckets are merged into neighbourhoods, so each text is shuffled about once no matter
   how many buckets it shares with its near duplicates.
3. Each neighbourhood is split into blocks of bounded size. A task compares the documents in a tile
   (one or two blocks), skips pairs already known to be connected, and emits one label per document.

The cost of a near-duplicate cluster is therefore linear in its size. Only documents that are
candidates for a large cluster but do not belong to it are compared with all of its members.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from wardlake.llm.batches import Ragged, make_text_udf, slice_texts
from wardlake.llm.shingles import ShingleSimilarity
from wardlake.operators.components import connected_components
from wardlake.operators.joins import lookup
from wardlake.operators.sparse_joins import sparse_lookup
from wardlake.storage.scratch import materialize

# Approximate block size. Blocks of long documents reach the shingle limit first and hold fewer.
BLOCK_DOCUMENTS = 200
BLOCK_SHINGLES = 400_000

# Takes a tile's shingle sets and returns a function that flags which other sets are candidates for a given set.
CandidateFilter = Callable[[Ragged], Callable[[int, np.ndarray], np.ndarray]]


def group_exact_duplicates(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return one row per doc_id with `n_shingles` and `representative`, the smallest id with the same shingle set.

    Rows with a null id are dropped. Of the `n_rows` rows sharing an id, the one with the most shingles
    is kept, identified by `text_hash`. Documents with empty shingle sets are not grouped.
    """

    def summarize_shingles(texts: pa.Array) -> pa.Array:
        sets = similarity.sets(texts)
        digests = pa.array(
            [xxhash.xxh3_128_digest(sets[index]) for index in range(len(sets))],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [sets.sizes(), digests], ["n_shingles", "digest"]
        )

    summaries = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        make_text_udf(summarize_shingles, "n_shingles long, digest binary")(
            "text"
        ).alias("shingles"),
    )
    largest_set = F.max(
        struct("shingles.n_shingles", "shingles.digest", "text_hash")
    ).alias("standing")
    per_id = summaries.groupBy("doc_id").agg(largest_set, count("*").alias("n_rows"))
    sets = materialize(per_id.select("doc_id", "n_rows", "standing.*"), "sets")

    groups = (
        sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    )
    duplicate_groups = materialize(groups.filter("n > 1").drop("n"), "shared_sets")
    copies = lookup(sets, duplicate_groups, "digest", "left").withColumn(
        "representative", coalesce("first", "doc_id")
    )
    return materialize(copies.drop("digest", "first"), "copies")


def select_representatives(copies: DataFrame) -> DataFrame:
    """Filter the output of `group_exact_duplicates` to the representatives of non-empty shingle sets."""
    return copies.filter("doc_id = representative AND n_shingles > 0")


def fetch_texts(docs: DataFrame, requested: DataFrame) -> DataFrame:
    """Fetch doc_id, n_shingles and text for the given `group_exact_duplicates` rows without shuffling other texts."""
    join_keys = ["doc_id", "text_hash"]
    sizes = materialize(requested.select(*join_keys, "n_shingles"), "wanted")
    hashed = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    # Deduplicate on the join keys so that both steps share one shuffle of the texts.
    deduplicated = sparse_lookup(hashed, sizes, join_keys, sample=sizes).dropDuplicates(
        join_keys
    )
    return materialize(deduplicated.drop("text_hash"), "texts")


def build_neighbourhoods(pivots: DataFrame) -> DataFrame:
    """Merge buckets into (`hood`, `doc_id`) rows. `pivots` identifies each bucket of a `doc_id` by a small id, `pivot`.

    Each bucket is assigned as a whole to the smallest pivot of its pivot document, so documents that share
    a bucket also share a neighbourhood. Following only one hop prevents accidental overlaps from chaining.
    """
    pivots = materialize(pivots.select("doc_id", "pivot").distinct(), "pivots")
    min_pivots = materialize(
        pivots.groupBy("doc_id").agg(F.min("pivot")).toDF("pivot", "leader"), "leaders"
    )
    members = lookup(pivots, min_pivots, "pivot", "left").select(
        least("pivot", "leader").alias("hood"), "doc_id"
    )
    return materialize(members.distinct(), "hoods")


@dataclass(frozen=True)
class Candidates:
    """Candidate search result: the outputs of `group_exact_duplicates` and `build_neighbourhoods`, and member texts."""

    copies: DataFrame
    members: DataFrame
    texts: DataFrame
    similarity: ShingleSimilarity
    screen: CandidateFilter

    def classes(self) -> DataFrame:
        """Return each document's doc_id, n_shingles and component_id, the smallest id in its connected component."""
        members = self._sized_members()
        components = self._connect(_tile_within_blocks(members))
        if not members.filter("blocks > 1").isEmpty():
            multi_block = materialize(
                _relabel(members.filter("blocks > 1"), components), "large_hoods"
            )
            merged = self._connect(
                _tile_across_blocks(_exclude_main_component(multi_block), multi_block)
            )
            all_labels = _relabel(components, merged).unionByName(merged)
            components = materialize(
                all_labels.groupBy("node").agg(F.min("label").alias("label")), "classes"
            )
        labelled = _relabel(
            self.copies.withColumnRenamed("representative", "label"), components
        )
        return labelled.select(
            "doc_id", "n_shingles", col("label").alias("component_id")
        )

    def links(self) -> DataFrame:
        """Return every link between distinct shingle sets as a pair of representatives, doc_id < other_id.

        `copies` maps documents to their representatives. Unlike `classes`, the output grows with the number of links.
        """
        similarity = self.similarity
        candidate_filter = self.screen

        def list_links(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            pairs = np.array(
                list(
                    _iter_verified_pairs(
                        tile, ids, np.less, similarity, candidate_filter
                    )
                ),
                np.int64,
            ).reshape(-1, 2)
            return pa.table({"doc_id": ids[pairs[:, 0]], "other_id": ids[pairs[:, 1]]})

        members = self._sized_members()
        return self._per_tile(
            _tile_across_blocks(members, members),
            list_links,
            "doc_id long, other_id long",
        ).distinct()

    def link_counts(self) -> DataFrame:
        """Return each doc_id with n_links, the number of other documents it links to, including exact duplicates.

        Exact duplicates are counted without enumerating their pairs, so this costs the same as `links`.
        """
        sizes = materialize(
            self.copies.groupBy("representative").agg(count("*").alias("n_links")),
            "set_sizes",
        )
        links = materialize(self.links(), "links")
        directed_links = links.union(links.select("other_id", "doc_id")).toDF(
            "one", "representative"
        )
        near_counts = lookup(directed_links, sizes, "representative").selectExpr(
            "one AS representative", "n_links"
        )
        exact_counts = sizes.withColumn("n_links", col("n_links") - 1)
        totals = (
            near_counts.unionByName(exact_counts)
            .groupBy("representative")
            .agg(F.sum("n_links").alias("n_links"))
        )
        return lookup(self.copies, totals, "representative").select("doc_id", "n_links")

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the searched `docs` to one row per class, keeping the smallest id. Rows with null ids are kept."""
        classes = self.classes().join(
            self.copies.select("doc_id", "n_rows", "text_hash"), "doc_id"
        )
        duplicates = materialize(
            classes.filter("doc_id != component_id OR n_rows > 1"), "affected"
        )
        rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
        deduplicated = sparse_lookup(
            rows, duplicates.select("doc_id"), ["doc_id"], "left_anti"
        )

        repeated_ids = duplicates.filter("doc_id = component_id").select(
            "doc_id", "text_hash"
        )
        if not repeated_ids.isEmpty():
            canonical = sparse_lookup(rows, repeated_ids, ["doc_id"]).filter(
                xxhash64("row.text") == col("text_hash")
            )
            deduplicated = deduplicated.unionByName(
                canonical.groupBy("doc_id").agg(
                    max_by("row", to_json("row")).alias("row")
                )
            )
        return deduplicated.select("row.*")

    def _sized_members(self) -> DataFrame:
        members = self.members.join(self.texts.select("doc_id", "n_shingles"), "doc_id")
        sizes = members.groupBy("hood").agg(
            _block_count().alias("blocks"), count("*").alias("n")
        )
        sized_members = lookup(
            members, sizes.filter("n > 1").drop("n"), "hood", sample=self.members
        )
        return materialize(sized_members.withColumn("label", col("doc_id")), "members")

    def _connect(self, tiles: DataFrame) -> DataFrame:
        """Map each label that the tiles link to another (`node`) to the smallest label in its component (`label`)."""
        similarity = self.similarity
        candidate_filter = self.screen

        def merge_labels(tile: pa.Table) -> pa.Table:
            initial_labels = tile["label"].to_numpy()
            labels = initial_labels.copy()
            for left, right in _iter_verified_pairs(
                tile, labels, np.not_equal, similarity, candidate_filter
            ):
                min_label, max_label = sorted((labels[left], labels[right]))
                labels[labels == max_label] = min_label
            nodes, first_indices = np.unique(initial_labels, return_index=True)
            roots = labels[first_indices]
            is_linked = np.isin(roots, roots[roots != nodes])
            return pa.table({"node": nodes[is_linked], "root": roots[is_linked]})

        return _merge_star_components(
            materialize(
                self._per_tile(tiles, merge_labels, "node long, root long"), "stars"
            )
        )

    def _per_tile(
        self, tiles: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        tiled_texts = sparse_lookup(
            self.texts.select("doc_id", "text"), tiles, ["doc_id"]
        )
        rows = tiled_texts.select(
            "hood", "doc_id", "label", "asks", "answers", "text", inline("tiles")
        )
        return rows.groupBy("hood", "row", "column").applyInArrow(compare, schema)


def _iter_verified_pairs(
    tile: pa.Table,
    labels: np.ndarray,
    should_compare: Callable,
    similarity: ShingleSimilarity,
    candidate_filter: CandidateFilter,
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of linked rows whose labels pass `should_compare`. Callers may mutate `labels` between yields."""
    chunks = [
        similarity.sets(texts) for texts in slice_texts(tile["text"].combine_chunks())
    ]
    sizes = np.concatenate([chunk.sizes() for chunk in chunks])
    sets = Ragged.of_sizes(np.concatenate([chunk.values for chunk in chunks]), sizes)
    is_candidate = candidate_filter(sets)
    is_target = tile["answers"].to_numpy().copy()
    for query in np.flatnonzero(tile["asks"].to_numpy()):
        is_target[query] = False
        targets = np.flatnonzero(is_target & should_compare(labels[query], labels))
        for target in targets[is_candidate(query, targets)] if len(targets) else ():
            if should_compare(labels[query], labels[target]) and similarity.links(
                sets[query], sets[target]
            ):
                yield query, target


def _block_count() -> Column:
    return ceil(
        F.sum(greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)))
        / BLOCK_SHINGLES
    )


def _block_id(block_count_col: str, salt: Column | int = 0) -> Column:
    return pmod(xxhash64(lit(salt), "doc_id"), col(block_count_col))


def _assign_tiles(
    members: DataFrame,
    n_replicas: Column,
    place: Callable,
    *,
    asks: bool,
    answers: bool,
) -> DataFrame:
    """Assign each member its `tiles`. `place` maps a replica index to the tile's row and column."""

    def build_tile(replica_index: Column) -> Column:
        row, column = place(replica_index)
        return struct(
            row.cast("long").alias("row"), column.cast("long").alias("column")
        )

    tiles = transform(sequence(lit(0), n_replicas - 1), build_tile).alias("tiles")
    return members.select(
        "hood",
        "doc_id",
        "label",
        tiles,
        lit(asks).alias("asks"),
        lit(answers).alias("answers"),
    )


def _tile_within_blocks(members: DataFrame) -> DataFrame:
    """Create one tile per block. Multi-block neighbourhoods are split with two salts, so overlaps connect the blocks."""
    n_salts = least("blocks", lit(2))
    return _assign_tiles(
        members,
        n_salts,
        lambda salt: (salt, _block_id("blocks", salt)),
        asks=True,
        answers=True,
    )


def _tile_across_blocks(queries: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each block of `queries` with each block of `members` in the same neighbourhood."""
    query_block_counts = materialize(
        queries.groupBy("hood").agg(_block_count().alias("rows")), "rows"
    )
    query_side = lookup(queries, query_block_counts, "hood")
    target_side = lookup(members, query_block_counts, "hood")
    by_row = _assign_tiles(
        query_side,
        col("blocks"),
        lambda column: (_block_id("rows"), column),
        asks=True,
        answers=False,
    )
    by_column = _assign_tiles(
        target_side,
        col("rows"),
        lambda row: (row, _block_id("blocks")),
        asks=False,
        answers=True,
    )
    return by_row.unionByName(by_column)


def _exclude_main_component(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("hood", "label").count()
    main_labels = sizes.groupBy("hood").agg(
        F.max(struct("count", "label"))["label"].alias("main")
    )
    return materialize(
        lookup(members, main_labels, "hood").filter("label != main").drop("main"),
        "outside",
    )


def _merge_star_components(stars: DataFrame) -> DataFrame:
    """Merge star graphs, each with its smallest node as `root`, into (`node`, `label`) rows.

    Most stars are already complete classes, so connected components only runs on those that share a node.
    """
    labels = materialize(
        stars.groupBy("node").agg(F.min("root").alias("label")), "labels"
    )
    components = connected_components(
        stars.join(labels, "node").select("root", "label")
    )
    min_labels = components.groupBy("component").agg(F.min("node").alias("label"))
    return materialize(
        _relabel(
            labels, lookup(components, min_labels, "component").select("node", "label")
        ),
        "joined",
    )


def _relabel(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap each row's `label` using the `node` to `label` mapping in `labels`. Unmatched labels are unchanged."""
    joined = lookup(
        rows, labels.selectExpr("node AS label", "label AS new_label"), "label", "left"
    )
    return joined.withColumn("label", coalesce("new_label", "label")).drop("new_label")
