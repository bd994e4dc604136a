"""An exact Jaccard self-join on word shingles, using parity sketches and the pigeonhole principle.

Each shingle is XORed into one segment of a sketch. Shared shingles cancel out, so two sketches
differ in no more segments than their sets differ in shingles. Matching sets differ in at most d
shingles, so any d + 1 segments of one sketch include a segment of the other: joining on segments
finds every match. Since d grows with set size, each size band has its own sketch layout.

Each document emits join keys for its d + 1 most populated segments plus some spare ones, using a
globally consistent order. Matching documents then share more keys than the spare count (the prefix
scheme of Wang, Li and Feng, SIGMOD 2012), so each can prune that many of its most frequent keys.
This prevents boilerplate from generating candidate pairs.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)

from wardlake.llm.batches import Ragged, make_text_udf
from wardlake.llm.candidates import (
    Candidates,
    group_exact_duplicates,
    fetch_texts,
    build_neighbourhoods,
    select_representatives,
)
from wardlake.llm.shingles import ShingleSimilarity
from wardlake.llm.words import hash_columns
from wardlake.operators.joins import lookup
from wardlake.storage.scratch import materialize

# At this density, bit collisions hide about 3% of the symmetric difference of two sets at the threshold.
_BITS_PER_SHINGLE = 8


def jaccard_join(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> Candidates:
    """Find near duplicates in `docs` (doc_id, text), with no false negatives in `classes()` or `links()`.

    Null text is treated as empty, and each empty text forms a singleton cluster. Rows with a null
    ID are dropped, and duplicate IDs are resolved to the text with the most shingles. Other
    columns are ignored, and empty input produces no clusters.
    """
    duplicates_df = group_exact_duplicates(docs, similarity)
    # Rows with the same ID have their segments aggregated together, so the isolation check is invalid for them.
    flagged_df = select_representatives(duplicates_df).join(
        _find_isolated_documents(docs, similarity), "doc_id", "left"
    )
    texts_df = fetch_texts(docs, flagged_df.filter("is_alone IS NULL OR n_rows > 1"))
    members_df = build_neighbourhoods(_build_rare_segment_buckets(texts_df, similarity))
    return Candidates(
        duplicates_df,
        members_df,
        texts_df,
        similarity,
        partial(hamming_screen, similarity),
    )


def _find_isolated_documents(
    docs: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return documents that share too few segments with the rest of the corpus to have any match.

    This prunes most of a corpus with two aggregations, in which a hot key reduces to one row per task.
    """
    signatures_df = docs.select(
        col("doc_id").cast("long"), _segment_keys_column(similarity).alias("bands")
    )
    keys = flatten("bands.keys")
    cutoffs_df = signatures_df.select(
        "doc_id",
        keys.alias("keys"),
        (F.size(keys) - array_min("bands.spare")).alias("fatal"),
    )
    segments_df = cutoffs_df.select("doc_id", "fatal", explode("keys").alias("key"))
    key_counts_df = segments_df.groupBy("key").agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("fatal").alias("fatal"),
    )
    flagged_df = (
        key_counts_df.filter("holders = 1")
        .groupBy("doc_id")
        .agg((count("*") >= F.min("fatal")).alias("is_alone"))
    )
    return materialize(flagged_df.filter("is_alone"), "alone")


def _build_rare_segment_buckets(
    texts_df: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return (doc_id, pivot) for shared segments left after frequency pruning. The pivot is a bucket's minimum ID."""
    signatures_df = materialize(
        texts_df.select("doc_id", _segment_keys_column(similarity).alias("bands")),
        "offers",
    )
    bands_df = signatures_df.select(
        "doc_id", posexplode("bands").alias("band", "offer")
    )
    segments_df = bands_df.select(
        "doc_id", "band", "offer.spare", explode("offer.keys").alias("key")
    )
    buckets_df = segments_df.groupBy("key").agg(
        count("*").alias("holders"), F.min("doc_id").alias("pivot")
    )

    shared_segments = lookup(
        segments_df, buckets_df.filter("holders > 1"), "key"
    ).groupBy("doc_id", "band", "spare")
    ranked_df = shared_segments.agg(
        sort_array(collect_list(struct("holders", "pivot")))["pivot"].alias("pivots")
    )
    rarest_pivots = F.slice(
        "pivots", 1, greatest(F.size("pivots") - col("spare"), lit(0))
    )
    return ranked_df.select(
        "doc_id", explode(array_distinct(rarest_pivots)).alias("pivot")
    )


def _segment_keys_column(similarity: ShingleSimilarity) -> Column:
    def kernel(texts: pa.Array) -> pa.Array:
        return compute_segment_keys(similarity.sets(texts), similarity)

    return make_text_udf(kernel, "array<struct<spare: int, keys: array<long>>>")("text")


def compute_segment_keys(sets: Ragged, similarity: ShingleSimilarity) -> pa.Array:
    """Return the segment join keys and the spare key count for each set in each of its size bands.

    Band b covers sizes in [2^(b-1), 2^b). A pair is joined in the band of its smaller set, so each
    set emits keys for its own band and for any lower band that could contain a match.
    """
    sizes = sets.sizes()
    primary_band = _size_band(sizes)
    n_bands = np.where(
        sizes > 0, primary_band - _size_band(similarity.smallest_partner(sizes)) + 1, 0
    )
    entries = Ragged.of_sizes(np.repeat(np.arange(len(sets)), n_bands), n_bands)
    band = primary_band[entries.values] - entries.positions()
    size = sizes[entries.values]

    band_max_size = 2**band - 1
    band_max_diff = similarity.largest_difference(
        band_max_size, similarity.largest_partner(band_max_size)
    )
    n_spare = band_max_diff // 8
    max_match_size = np.where(
        entries.positions() == 0, similarity.largest_partner(size), band_max_size
    )
    prefix_length = similarity.largest_difference(size, max_match_size) + 1 + n_spare

    segments, shingle_counts = _xor_segments(
        sets.take(entries.values), 2 * (band_max_diff + 1 + n_spare)
    )
    row_ids = segments.owners()
    positions = segments.positions()
    keys = hash_columns([band[row_ids], positions, segments.values]).view(np.int64)
    by_count_desc = np.argsort((row_ids << 32) - shingle_counts, kind="stable")
    prefix_keys = segments.with_values(keys[by_count_desc]).keep(
        positions < prefix_length[row_ids]
    )
    signatures = pa.StructArray.from_arrays(
        [n_spare.astype(np.int32), prefix_keys.to_arrow()], ["spare", "keys"]
    )
    return pa.ListArray.from_arrays(pa.array(entries.offsets, pa.int32()), signatures)


def compute_parity_bits(sets: Ragged) -> np.ndarray:
    """Return one parity bitmap per set, as a row of 64-bit words. Each shingle toggles one bit."""
    width = int(sets.sizes().max(initial=0)) * _BITS_PER_SHINGLE // 64 + 1
    words = np.zeros(len(sets) * width, np.uint64)
    bit_masks = np.uint64(1) << (sets.values & np.uint64(63))
    np.bitwise_xor.at(
        words,
        sets.owners() * width + _scale_to_range(sets.values, np.int64(width)),
        bit_masks,
    )
    return words.reshape(len(sets), width)


def hamming_screen(
    similarity: ShingleSimilarity, sets: Ragged
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a prefilter that rejects pairs whose sketch Hamming distance exceeds the allowed symmetric difference."""
    sketches = compute_parity_bits(sets)
    sizes = sets.sizes()

    def may_match(query_index: int, candidate_indices: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count(
            sketches[candidate_indices] ^ sketches[query_index]
        ).sum(axis=1, dtype=np.int64)
        return distances <= similarity.largest_difference(
            sizes[query_index], sizes[candidate_indices]
        )

    return may_match


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _xor_segments(sets: Ragged, widths: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return parity sketches with `widths` 64-bit segments each, and the shingle count per segment."""
    segments = Ragged.of_sizes(np.zeros(widths.sum(), np.uint64), widths)
    row_ids = sets.owners()
    segment_indices = segments.offsets[row_ids] + _scale_to_range(
        sets.values, widths[row_ids]
    )
    np.bitwise_xor.at(segments.values, segment_indices, sets.values)
    return segments, np.bincount(segment_indices, minlength=len(segments.values))


def _scale_to_range(hashes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Map each hash to an integer in [0, limit) using its high bits."""
    return (hashes >> np.uint64(33)).view(np.int64) * limits >> 31
