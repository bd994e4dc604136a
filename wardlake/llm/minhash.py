"""MinHash fingerprints of word shingles, and near-duplicate detection by LSH banding."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, xxhash64

from wardlake.llm.batches import Ragged, make_text_udf, utf8_bytes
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

# Shingles are permuted in chunks of about this many values so that they fit in the CPU cache.
_MAX_CHUNK_VALUES = 2**16


@dataclass(frozen=True)
class MinHash:
    """Computes signatures of `bands` * `rows` minimum hash values, each from its own universal hash function.

    The hash functions use multiply-add-shift (Dietzfelbinger, 1996) and depend only on `seed`, so
    stored fingerprints stay comparable. Sets with Jaccard similarity s share a band with probability
    1 - (1 - s^rows)^bands: by default 0.99995 at 0.8, and 0.0002 at 0.1.
    """

    similarity: ShingleSimilarity = ShingleSimilarity()
    bands: int = 25
    rows: int = 5
    seed: int = 0

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one row of 32-bit minimum hashes per set. The signature of the empty set has all bits set."""
        n_hashes = self.bands * self.rows
        coefficients = [
            xxhash.xxh3_64_intdigest(index.to_bytes(4), self.seed)
            for index in range(2 * n_hashes)
        ]
        multipliers, addends = np.array(coefficients, np.uint64).reshape(2, n_hashes, 1)

        keys = sets.values >> np.uint64(32)
        starts = sets.starts()
        non_empty = np.flatnonzero(sets.sizes())
        min_hashes = np.full((n_hashes, len(sets)), np.iinfo(np.uint64).max)
        step = max(_MAX_CHUNK_VALUES // max(len(keys), 1), 1)
        for offset in range(0, n_hashes, step):
            permuted = multipliers[offset : offset + step] * keys
            permuted += addends[offset : offset + step]
            min_hashes[offset : offset + step, non_empty] = np.minimum.reduceat(
                permuted, starts, axis=1
            )
        return (min_hashes.T >> np.uint64(32)).astype(np.uint32)

    def band_keys(self, sets: Ragged) -> np.ndarray:
        """Return one row per set, with one hash per band."""
        bands = self.signatures(sets).reshape(-1, self.rows)
        band_indices = np.tile(np.arange(self.bands), len(sets))
        return (
            hash_columns([band_indices, *bands.T])
            .view(np.int64)
            .reshape(len(sets), self.bands)
        )

    def band_screen(self, sets: Ragged) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a candidate filter that accepts only pairs that share a band."""
        keys = self.band_keys(sets)
        return lambda query, targets: (keys[targets] == keys[query]).any(axis=1)


def fingerprint(text: Column | str, minhash: MinHash = MinHash()) -> Column:
    """Return the signature of the full text as bytes. Null, empty and blank texts get the empty set's signature."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = minhash.signatures(minhash.similarity.sets(texts)).astype(">u4")
        return pa.array([signature.tobytes() for signature in signatures], pa.binary())

    return make_text_udf(
        compute_signatures, "binary", slice_bytes=4 * _MAX_CHUNK_VALUES
    )(text)


def estimate_jaccard(left_col: Column | str, right_col: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two fingerprints from the same `MinHash`.

    Returns null if either fingerprint is null, for example after an outer join.
    """

    def compute_match_fraction(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        both_valid = pc.and_(left_batch.is_valid(), right_batch.is_valid()).to_numpy(
            zero_copy_only=False
        )
        left, right = (
            utf8_bytes(batch.filter(both_valid)).values.view(np.uint32)
            for batch in (left_batch, right_batch)
        )
        fractions = np.zeros(len(left_batch))
        if both_valid.any():
            fractions[both_valid] = (
                (left == right).reshape(both_valid.sum(), -1).mean(axis=1)
            )
        return pa.array(fractions, mask=~both_valid)

    return arrow_udf(compute_match_fraction, "double")(left_col, right_col)


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> Candidates:
    """Search `docs` (doc_id, text) for documents that share a band. Every link is verified on the full shingle sets.

    Null text is treated as empty, and each empty document forms its own class. Rows with a null id are
    dropped, and rows sharing an id are deduplicated to the text with the most shingles. Other
    columns are ignored, and empty input produces no classes.
    """

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        keys = minhash.band_keys(minhash.similarity.sets(texts))
        return Ragged.of_sizes(
            keys.ravel(), np.full(len(keys), minhash.bands)
        ).to_arrow()

    copies = group_exact_duplicates(docs, minhash.similarity)
    with_band_keys = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        make_text_udf(
            compute_band_keys, "array<long>", slice_bytes=4 * _MAX_CHUNK_VALUES
        )("text").alias("keys"),
    )
    representatives = materialize(
        with_band_keys.join(
            select_representatives(copies), ["doc_id", "text_hash"], "left_semi"
        ),
        "bands",
    )
    bands = representatives.select("doc_id", explode("keys").alias("key"))
    buckets = bands.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    members = build_neighbourhoods(lookup(bands, buckets.filter("pivot < last"), "key"))
    texts = fetch_texts(docs, copies.join(members, "doc_id", "left_semi"))
    return Candidates(copies, members, texts, minhash.similarity, minhash.band_screen)
