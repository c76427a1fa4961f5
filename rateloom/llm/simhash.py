"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments, with one hash table per segment. Two fingerprints within the maximum Hamming
distance must be within a much smaller distance in at least one segment. Each bucket therefore probes a small Hamming
ball around its own value, and the candidates are verified on all 64 bits. There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.llm.batches import Batches, map_batches
from rateloom.llm.components import connected_components, spanning_edges
from rateloom.llm.tables import stored
from rateloom.llm.words import shingles, iter_utf8_texts
from rateloom.session import materialize_lookup_table

_BITS = 64
_HASH_SEED = 42

# Above this many fingerprints, random collisions in three tables cost more than probing larger Hamming balls in two.
_THREE_TABLE_MAX_FINGERPRINTS = 2**25

# Bucket pairs with at most this many candidate pairs are prefiltered in the join, which eliminates nearly all of them.
_IN_JOIN_FILTER_LIMIT = 256


class _Segment(NamedTuple):
    shift: int
    width: int
    radius: int

    def value(self, fingerprint: str) -> Column:
        return F.shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            2**self.width - 1
        )

    def ball(self) -> list[int]:
        """Return the XOR masks that flip at most ``radius`` bits of the segment."""
        flips = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(range(self.width), count)
        )
        return [sum(1 << bit for bit in bits) for bits in flips]


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit fingerprint of the full text. A bit is set if over half the shingles' XXH64 hashes set it.

    ASCII letters are lowercased and shingles are not deduplicated. Null text or text with no words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in iter_utf8_texts(texts)
            ],
            pa.int64(),
        )

    return fingerprints(text)


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row; see ``cluster_fingerprints``.

    Null and empty texts share fingerprint 0 and cluster together. Texts are not truncated. Other columns are ignored.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(stored(fingerprints), max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each SimHash cluster, preserving all columns.

    Duplicate rows are reduced to one. Rows with a null ``doc_id`` cannot represent a cluster and are dropped.
    """
    canonical = (
        cluster_by_simhash(documents, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .hint("merge")
    )
    return documents.join(
        canonical, documents["doc_id"] == canonical["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    tables: int | None = None,
    slice_size: int = 512,
) -> DataFrame:
    """Label each ``(doc_id, fingerprint)`` row with the smallest ``doc_id`` in its connected component.

    Edges connect fingerprints within Hamming distance ``max_distance``. There is one output row per input row, so empty
    input gives empty output. A row with a null ``doc_id`` adds no edges, but inherits the component of any other row
    with the same fingerprint. ``tables`` (the number of segments) and ``slice_size`` (the target size when splitting
    skewed buckets) do not affect the result.
    """
    if not 0 <= max_distance < _BITS or (
        tables is not None and not 2 <= tables <= _BITS
    ):
        raise ValueError("max_distance must be from 0 to 63, and tables from 2 to 64")
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    nodes = stored(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    segments = _plan_segments(
        tables or (3 if nodes.count() <= _THREE_TABLE_MAX_FINGERPRINTS else 2),
        max_distance,
    )
    candidates = _probe_buckets(
        *_build_index(nodes, segments, slice_size), segments, max_distance
    )
    edges = map_batches(
        candidates,
        partial(_verify_candidates, max_distance=max_distance),
        "node bigint, other bigint",
    )
    clusters = nodes.join(
        connected_components(edges).hint("merge"), "node", "left"
    ).select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    # With both sides materialized, adaptive query execution can split a join key skewed by many duplicates.
    joined = fingerprints.join(stored(clusters).hint("merge"), "fingerprint", "left")
    return joined.select("doc_id", "fingerprint", "component_id")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    text_shingles = shingles(text.lower().split(), shingle_words)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, text_shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _plan_segments(tables: int, max_distance: int) -> list[_Segment]:
    """Choose segments with ``sum(radius + 1) > max_distance``, so every match is within at least one radius."""
    bounds = [_BITS * i // tables for i in range(tables + 1)]
    radii = [(max_distance - i) // tables for i in range(tables)]
    return [
        _Segment(low, high - low, radius)
        for low, high, radius in zip(bounds, bounds[1:], radii)
        if radius >= 0
    ]


def _build_index(
    nodes: DataFrame, segments: list[_Segment], slice_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the hash tables as ``(segment, value, slice, members)`` rows, and each skewed bucket's slice count."""
    entries = nodes.select(
        F.struct("fingerprint", "node").alias("member"),
        F.posexplode(
            F.array(*(segment.value("fingerprint") for segment in segments))
        ).alias("segment", "value"),
    )
    slice_counts = entries.groupBy("segment", "value").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    hot_keys = materialize_lookup_table(slice_counts.filter("slices > 1"))
    buckets = (
        entries.join(hot_keys, ["segment", "value"], "left")
        .groupBy(
            "segment",
            "value",
            F.pmod(F.xxhash64("member"), F.coalesce("slices", F.lit(1))).alias("slice"),
        )
        .agg(F.collect_list("member").alias("members"))
    )
    return stored(buckets), hot_keys


def _probe_buckets(
    buckets: DataFrame, hot_keys: DataFrame, segments: list[_Segment], max_distance: int
) -> DataFrame:
    """Return one ``(visitors, members)`` row for each candidate pair of slices within their segment's radius.

    Probes are replicated to each slice of the target bucket, so no task has to process an entire skewed bucket.
    """
    probe_masks = F.array(
        *(F.lit(np.array(segment.ball(), np.int64)) for segment in segments)
    )
    is_same_bucket = F.col("value") == F.col("origin.value")
    last_slice = F.when(is_same_bucket, F.col("origin.slice")).otherwise(
        F.coalesce("slices", F.lit(1)) - 1
    )
    probes = (
        buckets.withColumn("mask", F.explode(probe_masks[F.col("segment")]))
        .select(
            "segment",
            F.col("value").bitwiseXOR(F.col("mask")).alias("value"),
            F.struct("value", "slice").alias("origin"),
            F.col("members").alias("visitors"),
        )
        .filter("value <= origin.value")
        .join(hot_keys, ["segment", "value"], "left")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), last_slice)))
    )

    def is_near_duplicate(left: Column, right: Column) -> Column:
        return F.bit_count(
            left["fingerprint"].bitwiseXOR(right["fingerprint"])
        ).between(1, max_distance)

    needs_verification = (
        F.size("visitors") * F.size("members") > _IN_JOIN_FILTER_LIMIT
    ) | F.exists(
        "visitors",
        lambda probe: F.exists(
            "members", lambda member: is_near_duplicate(probe, member)
        ),
    )
    candidates = probes.join(buckets.hint("merge"), ["segment", "value", "slice"])
    return candidates.filter(needs_verification).select("visitors", "members")


def _verify_candidates(batches: Batches, max_distance: int) -> Iterator[tuple]:
    """Check the full Hamming distances in each pair of slices and yield only the edges needed for connectivity."""
    for batch in batches:
        edges = []
        for probes, members in zip(batch["visitors"], batch["members"]):
            left_fingerprints, left_nodes = (
                field.to_numpy() for field in probes.values.flatten()
            )
            right_fingerprints, right_nodes = (
                field.to_numpy() for field in members.values.flatten()
            )
            diff_bits = (left_fingerprints[:, None] ^ right_fingerprints).view(
                np.uint64
            )
            left, right = np.nonzero(np.bitwise_count(diff_bits) <= max_distance)
            pairs = left_nodes[left], right_nodes[right]
            edges.append(
                spanning_edges(*pairs)
                if len(left) > len(left_nodes) + len(right_nodes)
                else pairs
            )
        yield spanning_edges(*np.concatenate(edges, axis=1))
