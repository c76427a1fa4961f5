"""Build a sharded index of aligned blocks (anchors) and probe it with every rolling window.

These are the first two steps of ``substrings``. There is one probe per word of the corpus. One row per probe would be
several times the size of the text, so probes are packed into one row per shard and text chunk for the shuffle.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.llm.batches import Batches, map_batches, run_slices, iter_text_chunks
from rateloom.llm.words import iter_utf8_texts, window_hashes, word_hashes
from rateloom.session import task_count

# Maximum amount of text indexed per shard, which corresponds to about 200,000 anchors.
_SHARD_TEXT_BYTES = 32 * 1024 * 1024
_POSTINGS_PER_BATCH = 2**20

# A window that occurs more often than this in one text chunk is a hot key, and is probed once for all its occurrences.
_HOT_KEY_THRESHOLD = 8

# Posting kinds, in the order a shard processes them.
_ANCHORS, _PROBES, _SURE_HITS = range(3)

# The low 32 bits of a hash are the index key; the high 32 bits select the shard.
_POSTING_DTYPE = np.dtype([("key", "<u4"), ("position", "<i4"), ("doc_id", "<i8")])
_NO_POSITION = -1


def find_anchor_hits(texts_df: DataFrame, min_words: int, block: int) -> DataFrame:
    """Return ``(doc_id, position)`` for windows that match an earlier document's anchor, and for the matched anchors.

    Texts shorter than ``min_words`` are skipped. There are no false negatives, but hot keys and hash collisions add a
    few false positives.
    """
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(
        task_count(texts_df.sparkSession), math.ceil(total_bytes / _SHARD_TEXT_BYTES)
    )
    emit_postings = partial(
        _emit_postings, min_words=min_words, block=block, shards=shards
    )
    postings_df = map_batches(
        texts_df, emit_postings, "shard int, kind int, places binary"
    )
    partitioned_df = postings_df.repartitionById(shards, "shard").sortWithinPartitions(
        "kind"
    )
    return map_batches(partitioned_df, _probe_shard, "doc_id bigint, position int")


def _emit_postings(
    batches: Batches, min_words: int, block: int, shards: int
) -> Iterator[tuple]:
    def assign_shards(hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> 32) * shards) >> 32).astype(np.min_scalar_type(shards))

    for chunk in iter_text_chunks(batches):
        hashes, postings = _hash_rolling_windows(chunk, min_words, block)
        shard_ids = assign_shards(hashes)
        is_anchor = postings["position"] % block == 0
        yield _pack_postings(
            _ANCHORS, shard_ids[is_anchor], postings[is_anchor], condense=_earliest
        )

        sorted_hashes = np.sort(hashes)
        hot_hashes = np.unique(
            sorted_hashes[_HOT_KEY_THRESHOLD:][
                sorted_hashes[_HOT_KEY_THRESHOLD:]
                == sorted_hashes[:-_HOT_KEY_THRESHOLD]
            ]
        )
        is_hot = pc.is_in(pa.array(hashes), pa.array(hot_hashes)).to_numpy(
            zero_copy_only=False
        )
        yield _pack_postings(_PROBES, shard_ids[~is_hot], postings.compress(~is_hot))
        # One sentinel probe with the maximum doc_id marks a hot key's anchors. Its occurrences are sharded by doc_id.
        yield _pack_postings(
            _PROBES,
            assign_shards(hot_hashes),
            _build_postings(hot_hashes, _NO_POSITION, np.iinfo(np.int64).max),
        )
        yield _pack_postings(
            _SURE_HITS, postings["doc_id"][is_hot] % shards, postings[is_hot]
        )


def _hash_rolling_windows(
    chunk: pa.RecordBatch, min_words: int, block: int
) -> tuple[np.ndarray, np.ndarray]:
    words_per_doc = (
        words if len(words) >= min_words else []
        for words in map(bytes.split, iter_utf8_texts(chunk["text"]))
    )
    hashes_per_doc = [
        window_hashes(word_hashes(words), block) for words in words_per_doc
    ]
    counts = list(map(len, hashes_per_doc))
    hashes = np.concatenate(hashes_per_doc)
    positions = np.concatenate(list(map(np.arange, counts)))
    return hashes, _build_postings(
        hashes, positions, np.repeat(chunk["doc_id"].to_numpy(), counts)
    )


def _build_postings(
    hashes: np.ndarray, positions: np.ndarray | int, doc_ids: np.ndarray | int
) -> np.ndarray:
    postings = np.empty(len(hashes), _POSTING_DTYPE)
    postings["key"], postings["position"], postings["doc_id"] = (
        hashes.astype(np.uint32),
        positions,
        doc_ids,
    )
    return postings


def _pack_postings(
    kind: int,
    shard_ids: np.ndarray,
    postings: np.ndarray,
    condense: Callable = np.asarray,
) -> tuple:
    order = np.argsort(shard_ids, kind="stable")
    shard_ids, postings = shard_ids[order], postings.take(order)
    shard_slices = run_slices(shard_ids)
    payloads = [_pack(condense(postings[rows])) for rows in shard_slices]
    return (
        [int(shard_ids[rows.start]) for rows in shard_slices],
        [kind] * len(shard_slices),
        payloads,
    )


def _pack(postings: np.ndarray) -> bytes:
    """Serialize postings in byte-transposed order, so high bytes form long runs that compress well in the shuffle."""
    return (
        postings.view(np.uint8).reshape(-1, _POSTING_DTYPE.itemsize).T.copy().tobytes()
    )


def _unpack_postings(payload: pa.Buffer) -> np.ndarray:
    return (
        np.frombuffer(payload, np.uint8).reshape(_POSTING_DTYPE.itemsize, -1).T.ravel()
    )


def _earliest(anchors: np.ndarray) -> np.ndarray:
    """For each key, keep only the anchors with the lowest ``doc_id``."""
    anchors = anchors.take(np.lexsort([anchors["doc_id"], anchors["key"]]))
    keys = np.ascontiguousarray(anchors["key"])
    return anchors[anchors["doc_id"] == anchors["doc_id"][keys.searchsorted(keys)]]


def _read_postings(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        kinds = batch["kind"].to_numpy()
        for rows in run_slices(kinds):
            postings = np.concatenate(
                [
                    _unpack_postings(payload.as_buffer())
                    for payload in batch["places"][rows]
                ]
            ).view(_POSTING_DTYPE)
            for chunk in np.array_split(
                postings, len(postings) // _POSTINGS_PER_BATCH + 1
            ):
                yield kinds[rows.start], chunk


def _probe_shard(batches: Batches) -> Iterator[tuple]:
    """Build one shard's index and stream its probes against it. Anchors of later documents also arrive as probes."""
    index = np.empty(0, _POSTING_DTYPE)
    is_matched = np.empty(0, bool)
    for kind, postings in _read_postings(batches):
        if kind == _ANCHORS:
            index = _earliest(np.concatenate([index, postings]))
            is_matched = np.zeros(len(index), bool)
            continue
        if kind == _PROBES:
            slots = (
                pc.index_in(pa.array(postings["key"]), pa.array(index["key"]))
                .fill_null(-1)
                .to_numpy()
            )
            postings = postings[slots >= 0]
            slots = slots[slots >= 0]
            is_later_doc = postings["doc_id"] > index["doc_id"][slots]
            is_matched[slots[is_later_doc]] = True
            postings = postings[is_later_doc & (postings["position"] != _NO_POSITION)]
        yield postings["doc_id"], postings["position"]
    matched_anchors = index[np.isin(index["key"], index["key"][is_matched])]
    yield matched_anchors["doc_id"], matched_anchors["position"]
