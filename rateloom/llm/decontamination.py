"""Find benchmark items inside documents by size-partitioned MinHash containment search (after Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document that contains it.
Items are therefore partitioned by shingle count, in powers of two, and each partition is queried with the signatures
of document windows of matching size. If a fraction ``t`` of an item's ``q`` shingles occurs anywhere in the document,
each hash function gives the item the same minimum as some window of ``w`` shingles with probability at least
``t * q / (q + w - 1)``. This bound determines how many hash collisions an item needs to become a candidate. Candidates
are then verified against the exact shingles.

Items shorter than a shingle need no signature: they are matched exactly against document n-grams of the same length.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.llm.batches import (
    Batches,
    map_batches,
    broadcast_with_worker_cache,
    iter_text_chunks,
)
from rateloom.llm.tables import stored
from rateloom.llm.words import shingles, window_hashes, word_hashes
from rateloom.session import materialize_lookup_table

# Maximum false negative rate: the probability that an item meeting the threshold does not become a candidate.
MISS_RATE = 1e-9

_MIN_HASH_FUNCTIONS = 64
_SHINGLES_PER_BATCH = 4096
_SIGNATURE_BYTES = 2048
_NON_WORD_PATTERN = re.compile(r"[^\w ]")
_ASCII = bytes(range(128))
_ASCII_PUNCTUATION_TO_SPACE = bytes.maketrans(
    _ASCII, _NON_WORD_PATTERN.sub(" ", _ASCII.decode()).encode()
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    index_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Find documents that contain at least a ``threshold`` fraction of a benchmark item's distinct shingles.

    Returns ``(doc_id, item_id, containment)``. Case and punctuation are ignored. An item shorter than a shingle matches
    any document that contains all its words consecutively. Null texts and texts with no words match nothing, null ids
    are passed through, and duplicate rows collapse to one row with the maximum containment. Other columns are ignored.

    Documents are never shuffled. The benchmark is broadcast in shards with an estimated index size of about
    ``index_bytes`` each; every shard requires one scan of the documents.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError("threshold must be from 0.1 to 1")
    items = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    total_bytes = (
        items.agg(
            F.sum(_SIGNATURE_BYTES + 2 * F.octet_length("text").cast("bigint"))
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / index_bytes)
    build_index = partial(
        ContainmentIndex, threshold=threshold, shingle_words=shingle_words
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        index = broadcast_with_worker_cache(
            documents.sparkSession,
            build_index,
            [tuple(item) for item in shard.collect()],
        )
        schema = "doc_id bigint, item_id bigint, containment double"
        return stored(
            map_batches(
                documents.select("doc_id", "text"),
                partial(_search_index, index=index),
                schema,
            )
        )

    matches = reduce(
        lambda acc, df: acc.union(df), map(search_shard, range(num_shards))
    )
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents whose id is reported by ``find_contamination``, keeping all columns. The id join is null-safe."""
    matches = find_contamination(documents, benchmark, **options)
    contaminated_ids = materialize_lookup_table(matches.select("doc_id").distinct())
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


class _SizePartition:
    """Signature index for the items with more than ``window / 2`` and at most ``window`` shingles."""

    def __init__(
        self,
        window: int,
        item_indices: list[int],
        signatures: np.ndarray,
        collision_prob: float,
    ):
        self.window = window
        num_hashes = signatures.shape[1]
        order = np.argsort(signatures, axis=None)
        self._minima = signatures.ravel()[order]
        self._owners = np.repeat(item_indices, num_hashes)[order]
        self._present = np.zeros(1 << min(signatures.size.bit_length() + 6, 26), bool)
        self._present[self._minima & (len(self._present) - 1)] = True
        pmf = (
            math.comb(num_hashes, k)
            * collision_prob**k
            * (1 - collision_prob) ** (num_hashes - k)
            for k in range(32)
        )
        self._needed = max(1, sum(cdf <= MISS_RATE for cdf in accumulate(pmf)))

    def known(self, signatures: np.ndarray) -> np.ndarray:
        """Return the values in ``signatures`` that match a MinHash value of any indexed item."""
        values = signatures[self._present.take(signatures & (len(self._present) - 1))]
        return values[
            self._minima.take(self._minima.searchsorted(values), mode="clip") == values
        ]

    def candidates(self, values: np.ndarray) -> list[int]:
        """Return the indices of the items that have the required number of MinHash collisions with ``values``."""
        if not len(values):
            return []
        values = np.unique(values)
        ranges = zip(
            self._minima.searchsorted(values),
            self._minima.searchsorted(values, "right"),
        )
        item_indices, counts = np.unique(
            np.concatenate([self._owners[lo:hi] for lo, hi in ranges]),
            return_counts=True,
        )
        return item_indices[counts >= self._needed].tolist()


class ContainmentIndex:
    """Size-partitioned MinHash index of ``(item_id, text)`` pairs, with an exact-match lookup for very short items."""

    def __init__(self, items: list[tuple], threshold: float, shingle_words: int):
        self._items = items
        self._threshold = threshold
        self._width = shingle_words
        # Since q > w / 2, each hash function collides with probability at least t / 3.
        num_hashes = max(
            _MIN_HASH_FUNCTIONS,
            math.ceil(math.log(MISS_RATE) / math.log1p(-threshold / 3)),
        )
        self._multipliers = (
            np.random.default_rng(0).integers(2**32, size=num_hashes, dtype=np.uint32)
            | 1
        )
        items_by_window = defaultdict(list)
        self._short_items = {}
        for item_index, (item_id, text) in enumerate(items):
            if len(words := _tokenize_words(text)) >= shingle_words:
                hashes = np.unique(self._shingle_hashes(words))
                signature = (hashes[:, None] * self._multipliers).min(axis=0)
                items_by_window[1 << (len(hashes) - 1).bit_length()].append(
                    (item_index, len(hashes), signature)
                )
            elif words:
                self._short_items.setdefault(len(words), {}).setdefault(
                    b" ".join(words), []
                ).append(item_id)
        self._partitions = []
        for window in sorted(items_by_window):
            item_indices, sizes, signatures = zip(*items_by_window[window])
            collision_prob = threshold * min(sizes) / (min(sizes) + window - 1)
            self._partitions.append(
                _SizePartition(
                    window, list(item_indices), np.array(signatures), collision_prob
                )
            )

    def search(self, text: str | None) -> Iterator[tuple[int | None, float]]:
        """Yield ``(item_id, containment)`` for each item whose containment in ``text`` meets the threshold."""
        words = _tokenize_words(text or "")
        for width, ids_by_phrase in self._short_items.items():
            for phrase in ids_by_phrase.keys() & shingles(words, width):
                yield from ((item_id, 1.0) for item_id in ids_by_phrase[phrase])
        candidates = (
            self._candidates(self._shingle_hashes(words))
            if words and self._partitions
            else []
        )
        doc_shingles = set(shingles(words, self._width)) if candidates else set()
        for item_id, item_text in map(self._items.__getitem__, candidates):
            item_shingles = set(shingles(_tokenize_words(item_text), self._width))
            if (
                containment := len(item_shingles & doc_shingles) / len(item_shingles)
            ) >= self._threshold:
                yield item_id, containment

    def _shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """Hash shingles to odd 32-bit integers, so that every odd multiplier acts as a permutation."""
        return (
            window_hashes(word_hashes(words), min(self._width, len(words))).astype(
                np.uint32
            )
            | 1
        )

    def _candidates(self, hashes: np.ndarray) -> list[int]:
        collisions = [[] for _ in self._partitions]
        batch_size = max(_SHINGLES_PER_BATCH, self._partitions[-1].window)
        for start in range(0, len(hashes), batch_size):
            signatures = hashes[start : start + batch_size, None] * self._multipliers
            window = 1
            for partition, values in zip(self._partitions, collisions):
                signatures = _merge_windows(signatures, partition.window // window)
                window = partition.window
                values.append(partition.known(signatures))
        partition_collisions = zip(self._partitions, map(np.concatenate, collisions))
        return [
            item
            for partition, values in partition_collisions
            for item in partition.candidates(values)
        ]


def _tokenize_words(text: str) -> list[bytes]:
    """Split text into case-folded runs of letters, digits and underscores.

    The slower regex substitution runs only if the text has non-word characters outside ASCII.
    """
    normalized = text.casefold().encode().translate(_ASCII_PUNCTUATION_TO_SPACE)
    if _NON_WORD_PATTERN.search(normalized.translate(None, _ASCII).decode()):
        normalized = _NON_WORD_PATTERN.sub(" ", normalized.decode()).encode()
    return normalized.split()


def _merge_windows(signatures: np.ndarray, factor: int) -> np.ndarray:
    """Merge every ``factor`` consecutive window signatures into one. The last merged window may be shorter."""
    cutoff = len(signatures) - len(signatures) % factor
    merged = signatures[:cutoff].reshape(-1, factor, signatures.shape[1]).min(axis=1)
    return (
        merged
        if cutoff == len(signatures)
        else np.concatenate([merged, signatures[cutoff:].min(axis=0)[None]])
    )


def _search_index(
    batches: Batches, index: Callable[[], ContainmentIndex]
) -> Iterator[list]:
    for chunk in iter_text_chunks(batches):
        documents = zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist())
        if matches := [
            (doc_id, *match)
            for doc_id, text in documents
            for match in index().search(text)
        ]:
            yield list(zip(*matches))
