"""Exact substring deduplication: remove long passages that occur in an earlier document, using fixed-block anchors.

1. *Index.* Split each document into non-overlapping blocks (anchors) of half the minimum repeat length. Regardless of
   alignment, every repeat contains a complete anchor of its source document.
2. *Probe.* Look up every rolling window of that length in the index, which is sharded by hash.
3. *Pair.* A block shared by thousands of documents would produce a quadratic number of pairs, so each hit is paired
   only with the earliest anchors whose context matches its own over the minimum repeat length. Exact duplicates of an
   earlier document skip this search and are paired directly with that document.
4. *Extend.* Extend each pair word by word, in both directions, to a maximal exact repeat.

Hashes are only used to select candidates. Words are always compared directly before they are removed.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.llm.anchor_index import find_anchor_hits
from rateloom.llm.batches import Batches, map_batches, iter_text_chunks
from rateloom.llm.tables import stored
from rateloom.llm.words import iter_utf8_texts, window_hashes, word_hashes
from rateloom.session import materialize_lookup_table, task_count

# Approximate number of documents joined to each replica of a source's text.
_PAIRS_PER_SLICE = 1_024


def find_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Find maximal exact repeats as ``(doc_id, start, length, source_id, source_start)``, with 0-based word offsets.

    The source always has a smaller ``doc_id``: it is the first document with identical text, or otherwise the first
    containing part of the repeat. Together, the repeats cover every sequence of ``min_words`` words that also occurs in
    an earlier document. Repeats within one document are not reported. Rows with null ``doc_id`` or ``text`` are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    size_args = {"min_words": min_words, "block": (min_words + 1) // 2}
    texts = documents.select("doc_id", "text").dropna()
    duplicates = _find_exact_duplicates(texts)
    anchor_hits = find_anchor_hits(texts, **size_args).join(
        duplicates.hint("merge"), "doc_id", "left_anti"
    )
    paired_ids = duplicates.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id"),
        F.lit(None).alias("position"),
    )
    hits = stored(
        anchor_hits.union(paired_ids)
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("positions"))
    )
    candidates = stored(
        texts.join(hits.hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    )
    duplicate_seeds = duplicates.select("*", F.lit([[0, 0, min_words]]))
    seeds = _build_seed_pairs(
        candidates.filter(F.size("positions") > 0), **size_args
    ).union(duplicate_seeds)
    pairs = _with_source_text(stored(seeds), candidates).join(
        candidates.drop("positions"), "doc_id"
    )
    schema = "doc_id bigint, start int, length int, source_id bigint, source_start int"
    return stored(map_batches(pairs, partial(_extend_pairs, **size_args), schema))


def remove_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, text)`` per row, with repeats removed and words joined by single spaces.

    Repeats are detected on the original, untruncated texts and are not re-evaluated after removal. Null or empty text
    has zero words. Duplicate rows do not count as repeats of each other and get the same result; each id is assumed to
    identify one text. Rows with a null id keep all their words. Empty input gives empty output. Other columns are
    ignored.
    """
    spans = F.collect_set(F.array("start", "length")).alias("spans")
    removals = find_repeats(documents, min_words).groupBy("doc_id").agg(spans)
    docs_with_spans = documents.select("doc_id", "text").join(
        removals.hint("merge"), "doc_id", "left"
    )
    return map_batches(
        docs_with_spans,
        _cut,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return ``(doc_id, source_id)`` for each document whose text is identical to an earlier document's."""
    digests = stored(
        texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = digests.join(
        stored(id_ranges.filter("source_id < last_id")).hint("merge"), "digest"
    )
    return stored(
        duplicates.filter("source_id < doc_id").select("doc_id", "source_id").distinct()
    )


def _build_seed_pairs(candidates: DataFrame, min_words: int, block: int) -> DataFrame:
    """Return ``(doc_id, source_id, seeds)``. A seed ``[start, source_start, end]`` spans matches with one shift."""
    schema = "hash bigint, doc_id bigint, start int, is_first boolean"
    contexts = stored(
        map_batches(
            candidates,
            partial(_hash_hit_contexts, min_words=min_words, block=block),
            schema,
        )
    )
    source_aggs = F.min("doc_id").alias("source_id"), F.min_by("start", "doc_id").alias(
        "source_start"
    )
    earliest = (
        contexts.filter("is_first")
        .groupBy("hash")
        .agg(*source_aggs, F.count("*").alias("owners"))
        .filter("owners > 1")
    )
    # Overlapping context windows with the same shift belong to the same repeat, so merge them into one seed.
    return (
        contexts.join(stored(earliest.drop("owners")).hint("merge"), "hash")
        .filter("source_id < doc_id")
        .groupBy(
            "doc_id",
            "source_id",
            F.col("start") - F.col("source_start"),
            F.expr(f"start div {min_words}"),
        )
        .agg(
            F.array(
                F.min("start"), F.min("source_start"), F.max("start") + min_words
            ).alias("seed")
        )
        .groupBy("doc_id", "source_id")
        .agg(F.sort_array(F.collect_list("seed")).alias("seeds"))
    )


def _with_source_text(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``source_text`` using a salted join that spreads frequently repeated sources across tasks."""
    slice_counts = seeds.groupBy("source_id").agg(
        F.ceil(F.count("*") / _PAIRS_PER_SLICE).alias("slices")
    )
    hot_keys = materialize_lookup_table(slice_counts.filter("slices > 1"))
    n_slices = F.coalesce("slices", F.lit(1))
    sources = (
        texts.select(
            F.col("doc_id").alias("source_id"), F.col("text").alias("source_text")
        )
        .join(materialize_lookup_table(slice_counts), "source_id")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    )
    salted = seeds.join(hot_keys, "source_id", "left").withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), n_slices)
    )
    # The join adds a full text to each small row, so set the partition count explicitly instead of by input size.
    salted = salted.repartition(task_count(seeds.sparkSession), "source_id", "slice")
    return salted.join(sources.hint("merge"), ["source_id", "slice"]).select(
        *seeds.columns, "source_text"
    )


def _hash_hit_contexts(batches: Batches, min_words: int, block: int) -> Iterator[tuple]:
    """Hash each window of ``min_words`` words whose first complete anchor could be one of the hits."""
    for chunk in iter_text_chunks(batches):
        rows = []
        for doc_id, text, hits in zip(
            chunk["doc_id"].to_pylist(),
            iter_utf8_texts(chunk["text"]),
            chunk["positions"],
        ):
            hashes = window_hashes(word_hashes(text.split()), min_words).view(np.int64)
            positions = np.sort(hits.values.to_numpy())
            starts = np.arange(len(hashes))
            starts = starts[
                positions.searchsorted(starts) < positions.searchsorted(starts + block)
            ]
            is_first = np.zeros(len(starts), bool)
            is_first[np.unique(hashes[starts], return_index=True)[1]] = True
            rows.append(
                (hashes[starts], np.full(len(starts), doc_id), starts, is_first)
            )
        yield [np.concatenate(column) for column in zip(*rows)]


def _extend_pairs(batches: Batches, min_words: int, block: int) -> Iterator[list]:
    split_words = lru_cache(maxsize=4)(bytes.split)
    for batch in batches:
        repeats = []
        pairs = zip(
            batch["doc_id"].to_pylist(), batch["source_id"].to_pylist(), batch["seeds"]
        )
        for (doc_id, source_id, seeds), *texts in zip(
            pairs, iter_utf8_texts(batch["text"]), iter_utf8_texts(batch["source_text"])
        ):
            words, source_words = map(split_words, texts)
            covered_end = 0
            for start, source_start, end in (
                seeds.values.flatten().to_numpy().reshape(-1, 3).tolist()
            ):
                # Check the seed's end, because a repeat with a different shift may cover only a prefix of the seed.
                if end > covered_end:
                    shift = start - source_start
                    anchor = source_start + -source_start % block
                    left, right = _extend_match(
                        words, source_words, anchor + shift, shift
                    )
                    if right - left >= min_words:
                        repeats.append(
                            (doc_id, left, right - left, source_id, left - shift)
                        )
                        covered_end = right
        if repeats:
            yield list(zip(*repeats))


def _extend_match(
    words: list[bytes], source_words: list[bytes], hit: int, shift: int
) -> tuple[int, int]:
    """Return the longest range around ``hit`` in which ``words[i]`` equals ``source_words[i - shift]``."""
    lower_bound = max(shift, 0)
    upper_bound = min(len(words), len(source_words) + shift)
    left = right = hit
    while right < upper_bound and words[right] == source_words[right - shift]:
        right += 1
    while (
        lower_bound < left <= upper_bound
        and words[left - 1] == source_words[left - 1 - shift]
    ):
        left -= 1
    return left, right


def _cut(batches: Batches) -> Iterator[tuple]:
    for chunk in iter_text_chunks(batches):
        rows = []
        for words, spans in zip(
            map(bytes.split, iter_utf8_texts(chunk["text"])), chunk["spans"].to_pylist()
        ):
            remaining_words = words
            if spans:
                keep_mask = np.ones(len(words), bool)
                for start, length in spans:
                    keep_mask[start : start + length] = False
                remaining_words = list(compress(words, keep_mask.tolist()))
            rows.append(
                (
                    len(words),
                    len(words) - len(remaining_words),
                    b" ".join(remaining_words),
                )
            )
        yield chunk["doc_id"], *zip(*rows)
