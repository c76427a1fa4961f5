"""Parse formatted chat examples to verify that they contain every turn and train on every reply exactly once."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.llm.batches import Batches, map_batches
from rateloom.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, extract_loss_text

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_examples bigint"
)


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return one row of counts and checksums per conversation, for examples expanded with ``keep_unanswered``.

    ``n_turns`` and ``turns_sha256`` cover the turns parsed from the full-conversation example, each serialized as role,
    newline, text, newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of all loss masks, in order.
    ``formatted_chars`` is the total length of all examples, and ``n_examples`` counts those with a mask. Hashes are
    updated row by row, so a conversation is never held in memory. The number of context-only pages is quadratic in
    conversation length, so only their lengths are summed and their text is never shuffled.
    """
    is_context = ~F.col("is_whole") & F.col("loss_start").isNull()
    context_lengths = (
        examples.filter(is_context)
        .groupBy("conv_id")
        .agg(F.sum(F.length("text")).alias("length"))
    )
    turns = F.when(F.col("is_whole"), template.parse(F.col("text")))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    pages_to_hash = examples.filter(~is_context).withColumn("turns", turns)
    parsed = pages_to_hash.select(
        *("conv_id", "n_turns", "page"),
        F.array_size("turns").alias("turns"),
        F.array_join(lines, "").alias("lines"),
        extract_loss_text(template).alias("loss"),
        F.length("text").alias("length"),
    )
    rows = parsed.unionByName(context_lengths, allowMissingColumns=True)
    sorted_rows = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "n_turns", "page"
    )
    return map_batches(sorted_rows, _digest_conversations, _DIGEST_SCHEMA)


def _digest_conversations(batches: Batches) -> Iterator[list]:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        (conv_id, *_digest_conversation(pages))
        for conv_id, pages in groupby(rows, itemgetter("conv_id"))
    )
    for chunk in batched(digests, 10_000):
        yield list(zip(*chunk))


def _digest_conversation(rows: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_examples = 0
    for row in rows:
        formatted_chars += row["length"]
        if row["lines"] is not None:
            turns_hash.update(row["lines"].encode())
            n_turns += row["turns"]
        if row["loss"] is not None:
            loss_hash.update(row["loss"].encode())
            loss_chars += len(row["loss"])
            n_examples += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_examples,
    )
