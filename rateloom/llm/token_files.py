"""Read and write token ids as binary shard files of directly addressable codes.

``shards/`` holds the files. Each contains a JSON header padded to 256 bytes, the document ids (i64), their token
offsets (i64, one per document plus one), the tokens in the ``addressable_codes`` layout, and a trailing newline.
``manifest/`` is a Parquet table of ``(file, first_doc_id, last_doc_id, documents, tokens, start)``, where ``start``
is the total token count of all preceding shards. It is written last, so its presence marks the output as complete.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateloom.llm.addressable_codes import (
    DEFAULT_WIDTHS,
    AddressableCodes,
    validate_widths,
    encode_numbers,
)
from rateloom.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    run_slices,
    iter_text_chunks,
)
from rateloom.llm.tables import SHUFFLE_CLEANUP_CONF
from rateloom.llm.tokenizer import CHUNK_BYTES, PieceEncoder, broadcast_encoder
from rateloom.session import default_settings, materialize_lookup_table

_SHARD_FORMAT = "token-shard-1"
_HEADER_BYTES = 256
_HEADER_SCHEMA = (
    "first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint"
)
_TOKENS_PER_BATCH = 2**20


class TokenShard:
    """A view of one shard backed by any buffer. With a memory-mapped file, lookups read only the bytes they need."""

    def __init__(self, buffer):
        header = json.loads(bytes(buffer[:_HEADER_BYTES]))
        if header.get("format") != _SHARD_FORMAT:
            raise ValueError("Not a token shard")
        n_docs = header["documents"]
        self.doc_ids = np.frombuffer(buffer, "<i8", n_docs, _HEADER_BYTES)
        self.offsets = np.frombuffer(
            buffer, "<i8", n_docs + 1, _HEADER_BYTES + self.doc_ids.nbytes
        )
        self.tokens = AddressableCodes(
            buffer, _HEADER_BYTES + self.doc_ids.nbytes + self.offsets.nbytes
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_tokens: int = 2**22,
    widths: Sequence[int] = DEFAULT_WIDTHS,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Rows that share a ``doc_id`` are all written, ordered by text. Rows
    with a null ``doc_id`` cannot be ordered and are dropped. Empty input produces an empty manifest. Other columns are
    ignored. A shard is flushed once it reaches ``shard_tokens``; documents are never split across shards.
    """
    validate_widths(widths)
    spark = documents.sparkSession
    partitioned = (
        documents.select("doc_id", "text")
        .dropna(subset="doc_id")
        .repartitionByRange("doc_id")
    )
    encode = partial(
        _encode_documents,
        encoder=broadcast_encoder(spark, tokenizer_path),
        end_id=end_id,
    )
    shards = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"),
        lambda batches: _build_shards(encode(batches), shard_tokens, widths),
        "content binary",
    )
    # The text writer copies bytes verbatim, which produces raw files on any file system using Spark's commit protocol.
    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        writer = shards.select(F.col("content").cast("string")).write
        writer.options(maxRecordsPerFile=1, compression="none").text(f"{folder}/shards")
    header = F.from_json(
        F.substring("content", 1, _HEADER_BYTES).cast("string"), _HEADER_SCHEMA
    )
    headers = (
        _read_shard_files(spark, folder)
        .select("file", header.alias("header"))
        .select("file", "header.*")
    )
    # An unpartitioned window is safe here because the running total covers only one small row per shard.
    window = Window.orderBy("first_doc_id", "last_doc_id", F.length("file"), "file")
    headers.withColumn(
        "start", F.sum("tokens").over(window) - F.col("tokens")
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"file string, {_HEADER_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each stored document. ``ids`` holds little-endian uint32 token ids.

    Each document's first token is also fetched by random access to validate the shard's rank directories.
    """
    shard_starts = materialize_lookup_table(
        read_manifest(spark, folder).select("file", "start")
    )
    shards = (
        _read_shard_files(spark, folder)
        .join(shard_starts, "file")
        .select("start", "content")
    )
    return map_batches(
        shards,
        _decode_shard_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_tokens_at(folder: str, positions: DataFrame) -> DataFrame:
    """Return ``(position, token_id)`` for each distinct global token ``position``, without decoding other tokens.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    bins = F.sequence(
        *(
            F.expr(f"({bound}) div {_TOKENS_PER_BATCH}")
            for bound in ("start", "start + tokens - 1")
        )
    )
    shard_bins = read_manifest(spark, folder).select(
        "file", "start", "tokens", F.explode(bins).alias("stretch")
    )
    shard_positions = materialize_lookup_table(
        positions.select(F.col("position").cast("bigint"))
        .distinct()
        .withColumn("stretch", F.expr(f"position div {_TOKENS_PER_BATCH}"))
        .join(shard_bins, "stretch")
        .filter("position >= start and position < start + tokens")
        .groupBy("file", "start")
        .agg(F.collect_list("position").alias("positions"))
    )
    # This collects at most one file name per shard. Filtering on literals lets Spark prune the other shard files.
    file_filter = F.col("_metadata.file_name").isin(
        [name for (name,) in shard_positions.select("file").collect()]
    )
    requests = (
        _read_shard_files(spark, folder)
        .filter(file_filter)
        .join(shard_positions, "file")
        .select("start", "positions", "content")
    )
    return map_batches(requests, _lookup_tokens, "position bigint, token_id bigint")


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").load(f"{folder}/shards").filter("length > 0")
    )
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _encode_documents(
    batches: Batches, encoder: Callable[[], PieceEncoder], end_id: int
) -> Iterator[tuple]:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        pieces, ids = encoder().encode_texts(chunk["text"])
        ends = ids.offsets.to_numpy()[pieces.offsets.to_numpy()[1:]]
        terminated_ids = np.insert(ids.values.to_numpy(), ends, end_id)
        downcast_ids = terminated_ids.astype(np.min_scalar_type(terminated_ids.max()))
        yield from zip(
            chunk["doc_id"].to_pylist(),
            np.split(downcast_ids, ends + np.arange(1, len(ends) + 1)),
        )


def _build_shards(
    documents: Iterator[tuple], shard_tokens: int, widths: Sequence[int]
) -> Iterator[list]:
    buffered_docs, n_tokens = [], 0
    for doc_id, ids in documents:
        buffered_docs.append((doc_id, ids))
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            yield [[_serialize_shard(buffered_docs, widths)]]
            buffered_docs, n_tokens = [], 0
    if buffered_docs:
        yield [[_serialize_shard(buffered_docs, widths)]]


def _serialize_shard(documents: list[tuple], widths: Sequence[int]) -> bytes:
    doc_ids, ids = zip(*documents)
    offsets = lengths_to_offsets(list(map(len, ids)))
    header = {
        "format": _SHARD_FORMAT,
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
    }
    header |= {"documents": len(doc_ids), "tokens": int(offsets[-1])}
    index = np.concatenate([doc_ids, offsets]).astype("<i8").tobytes()
    return (
        json.dumps(header).encode().ljust(_HEADER_BYTES)
        + index
        + encode_numbers(np.concatenate(ids), widths)
    )


def _decode_shard_documents(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start, content in zip(batch["start"].to_pylist(), batch["content"]):
            shard = TokenShard(content.as_py())
            ids = shard.tokens.decode().astype("<u4", copy=False)
            begins, ends = shard.offsets[:-1], shard.offsets[1:]
            if not np.array_equal(shard.tokens.take(begins), ids[begins]):
                raise ValueError(
                    f"The rank directories of the shard that starts at token {start} are damaged"
                )
            for rows in run_slices(begins // _TOKENS_PER_BATCH):
                packed = [
                    ids[begin:end].tobytes()
                    for begin, end in zip(begins[rows], ends[rows])
                ]
                yield shard.doc_ids[rows], start + begins[rows], ends[rows] - begins[
                    rows
                ], packed


def _lookup_tokens(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start, requested, content in zip(
            batch["start"].to_pylist(), batch["positions"], batch["content"]
        ):
            positions = requested.values.to_numpy()
            tokens = TokenShard(content.as_py()).tokens
            for chunk in np.array_split(positions, len(positions) // 2**16 + 1):
                yield chunk, tokens.take(chunk - start)
