"""Byte-level BPE encoding with the ``tokenizers`` library, run once per distinct piece of text.

In these tokenizers, a pre-token never spans the boundary between a word and the whitespace after it, or between a
letter or digit and the punctuation after it. Text can therefore be split at those boundaries into *pieces*, each made
of a few whole pre-tokens, whose token ids do not depend on the surrounding text.
"""

import json
import os
import re
import string
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rateloom.llm.batches import lengths_to_offsets, broadcast_with_worker_cache
from rateloom.llm.words import iter_utf8_texts

# Unicode whitespace as defined by the pre-tokenizer. Python's isspace() also matches the separators 0x1C to 0x1F.
_BLANK = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
_WIDE_BLANK_ENDS = [
    int.from_bytes(char.encode()[-2:]) for char in _BLANK if not char.isascii()
]

_ALPHANUMERIC = string.ascii_letters + string.digits
# Scripts without spaces (hiragana, katakana and common CJK ideographs) and their punctuation. All are 3 bytes in UTF-8.
_WIDE_LETTERS = (("\u3041", "\u3096"), ("\u30a1", "\u30fa"), ("\u4e00", "\u9fa5"))
_WIDE_MARKS = "、。，：；！？"

# Pieces and their token ids use about 20x the memory of the text, so texts are encoded in small chunks.
CHUNK_BYTES = 2 * 1024 * 1024

_REMEMBERED_BYTES = 40 * 1024 * 1024
_PIECES_PER_CALL = 256


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PieceEncoder:
    """Encodes pieces and caches their token ids until the cache reaches its size limit. Entries are never evicted."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        punctuation, whitespace_bytes = string.punctuation + _WIDE_MARKS, list(
            string.whitespace.encode()
        )
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            punctuation = "".join(
                char for char in punctuation if char not in token.content
            )
        self._cut_between = np.zeros((256, 256), bool)
        self._cut_between[
            np.ix_(np.setdiff1d(range(256), whitespace_bytes), whitespace_bytes)
        ] = True
        self._cut_between[
            np.ix_(
                list(_ALPHANUMERIC.encode()),
                list(punctuation.encode("ascii", "ignore")),
            )
        ] = True
        self._wide_marks = [
            _char_to_utf8_int(char) for char in punctuation if not char.isascii()
        ]
        letters = _ALPHANUMERIC + "".join(map("-".join, _WIDE_LETTERS))
        self._cut = re.compile(
            f"(?<=[^{_BLANK}])(?=[{_BLANK}])|(?<=[{letters}])(?=[ {re.escape(punctuation)}])"
        )
        self._known = pa.schema(
            {"piece": pa.large_string(), "ids": pa.large_list(pa.uint32())}
        ).empty_table()

    def split(self, text: str) -> list[str]:
        """Split a single text into pieces. Empty text gives an empty list."""
        return self._cut.split(text) if text else []

    def encode(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and each piece's offset into them."""
        batches = (
            [pieces[start : start + _PIECES_PER_CALL]]
            for start in range(0, len(pieces), _PIECES_PER_CALL)
        )
        encode_batch = self._tokenizer.encode_batch_fast
        batch_token_ids = (
            encode_batch(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        token_ids = np.fromiter(chain.from_iterable(batch_token_ids), np.uint32)
        # The byte lengths of a piece's tokens sum to the piece's byte length, so byte offsets identify the boundaries.
        piece_offsets = lengths_to_offsets([len(piece.encode()) for piece in pieces])
        return token_ids, lengths_to_offsets(self._token_bytes[token_ids]).searchsorted(
            piece_offsets
        )

    def encode_texts(
        self, texts: pa.Array
    ) -> tuple[pa.LargeListArray, pa.LargeListArray]:
        """Return the pieces of each text and the token ids of each piece. Null texts have no pieces."""
        pieces = self._split_texts(texts)
        dict_encoded = pieces.values.dictionary_encode()
        cache_matches = pc.index_in(
            self._known["piece"], value_set=dict_encoded.dictionary
        )
        cached_indices = cache_matches.drop_null().to_numpy()
        new_indices = np.delete(np.arange(len(dict_encoded.dictionary)), cached_indices)
        new_pieces = dict_encoded.dictionary.take(new_indices)
        new_token_ids = pa.LargeListArray.from_arrays(
            *reversed(self.encode(np.asarray(new_pieces).tolist()))
        )
        token_ids = pa.concat_arrays(
            [*self._known["ids"].filter(cache_matches.is_valid()).chunks, new_token_ids]
        )
        if len(new_indices) and self._known.nbytes < _REMEMBERED_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"piece": new_pieces, "ids": new_token_ids})]
            )
        return pieces, token_ids.take(
            np.argsort(np.append(cached_indices, new_indices))[
                dict_encoded.indices.to_numpy()
            ]
        )

    def _split_texts(self, texts: pa.Array) -> pa.LargeListArray:
        """Split texts with a vectorized byte-pair lookup, without allocating a Python object per piece."""
        utf8_texts = list(iter_utf8_texts(texts))
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, utf8_texts)))
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        split_offsets = np.flatnonzero(self._cut_between.take(byte_pairs)) + 1
        is_start = np.zeros(len(data) + 1, bool)
        is_start[split_offsets] = ~np.isin(
            byte_pairs[split_offsets - 2], _WIDE_BLANK_ENDS
        )
        is_start[_find_multibyte_split_offsets(data, self._wide_marks)] = True
        is_start[text_offsets] = True
        piece_offsets = np.flatnonzero(is_start)
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
        )
        return pa.LargeListArray.from_arrays(
            piece_offsets.searchsorted(text_offsets), pieces
        )


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], PieceEncoder]:
    """Read a tokenizer JSON file on the driver and broadcast it to the workers.

    ``path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Raises ``ValueError`` if the tokenizer cannot
    encode pieces independently of the surrounding text.
    """
    tokenizer_json = Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
    if not _has_independent_pieces(json.loads(tokenizer_json)):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be encoded piece by piece"
        )
    return broadcast_with_worker_cache(spark, PieceEncoder, tokenizer_json)


def _char_to_utf8_int(char: str) -> int:
    return int.from_bytes(char.encode())


def _find_multibyte_split_offsets(
    data: np.ndarray, punctuation_codes: list[int]
) -> np.ndarray:
    """Return the offsets in UTF-8 ``data`` where one of the three-byte ``punctuation_codes`` follows a CJK letter."""

    def read_uint24(offsets: np.ndarray) -> np.ndarray:
        return sum(
            data[offsets + i].astype(np.uint32) << shift
            for i, shift in enumerate((16, 8, 0))
        )

    offsets = np.flatnonzero(data[3:] >= 0xE0) + 3
    offsets = offsets[np.isin(read_uint24(offsets), punctuation_codes)]
    previous_codes = read_uint24(offsets - 3)
    in_range = [
        (_char_to_utf8_int(first) <= previous_codes)
        & (previous_codes <= _char_to_utf8_int(last))
        for first, last in _WIDE_LETTERS
    ]
    return offsets[np.any(in_range, axis=0)]


def _has_independent_pieces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in added_tokens
        )
    )
