"""Incremental token counts that avoid re-encoding the whole document after an edit.

Each document has a segment tree whose leaves are short runs of whole pre-tokens. Every node stores the character and
token counts of its subtree. An edit locates the affected leaves by character offset, re-encodes only those leaves, and
propagates the sums up to the root, which always holds the document's exact token count.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    iter_text_chunks,
)
from rateloom.llm.tokenizer import CHUNK_BYTES, PieceEncoder, broadcast_encoder
from rateloom.session import materialize_lookup_table

_PIECES_PER_LEAF = 8
_TREE_SCHEMA = "doc_id bigint, text string, tree binary, n_tokens bigint"


def build_token_trees(
    documents_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Build a ``(doc_id, text, tree, n_tokens)`` table from ``(doc_id, text)`` rows, to be stored and edited later.

    Null text becomes an empty string with no tokens; very long text just produces a deeper tree. Rows are processed
    independently, so null ids and duplicate rows pass through and empty input gives empty output. Other columns are
    ignored.
    """
    encoder = broadcast_encoder(documents_df.sparkSession, tokenizer_path)
    return map_batches(
        documents_df.select("doc_id", "text"),
        partial(_build_tree_batches, encoder=encoder),
        _TREE_SCHEMA,
    )


def with_edits(trees_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Set the ``edits`` column of ``trees_df`` from ``(doc_id, edit_no, start, length, replacement)`` rows.

    Each document's edits are sorted by ``edit_no``, nulls first, with ties broken by the other three columns. Duplicate
    edits are kept, and edits with an unmatched or null ``doc_id`` are ignored. The trees are shuffled only if the edits
    are too large to broadcast.
    """
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("edit_no", "start", "length", "replacement"))
    )
    edits_by_doc_df = materialize_lookup_table(
        edits_df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(sorted_edits.alias("edits"))
    )
    return trees_df.drop("edits").join(edits_by_doc_df, "doc_id", "left")


def apply_edits(trees_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply each row's ``edits``, an array of ``(start, length, replacement)``, and update its tree.

    Returns a tree table with ``token_change`` and ``reencoded_chars`` added. Edits apply sequentially: each replaces
    ``length`` code points at offset ``start`` in the result of the previous edits. Ranges are clipped to the text. A
    null length is treated as 0 and a null replacement as empty; a null array, edit or start is a no-op.
    """
    encoder = broadcast_encoder(trees_df.sparkSession, tokenizer_path)
    input_df = trees_df.select("doc_id", "text", "tree", "edits")
    return map_batches(
        input_df,
        partial(_edit_tree_batches, encoder=encoder),
        f"{_TREE_SCHEMA}, token_change bigint, reencoded_chars bigint",
    )


class SegmentTree:
    """Array-backed segment tree of (character, token) counts.

    Node 1 is the root, node i has children 2i and 2i + 1, and leaves may be empty.
    """

    def __init__(self, sums: np.ndarray):
        self._sums = sums
        self._first_leaf = len(sums) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        tree = cls(np.zeros((2 << max(len(leaves) - 1, 0).bit_length(), 2), "<i4"))
        tree.set_leaves(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "SegmentTree":
        return cls(np.frombuffer(serialized, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    @property
    def n_tokens(self) -> int:
        return self._sums.item(1, 1)

    @property
    def leaves(self) -> np.ndarray:
        return self._sums[self._first_leaf :]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while node < self._first_leaf:
            node *= 2
            if position >= start + self._sums.item(node, 0):
                start += self._sums.item(node, 0)
                node += 1
        return node - self._first_leaf, start, start + self._sums.item(node, 0)

    def set_leaves(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves and update only their ancestors."""
        low = self._first_leaf + first_leaf
        high = low + len(leaves)
        self._sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self._sums[low:high] = (
                self._sums[2 * low : 2 * high : 2]
                + self._sums[2 * low + 1 : 2 * high : 2]
            )


class _EditedText:
    def __init__(self, text: str, tree: SegmentTree, encoder: PieceEncoder):
        self.text = text
        self.tree = tree
        self.reencoded_chars = 0
        self._encoder = encoder

    def replace(self, start: int, length: int, replacement: str) -> None:
        text_length = len(self.text)
        start, stop = (
            min(max(offset, 0), text_length)
            for offset in (start, start + max(length, 0))
        )
        # A leaf boundary depends on the characters on both sides, so widen the affected range by one on each side.
        first_leaf, region_start, _ = self.tree.locate(max(start - 1, 0))
        last_leaf, _, region_end = self.tree.locate(max(min(stop, text_length - 1), 0))
        region = (
            self.text[region_start:start] + replacement + self.text[stop:region_end]
        )
        pieces = self._encoder.split(region)
        prefix_sums = np.column_stack(
            [
                lengths_to_offsets(list(map(len, pieces))),
                self._encoder.encode(pieces)[1],
            ]
        )
        n_leaves = last_leaf - first_leaf + 1
        if len(pieces) <= 2 * _PIECES_PER_LEAF * n_leaves:
            self.tree.set_leaves(first_leaf, _split_into_leaves(prefix_sums, n_leaves))
        else:
            # A long insertion needs more leaves, so rebuild the tree, reusing the counts of the unaffected leaves.
            leaves = np.concatenate(
                [
                    self.tree.leaves[:first_leaf],
                    _split_into_leaves(prefix_sums),
                    self.tree.leaves[last_leaf + 1 :],
                ]
            )
            self.tree = SegmentTree.over(leaves[leaves[:, 0] > 0])
        self.text = self.text[:start] + replacement + self.text[stop:]
        self.reencoded_chars += len(region)


def _split_into_leaves(
    prefix_sums: np.ndarray, n_leaves: int | None = None
) -> np.ndarray:
    """Distribute pieces, given as prefix sums of (characters, tokens), evenly across ``n_leaves`` leaves."""
    n_pieces = len(prefix_sums) - 1
    n_leaves = n_leaves or n_pieces // _PIECES_PER_LEAF + 1
    boundaries = prefix_sums[np.arange(n_leaves + 1) * n_pieces // n_leaves]
    return boundaries[1:] - boundaries[:-1]


def _build_tree_batches(
    batches: Batches, encoder: Callable[[], PieceEncoder]
) -> Iterator[tuple]:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        pieces, token_ids = encoder().encode_texts(chunk["text"])
        prefix_sums = np.column_stack(
            [
                lengths_to_offsets(pc.utf8_length(pieces.values).to_numpy()),
                token_ids.offsets.to_numpy(),
            ]
        )
        trees = [
            SegmentTree.over(_split_into_leaves(prefix_sums[start : stop + 1]))
            for start, stop in pairwise(pieces.offsets.to_pylist())
        ]
        serialized_trees = [tree.to_bytes() for tree in trees]
        token_counts = [tree.n_tokens for tree in trees]
        yield chunk["doc_id"], chunk["text"].fill_null(
            ""
        ), serialized_trees, token_counts


def _edit_tree_batches(
    batches: Batches, encoder: Callable[[], PieceEncoder]
) -> Iterator[tuple]:
    for chunk in iter_text_chunks(batches):
        rows = []
        for text, serialized_tree, edits in zip(
            *(chunk[name].to_pylist() for name in ("text", "tree", "edits"))
        ):
            document = _EditedText(
                text, SegmentTree.from_bytes(serialized_tree), encoder()
            )
            tokens_before = document.tree.n_tokens
            for edit in edits or ():
                if edit and edit["start"] is not None:
                    document.replace(
                        edit["start"], edit["length"] or 0, edit["replacement"] or ""
                    )
            tokens_after = document.tree.n_tokens
            rows.append(
                (
                    document.text,
                    document.tree.to_bytes(),
                    tokens_after,
                    tokens_after - tokens_before,
                    document.reencoded_chars,
                )
            )
        yield chunk["doc_id"], *zip(*rows)
