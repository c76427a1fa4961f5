import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rateloom.llm import tokenizer
from rateloom.llm.token_trees import (
    SegmentTree,
    apply_edits,
    build_token_trees,
    with_edits,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    token_ids,
    to_sorted_tuples,
)

EDITS_SCHEMA = (
    "doc_id bigint, edit_no int, start bigint, length bigint, replacement string"
)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\u3000",
    "\u180e",
    "\x1c",
    "the",
    "é",
    "12",
    "'",
    "s",
    "!",
    "🙂",
]
FRAGMENTS += ["東京", "の", "カ", "。", "，", "・"]


@pytest.fixture(scope="module")
def encoder():
    return tokenizer.PieceEncoder(
        Path(tokenizer.default_tokenizer_path()).read_text(encoding="utf-8")
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.characters(codec="utf-8")
    ).map("".join)
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, text):
    _, ids = encoder.encode_texts(pa.array([text]))
    assert ids.flatten().to_pylist() == token_ids(text)
    assert encoder.encode(encoder.split(text))[0].tolist() == token_ids(text)


def test_encodes_cjk_characters_followed_by_punctuation(encoder):
    text = "".join(f"{chr(code_point)}。" for code_point in range(0x3000, 0xA000))
    assert encoder.encode_texts(pa.array([text]))[1].flatten().to_pylist() == token_ids(
        text
    )
    assert encoder.encode(encoder.split(text))[0].tolist() == token_ids(text)


def test_full_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 0)
    for text in (
        make_random_text(50, 1),
        make_random_text(50, 1),
        make_random_text(50, 2),
    ):
        assert encoder.encode_texts(pa.array([text]))[
            1
        ].flatten().to_pylist() == token_ids(text)


def test_rejects_context_dependent_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer.broadcast_encoder(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_counts_for_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, make_random_text(60_000, 0)),
    ]
    counts = build_token_trees(make_documents(spark, rows)).select("doc_id", "n_tokens")
    assert to_sorted_tuples(counts) == to_sorted_tuples(
        (doc_id, len(token_ids(text))) for doc_id, text in rows
    )


def test_persisted_trees_stay_exact_across_rounds_of_random_edits(spark, tmp_path):
    rng = random.Random(1)
    originals = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=150)) for _ in range(60)),
    ]
    trees = build_token_trees(make_documents(spark, enumerate(originals)))
    texts = {doc_id: text or "" for doc_id, text in enumerate(originals)}
    for version in range(2):
        trees.write.parquet(f"{tmp_path}/{version}")
        edits = []
        for doc_id, edit_no in (
            (doc_id, edit_no)
            for doc_id in texts
            for edit_no in range(rng.randrange(15))
        ):
            start = rng.randint(0, len(texts[doc_id]))
            length = rng.choice([0, 0, 1, 1, 2, 5, 30, 400])
            replacement = "".join(
                rng.choices(FRAGMENTS, k=rng.choice([0, 0, 1, 1, 3, 200]))
            )
            texts[doc_id] = (
                texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
            )
            edits.append((doc_id, edit_no, start, length, replacement))
        stored_trees = spark.read.parquet(f"{tmp_path}/{version}")
        trees = apply_edits(
            with_edits(stored_trees, spark.createDataFrame(edits[::-1], EDITS_SCHEMA))
        )
        result = trees.collect()
        assert {row.doc_id: row.text for row in result} == texts
        for row in result:
            assert row.n_tokens == len(token_ids(row.text))
            assert SegmentTree.from_bytes(row.tree).leaves.sum(axis=0).tolist() == [
                len(row.text),
                row.n_tokens,
            ]


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    text = make_random_text(60_000, 0)
    trees = build_token_trees(make_documents(spark, [(1, text)]))
    row = apply_edits(
        with_edits(
            trees,
            spark.createDataFrame([(1, 0, 100_000, 3, "a new part")], EDITS_SCHEMA),
        )
    ).first()
    assert row.token_change == len(
        token_ids(text[:100_000] + "a new part" + text[100_003:])
    ) - len(token_ids(text))
    assert row.reencoded_chars < 150


def test_edits_to_long_texts_without_whitespace_reencode_few_characters(spark):
    texts = ["東京は大きい、川もある。" * 10_000, ",".join(map(str, range(30_000)))]
    edits = spark.createDataFrame(
        [(doc_id, 0, 100_000, 3, "新しい") for doc_id in range(len(texts))],
        EDITS_SCHEMA,
    )
    rows = apply_edits(
        with_edits(build_token_trees(make_documents(spark, enumerate(texts))), edits)
    ).collect()
    assert [row.text for row in sorted(rows)] == [
        f"{text[:100_000]}新しい{text[100_003:]}" for text in texts
    ]
    assert all(
        row.n_tokens == len(token_ids(row.text)) and row.reencoded_chars < 150
        for row in rows
    )


def test_edge_case_edits(spark):
    edits = [
        (0, 0, None, 2, "skipped"),
        (1, None, 2, None, "X"),
        (1, None, 2, None, "X"),
        (2, 0, -3, 4, None),
        (3, 0, 99, 99, "!"),
        (None, 0, 0, 1, "nobody"),
        (77, 0, 0, 1, "unknown"),
    ]
    trees = build_token_trees(
        make_documents(spark, [(doc_id, "ab cd") for doc_id in range(5)])
    )
    edited = apply_edits(
        with_edits(trees, spark.createDataFrame(edits, EDITS_SCHEMA))
    ).select("doc_id", "text")
    assert to_sorted_tuples(edited) == list(
        enumerate(["ab cd", "abXX cd", "b cd", "ab cd!", "ab cd"])
    )


def test_empty_input(spark):
    trees = build_token_trees(make_documents(spark, []))
    assert (
        apply_edits(
            with_edits(trees, spark.createDataFrame([], EDITS_SCHEMA))
        ).collect()
        == []
    )
