import mmap
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rateloom.llm import queries, token_files
from rateloom.llm.addressable_codes import (
    DEFAULT_WIDTHS,
    AddressableCodes,
    encode_numbers,
)
from tests.helpers import read_table_as_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    token_ids,
    to_sorted_tuples,
)


@settings(database=None, deadline=None)
@given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 3_000]),
    st.integers(0, 32),
    st.sampled_from([DEFAULT_WIDTHS, (1, 2, 1, 4, 8, 8, 8), (2,) * 16]),
)
def test_addressable_codes_round_trip_and_support_random_access(size, bits, widths):
    rng = np.random.default_rng(bits)
    numbers = (
        rng.integers(2**bits, size=size) >> rng.integers(bits + 1, size=size)
    ).astype(np.uint32)
    codes = AddressableCodes(encode_numbers(numbers, widths))
    indices = rng.permutation(size)
    np.testing.assert_array_equal(codes.decode(), numbers)
    np.testing.assert_array_equal(codes.take(indices), numbers[indices])
    with pytest.raises(IndexError):
        codes.take([size])


def test_small_numbers_encode_compactly():
    numbers = np.append(np.arange(10_000) % 256, 50_000).astype(np.uint16)
    assert len(encode_numbers(numbers)) < 1.2 * len(numbers)


def expected_documents(rows) -> list[tuple]:
    token_arrays = [np.array([*token_ids(text), 0], "<u4") for _, text in rows]
    starts = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, start, len(tokens), tokens.tobytes())
        for (doc_id, _), start, tokens in zip(rows, starts, token_arrays)
    ]


def test_sample_corpus_round_trip_matches_tokenizer(spark, small_dir):
    rows = sorted(
        read_table_as_pandas(small_dir, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    expected = [
        (*index_fields, zlib.crc32(token_bytes))
        for *index_fields, token_bytes in expected_documents(rows)
    ]
    assert to_sorted_tuples(
        queries.token_file_index(spark, small_dir)
    ) == to_sorted_tuples(expected)


def test_edge_cases_round_trip_across_many_shards(spark, tmp_path):
    rows = [
        (-(2**63), "lowest"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, make_random_text(60, 0))] * 4,
        (21, "a"),
        (21, "b"),
    ]
    rows += [
        (30, make_random_text(50_000, 1)),
        *((doc_id, make_random_text(30, doc_id)) for doc_id in range(40, 70)),
    ]
    output_dir = f"{tmp_path}/tokens"
    expected = expected_documents(rows)
    token_files.write_token_files(
        make_documents(spark, [*rows[::-1], (None, "no id")]),
        output_dir,
        shard_tokens=150,
    )
    assert to_sorted_tuples(
        token_files.read_token_documents(spark, output_dir)
    ) == to_sorted_tuples(expected)

    all_tokens = np.frombuffer(
        b"".join(token_bytes for *_, token_bytes in expected), "<u4"
    ).tolist()
    valid_positions = [*range(0, len(all_tokens), 97), len(all_tokens) - 1]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in (*valid_positions, 0, -1, len(all_tokens), None)],
        "position bigint",
    )
    assert dict(token_files.read_tokens_at(output_dir, positions_df).collect()) == {
        pos: all_tokens[pos] for pos in valid_positions
    }

    shards = token_files.read_manifest(spark, output_dir).orderBy("start").collect()
    assert len(shards) > 10
    with open(f"{output_dir}/shards/{shards[5].file}", "rb") as file:
        shard = token_files.TokenShard(
            mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        )
    assert shard.tokens.take([100]).tolist() == [all_tokens[shards[5].start + 100]]


def test_exports_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert (
        queries.export_tokens(make_documents(spark, []), str(tmp_path)).collect() == []
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_files.write_token_files(
            make_documents(spark, [(1, "text")]), str(tmp_path)
        )
