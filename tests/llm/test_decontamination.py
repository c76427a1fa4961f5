import random
import re

import duckdb
import pytest

from rateloom.llm import queries
from rateloom.llm.decontamination import decontaminate, find_contamination
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    run_corpus_sql,
    to_sorted_tuples,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id bigint, text string")
    )


def plain_shingles(text: str) -> set:
    words = re.findall(r"\w+", text.casefold())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def test_benchmark_contamination_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries.BENCHMARK_CONTAMINATION_SQL)
    assert expected.contaminated.any()
    assert_same_rows(queries.benchmark_contamination(spark, medium_dir), expected)


@pytest.mark.parametrize(("threshold", "index_bytes"), [(0.8, 2**27), (0.3, 15_000)])
def test_finds_verbatim_edited_and_split_items_of_varying_length(
    spark, threshold, index_bytes
):
    rng = random.Random(3)
    items = [
        make_random_text(size, size) for size in (5, 6, 8, 13, 21, 40, 69, 300, 5_000)
    ]
    texts = []
    for words in (item.split() for item in items for _ in range(8)):
        for _ in range(rng.choice([0, 0, 1, 3])):
            words[rng.randrange(len(words))] = "changed"
        split_index = rng.choice([0, 0, len(words) // 2])
        filler = [
            make_random_text(rng.choice([0, 7, 500, 9_000]), rng.random())
            for _ in range(3)
        ]
        texts.append(
            " ".join(
                [
                    filler[0],
                    *words[split_index:],
                    filler[1],
                    *words[:split_index],
                    filler[2],
                ]
            )
        )
    benchmark_shingles = list(enumerate(map(plain_shingles, items)))
    containment_scores = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(plain_shingles, texts))
        for item_id, item_shingles in benchmark_shingles
    ]
    documents = make_documents(spark, enumerate(texts))
    benchmark = make_benchmark(spark, enumerate(items))
    actual = find_contamination(
        documents, benchmark, threshold, index_bytes=index_bytes
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        row for row in containment_scores if row[2] >= threshold
    )


def test_finds_items_shorter_than_a_shingle_in_longer_documents(spark):
    items = [
        (item_id, make_random_text(1 + item_id % 5, item_id, 4))
        for item_id in range(20)
    ]
    texts = [
        (doc_id, make_random_text(doc_id, 100 + doc_id, 4)) for doc_id in range(60)
    ]
    expected = [
        (doc_id, item_id, 1.0)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    documents = make_documents(spark, texts)
    benchmark = make_benchmark(spark, items)
    assert to_sorted_tuples(
        find_contamination(documents, benchmark)
    ) == to_sorted_tuples(expected)
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow()).register(
            "benchmark", benchmark.toArrow()
        )
        report = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    sql_matches = [
        (doc_id, int(item), score)
        for doc_id, contaminated, score, ids in report
        if contaminated
        for item in ids.split(",")
    ]
    assert to_sorted_tuples(sql_matches) == to_sorted_tuples(expected)


def test_handles_nulls_duplicates_case_and_punctuation(spark):
    question = "Which river flows through the große town of Nowhere?"
    benchmark = make_benchmark(
        spark,
        [(1, question), (1, question), (None, "just this"), (2, None), (3, " ?! ")],
    )
    reformatted = question.upper().replace(" ", ",\n")
    contaminated = [
        (20, f"{make_random_text(100_000, 0)} “{reformatted}”"),
        (21, "Just this."),
        (None, question),
    ]
    contaminated.append((30, "not just this"))
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (32, "just not this"),
        (31, "Which river flows through the hills?"),
    ]
    documents = make_documents(spark, clean + contaminated + contaminated[1:])
    expected = [(20, 1, 1.0), (21, None, 1.0), (30, None, 1.0), (None, 1, 1.0)]
    assert to_sorted_tuples(find_contamination(documents, benchmark)) == expected
    assert to_sorted_tuples(decontaminate(documents, benchmark)) == to_sorted_tuples(
        make_documents(spark, clean)
    )


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            make_documents(spark, [(1, "text")]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        decontaminate(
            make_documents(spark, []), make_benchmark(spark, [(1, "text")])
        ).count()
        == 0
    )
