import random
import re

import pytest

from rateloom.llm import queries, substrings
from rateloom.llm.substrings import find_repeats, remove_repeats
from tests.helpers import assert_same_rows, to_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    run_corpus_sql,
    to_sorted_tuples,
)


def reference_substring_removal(rows, ngram_size: int) -> list[tuple]:
    first_doc_by_ngram, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for pos in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[pos : pos + ngram_size]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(pos, pos + ngram_size))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        result.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return result


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries.SUBSTRING_REMOVALS_SQL)
    assert expected.n_removed.between(1, expected.n_words - 1).any()
    assert_same_rows(queries.substring_removals(spark, medium_dir), expected)


@pytest.mark.parametrize(("size", "vocabulary"), [(6, 5), (15, 2)])
def test_small_vocabulary_with_many_contexts_per_anchor(spark, size, vocabulary):
    rows = [
        (doc_id, make_random_text(doc_id % 70, doc_id, vocabulary))
        for doc_id in range(-20, 150)
    ]
    assert to_sorted_tuples(
        remove_repeats(make_documents(spark, rows), size)
    ) == to_sorted_tuples(reference_substring_removal(rows, size))


def test_frequent_passages_single_word_runs_and_edge_cases(spark):
    rng = random.Random(4)
    passage = make_random_text(120, 0).split()
    long_text = make_random_text(60_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (10, long_text),
        (11, long_text[-2_000:].replace(" ", "\n\t")),
        (12, long_text.upper()),
    ]
    rows += [
        (20, "ha " * 49),
        (21, "ha " * 60),
        (22, "ha " * 3_000),
        (22, "ha " * 3_000),
        (23, f"{make_random_text(60, 2)} " * 3),
    ]
    rows += [
        (30, make_random_text(49, 3)),
        (31, make_random_text(49, 3)),
        (32, make_random_text(50, 4)),
        *[(33, make_random_text(50, 4))] * 2,
        (34, long_text),
    ]
    for doc_id in range(100, 400):
        start = rng.randrange(70)
        length = rng.choice([30, 49, 50, 51, 90])
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        make_random_text(doc_id % 30, doc_id),
                        *passage[start : start + length],
                        f"end{doc_id}",
                    ]
                ),
            )
        )
    result = remove_repeats(
        make_documents(spark, [(None, long_text), *rng.sample(rows, len(rows))])
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        [(None, 60_000, 0, long_text), *reference_substring_removal(rows, 50)]
    )


def test_repeat_starting_inside_another_repeat_at_different_offset(spark):
    prefix, overlap, suffix = (
        " ".join(f"{name}{n}" for n in range(size))
        for name, size in [("a", 50), ("p", 50), ("b", 40)]
    )
    documents = make_documents(
        spark,
        [
            (1, f"{overlap} {suffix} x {prefix} {overlap}"),
            (2, f"{prefix} {overlap} {suffix}"),
        ],
    )
    assert to_sorted_tuples(remove_repeats(documents).drop("text")) == [
        (1, 191, 0),
        (2, 140, 140),
    ]


def test_documents_built_from_few_repeated_lines(spark):
    rng = random.Random(6)
    lines = [make_random_text(size, size) for size in (9, 17, 26, 40, 55)]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(2, 40))))
        for doc_id in range(40)
    ]
    for group in range(1, 40):
        group_lines = [
            make_random_text(size, 100 * group + size) for size in (9, 17, 40, 55)
        ]
        rows += [
            (100 * group + n, "\n".join(rng.choices(group_lines, k=25)))
            for n in range(2)
        ]
    assert to_sorted_tuples(
        remove_repeats(make_documents(spark, rows))
    ) == to_sorted_tuples(reference_substring_removal(rows, 50))


def test_long_single_word_run_is_not_extended_at_every_offset(spark):
    repeats = find_repeats(
        make_documents(spark, [(1, "ha " * 3_001), (2, "ha " * 3_000)])
    )
    assert to_sorted_tuples(repeats) == [(2, 0, 3_000, 1, 0)]


def test_repeats_are_maximal_and_scale_linearly_with_duplicates(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_PAIRS_PER_SLICE", 20)
    passage = make_random_text(80, 0)
    rows = [(n, f"own{n} " * (n % 40) + f"{passage} end{n}") for n in range(13, 200)]
    assert to_sorted_tuples(
        find_repeats(make_documents(spark, rows))
    ) == to_sorted_tuples((n, n % 40, 80, 13, 13) for n in range(14, 200))


def test_skewed_source_join_is_spread_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(substrings, "task_count", lambda spark: 8)
    seeds = spark.range(10, 50_010).selectExpr(
        "id AS doc_id", "if(id % 100 = 0, 2L, 1L) AS source_id"
    )
    pairs = substrings._with_source_text(
        seeds, make_documents(spark, [(1, "common"), (2, "rare"), (3, "unused")])
    )
    result = to_pandas(pairs.selectExpr("*", "spark_partition_id() AS task"))
    assert result.doc_id.is_unique
    assert result.groupby(["source_id", "source_text"]).size().to_dict() == {
        (1, "common"): 49_500,
        (2, "rare"): 500,
    }
    assert result.task.value_counts().max() < len(result) / 3


def test_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
