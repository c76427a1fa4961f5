import zlib

import numpy as np
import pytest

import corpus_pipeline
from rateloom.llm.tables import CORPUS_TABLES, read_corpus_table
from rateloom.llm.token_files import read_manifest
from tests.helpers import to_pandas, settings, read_table_as_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_random_text,
    token_ids,
    to_sorted_tuples,
    with_conflicting_columns,
)


def test_every_stage_takes_effect(spark, small_dir, tmp_path, monkeypatch):
    tables = [read_table_as_pandas(small_dir, "documents")]
    original_stored = corpus_pipeline.stored

    def store_and_capture(df):
        stored_df = original_stored(df)
        tables.append(to_pandas(stored_df).sort_values("doc_id"))
        return stored_df

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    with settings(spark, {corpus_pipeline.TOKEN_FOLDER_SETTING: str(tmp_path)}):
        corpus_pipeline.run(spark, small_dir)
    documents, filtered, deduplicated, decontaminated, mixed, index = tables
    for before, after in zip(tables, (filtered, deduplicated, decontaminated, mixed)):
        assert list(after.columns) == list(documents.columns)
        assert set(after.itertuples(index=False)) < set(before.itertuples(index=False))
    labels = read_table_as_pandas(small_dir, "labels")
    retention_rate = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert retention_rate[1] > 0.95 and retention_rate[0] < 0.3
    assert deduplicated.text.is_unique
    assert not any(
        item in text
        for item in read_table_as_pandas(small_dir, "benchmark").text
        for text in decontaminated.text
    )
    assert (mixed.lang == "en").mean() < (decontaminated.lang == "en").mean()
    assert list(index.ids_crc32) == [
        zlib.crc32(np.array([*token_ids(text), 0], "<u4")) for text in mixed.text
    ]
    assert (
        to_pandas(read_manifest(spark, str(tmp_path))).tokens.sum()
        == index.n_tokens.sum()
    )


def test_rare_language_barely_changes_sampling_fraction(spark, medium_dir):
    documents = read_corpus_table(spark, medium_dir, "documents")
    # A single document in a synthetic language.
    rare_language_df = spark.createDataFrame(
        [(-1, make_random_text(200, 0, 20), "xx", "web", 0)], CORPUS_TABLES["documents"]
    )
    baseline = to_pandas(corpus_pipeline.mix_languages(spark, documents, medium_dir))
    mixed = to_pandas(
        corpus_pipeline.mix_languages(
            spark, documents.union(rare_language_df), medium_dir
        )
    )
    total_words, baseline_words, mixed_words = (
        pdf.text.str.split().str.len().sum()
        for pdf in (to_pandas(documents), baseline, mixed)
    )
    assert mixed_words / total_words == pytest.approx(
        baseline_words / total_words, abs=0.02
    )
    assert mixed_words / total_words == pytest.approx(
        corpus_pipeline.MIX_SHARE, abs=0.05
    )
    assert -1 in set(mixed.doc_id)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, small_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (1_000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [
        (None, "no id", "en", "web", 5),
        (2_000, make_random_text(100_000, 0), "xx", "web", -1),
    ]
    edge_case_df = spark.createDataFrame(rows, CORPUS_TABLES["documents"]).coalesce(1)
    documents = with_conflicting_columns(
        read_corpus_table(spark, small_dir, "documents").union(edge_case_df)
    )
    result = stage(spark, documents, small_dir)
    if stage is corpus_pipeline.write_tokens:
        assert to_sorted_tuples(result.select("doc_id")) == to_sorted_tuples(
            documents.select("doc_id").dropna()
        )
    else:
        assert result.columns == documents.columns
        assert set() < set(to_sorted_tuples(result)) < set(to_sorted_tuples(documents))
    assert stage(spark, documents.limit(0), small_dir).collect() == []
