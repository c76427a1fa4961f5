"""Corpus pipeline: quality filtering, near-deduplication, benchmark decontamination, language mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the auxiliary tables. All but the last
preserve the schema of ``docs``, including extra columns. Every stage processes the full text, treats null text as an
empty string and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from rateloom.llm.decontamination import decontaminate
from rateloom.llm.mixing import apply_mix
from rateloom.llm.quality import filter_by_quality
from rateloom.llm.queries import export_tokens, train_quality_filter, plan_language_mix
from rateloom.llm.simhash import drop_near_duplicates
from rateloom.llm.tables import read_corpus_table, stored
from rateloom.session import create_scratch_dir

# Config key for the token output directory. Defaults to a scratch directory that is deleted when the application exits.
TOKEN_FOLDER_SETTING = "spark.rateloom.tokenFolder"

# Token budget as a fraction of the cleaned corpus. There is no upsampling, so a value of 1 would not rebalance anything.
MIX_SHARE = 0.6


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Keep all of them if there are no usable labels."""
    return filter_by_quality(
        docs, train_quality_filter(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster. Also deduplicate rows and drop those with a null id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, along with all rows that share their id."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages to a total of ``MIX_SHARE`` of the tokens, without repeating documents.

    A language with too few tokens for its target weight is kept in full, and the others fill the budget by weight.
    Languages are predicted from the text, so ``lang`` may be null. Rows that share an id are kept or dropped together.
    """
    return apply_mix(docs, plan_language_mix(docs, max_rate=1.0, share=MIX_SHARE))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location and checksum. Rows must have an id."""
    return export_tokens(
        docs,
        spark.conf.get(TOKEN_FOLDER_SETTING, None)
        or create_scratch_dir(spark, "tokens"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("mix_to_target_weights", mix_languages),
    ("token_id_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
