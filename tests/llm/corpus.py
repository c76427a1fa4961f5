"""Small synthetic corpora for the tests."""

import random
from functools import cache

import duckdb
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rateloom.llm.tables import CORPUS_TABLES
from rateloom.llm.tokenizer import default_tokenizer_path
from tests.helpers import to_pandas

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "Straße ÉCOLE 東京。\n🙂 it's \xa0 no break \x1c x\x00y",
    "a <|endoftext|> b \n\n <|endoftext|>",
    "x" * 3_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "fingerprint",
    "component_id",
    "copies",
    "node",
    "start",
    "kind",
    "page",
    "row",
    "a.b",
)


def make_random_text(num_words: int, seed: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(spark, rows):
    """Create documents from ``(doc_id, text)`` tuples, with extra columns that must not affect any operator."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Return a DataFrame's rows, or an iterable of tuples, in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def run_corpus_sql(data_dir: str, sql: str):
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return to_pandas(connection.sql(sql).to_arrow_table())


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


def token_ids(text: str | None) -> list[int]:
    """Return the token IDs of a text encoded without chunking."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def reference_connected_components(nodes, edges) -> dict:
    """Compute connected components by minimum-label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
