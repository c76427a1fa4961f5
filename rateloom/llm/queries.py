"""Predefined corpus queries. Each runs one operator with its production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.llm import mixing, quality
from rateloom.llm.decontamination import find_contamination
from rateloom.llm.embedding_join import cluster_embeddings
from rateloom.llm.simhash import cluster_by_simhash
from rateloom.llm.substrings import remove_repeats
from rateloom.llm.tables import read_corpus_table, sample_by_key
from rateloom.llm.token_files import read_token_documents, write_token_files
from rateloom.session import create_scratch_dir

# Maximum number of documents used to train the language classifier.
MAX_LANGUAGE_EXAMPLES = 20_000


def held_out() -> Column:
    """Return a predicate that selects the 20% of ids held out for evaluating the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_filter(
    documents: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Train the quality model on the ``quality`` labels, excluding the held-out set."""
    train_labels = labels.filter(~held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return quality.train_quality_model(documents, train_labels)


def plan_language_mix(
    documents: DataFrame, max_rate: float, share: float = 1.0
) -> DataFrame:
    """Compute sampling rates and copy counts that weight each language by the square root of its size.

    The mix contains ``share`` times the corpus token count. A language too small to reach its target is sampled at
    ``max_rate`` and the shortfall is redistributed to the others; ``target_weight`` is its weight after redistribution.

    ``lang`` is only used to label the training sample. ``domain`` is the most probable language, and ``posteriors``
    holds the probability of each language in alphabetical order.
    """
    labelled = documents.select("doc_id", "text", F.col("lang").alias("domain")).dropna(
        subset="domain"
    )
    classifier = mixing.train_domain_classifier(
        sample_by_key(labelled, "doc_id", MAX_LANGUAGE_EXAMPLES)
    )
    memberships = mixing.predict_memberships(documents, classifier)
    targets = mixing.compute_token_targets(
        memberships, mixing.tempered_weights(memberships), share, max_rate
    )
    total_tokens = sum(targets.values())
    weights = {
        domain: tokens / (total_tokens or 1) for domain, tokens in targets.items()
    }
    top_domain_index = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    return mixing.sample_copy_counts(
        mixing.fit_sampling_rates(memberships, weights, total_tokens, max_rate)
    ).select(
        "doc_id",
        F.element_at(F.lit(list(weights)), top_domain_index).alias("domain"),
        F.element_at(F.lit(list(weights.values())), top_domain_index).alias(
            "target_weight"
        ),
        *("posteriors", "n_tokens", "rate", "copies"),
    )


def export_tokens(documents: DataFrame, folder: str) -> DataFrame:
    """Write token files to ``folder``, then read them back to return each document's offset, length and checksum."""
    write_token_files(documents, folder)
    token_docs = read_token_documents(documents.sparkSession, folder)
    return token_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = quality.quality_score(
        "text",
        train_quality_filter(documents, read_corpus_table(spark, data_dir, "labels")),
    )
    scores = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= quality.KEEP_THRESHOLD).cast("int")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum containment score."""
    documents = read_corpus_table(spark, data_dir, "documents")
    matches = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    per_document = matches.groupBy("doc_id").agg(
        F.max("containment").alias("best"),
        F.sort_array(F.collect_list("item_id")).alias("items"),
    )
    report = documents.select("doc_id").join(per_document, "doc_id", "left")
    return report.select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("best", F.lit(0.0)).alias("containment"),
        F.concat_ws(",", F.col("items").cast("array<string>")).alias("items"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents UNION SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pN_]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM words WHERE side = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT side, id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM words, widths WHERE side = 'document' OR width = least(len(words), 5)
), wanted AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item'
), found AS (
    SELECT shingles.id AS doc_id, wanted.id AS item_id, count(*) / size AS containment
    FROM shingles JOIN wanted USING (shingle) WHERE side = 'document'
    GROUP BY shingles.id, wanted.id, size HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, coalesce(max(containment), 0) AS containment,
    coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents as token files and return the offset, length and checksum read back for each."""
    return export_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        create_scratch_dir(spark, "tokens"),
    )


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in earlier documents; return word counts and the remaining text's digest."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_REMOVALS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM split
), windows AS (
    SELECT *, CASE WHEN place + 49 <= size THEN string_agg(word, ' ') OVER ahead END AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.95), its cluster, and whether it is the representative."""
    clusters = cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count, capped at four, in a mix that upsamples low-resource languages."""
    return plan_language_mix(
        read_corpus_table(spark, data_dir, "documents"), max_rate=4.0
    )
