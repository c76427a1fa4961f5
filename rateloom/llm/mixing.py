"""Resample a corpus to target domain weights under soft domain membership, using only DataFrame operations.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the domains. A document of
``t`` tokens sampled at rate ``r`` is then expected to add ``r * t * posterior`` tokens to each domain. Projected
gradient descent finds the nonnegative rates whose totals come closest to the targets. Each step is one aggregation, and
only one value per domain is collected to the driver.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.llm.tables import stored, deterministic_uniform
from rateloom.session import materialize_lookup_table

UNKNOWN_DOMAIN = "unknown"

_STEPS_PER_CHECKPOINT = 8

_log = logging.getLogger(__name__)


class DomainClassifier(NamedTuple):
    """Naive Bayes model. ``likelihoods`` maps each word hash ``bucket`` to log-probabilities in ``domains`` order."""

    domains: list[str]
    log_priors: list[float]
    buckets: int
    likelihoods: DataFrame


class Memberships(NamedTuple):
    """Soft domain assignments for a corpus.

    ``rows`` has the schema ``(doc_id, n_tokens, posteriors)``. ``tokens`` maps each domain to its expected token count,
    in the same order as ``posteriors``.
    """

    tokens: dict[str, float]
    rows: DataFrame


def train_domain_classifier(
    labelled: DataFrame, buckets: int = 2**16
) -> DomainClassifier:
    """Train multinomial naive Bayes with add-one smoothing on all ``(text, domain)`` rows.

    Rows with a null domain are ignored, null texts have no words, and duplicate rows are each counted. If no rows are
    labelled, the only domain is ``unknown``. Domains become columns, so they should number tens rather than thousands.
    """
    labelled = labelled.select("text", F.col("domain").cast("string")).dropna(
        subset="domain"
    )
    bucket_counts = stored(
        _word_buckets(labelled, "domain", buckets)
        .groupBy("domain", "bucket")
        .count()
        .dropna()
    )
    word_counts = dict(bucket_counts.groupBy("domain").agg(F.sum("count")).collect())
    doc_counts = dict(labelled.groupBy("domain").count().collect()) or {
        UNKNOWN_DOMAIN: 1
    }
    domains = sorted(doc_counts)

    def log_probability(domain: str) -> Column:
        count = F.sum(F.when(F.col("domain") == domain, F.col("count")).otherwise(0))
        return F.log((count + 1) / (word_counts.get(domain, 0) + buckets))

    likelihoods = bucket_counts.groupBy("bucket").agg(
        F.array(*map(log_probability, domains)).alias("log_probabilities")
    )
    log_priors = [
        math.log(doc_counts[domain] / sum(doc_counts.values())) for domain in domains
    ]
    return DomainClassifier(
        domains, log_priors, buckets, materialize_lookup_table(likelihoods)
    )


def predict_memberships(
    documents: DataFrame, classifier: DomainClassifier
) -> Memberships:
    """Compute domain posteriors from each full ``text``, counting words as tokens.

    The log-likelihood of ``n`` words is divided by ``sqrt(n)``: words are not independent, and plain naive Bayes would
    be overconfident on every long text, even a mixed one. Null or empty texts get the priors and zero tokens. Rows that
    share a ``doc_id``, including null, count as one document. Empty input gives zero tokens in every domain, and other
    columns are ignored.
    """
    words = _word_buckets(documents, "doc_id", classifier.buckets).join(
        classifier.likelihoods, "bucket", "left"
    )
    n_tokens = F.count("bucket")
    scores = [
        log_prior
        + F.coalesce(
            F.try_divide(F.sum(F.col("log_probabilities")[i]), F.sqrt(n_tokens)),
            F.lit(0),
        )
        for i, log_prior in enumerate(classifier.log_priors)
    ]
    rows = stored(
        words.groupBy("doc_id")
        .agg(n_tokens.alias("n_tokens"), F.array(*scores).alias("scores"))
        .withColumn(
            "odds",
            F.transform("scores", lambda score: F.exp(score - F.array_max("scores"))),
        )
        .withColumn(
            "total", F.aggregate("odds", F.lit(0.0), lambda acc, odds: acc + odds)
        )
        .select(
            "doc_id",
            "n_tokens",
            F.transform("odds", lambda odds: odds / F.col("total")).alias("posteriors"),
        )
    )
    return Memberships(
        dict(zip(classifier.domains, _expected_tokens(rows, F.lit(1), len(scores)))),
        rows,
    )


def tempered_weights(
    memberships: Memberships, exponent: float = 0.5
) -> dict[str, float]:
    """Return weights proportional to domain size raised to ``exponent``: 1 keeps the corpus mix and 0 is uniform."""
    powers = {
        domain: tokens**exponent
        for domain, tokens in memberships.tokens.items()
        if tokens
    }
    return {
        domain: powers.get(domain, 0.0) / (sum(powers.values()) or 1)
        for domain in memberships.tokens
    }


def compute_token_targets(
    memberships: Memberships,
    weights: Mapping[str, float],
    share: float = 1.0,
    max_rate: float = 4.0,
) -> dict[str, float]:
    """Allocate a budget of ``share`` times the corpus token count across domains in proportion to ``weights``.

    A domain too small for its allocation is capped at ``max_rate`` times its size, with a logged warning, and the
    remainder is redistributed by weight. The total falls short of the budget only if all weighted domains are capped.
    """
    if not 0 < share < math.inf:
        raise ValueError("share must be finite and positive")
    sizes, capped = memberships.tokens, {}
    while True:
        uncapped_weights = {
            domain: weight for domain, weight in weights.items() if domain not in capped
        }
        targets = (
            _allocate_token_budget(
                share * sum(sizes.values()) - sum(capped.values()),
                uncapped_weights,
                sizes,
            )
            | capped
        )
        newly_capped = {
            domain: max_rate * size
            for domain, size in sizes.items()
            if targets[domain] > max_rate * size
        }
        if not newly_capped:
            break
        capped |= newly_capped
    if capped:
        _log.warning(
            "Domains too scarce for their weights give all the tokens they can: %s",
            capped,
        )
    return targets


def fit_sampling_rates(
    memberships: Memberships,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Add a ``rate`` column, from 0 to ``max_rate``: the expected number of copies of each document in the mix.

    The targets split ``total_tokens`` in proportion to ``weights``. Domains missing from ``weights`` get a target of
    zero, and weighted domains with no tokens are ignored. If ``total_tokens`` is None, the targets come from
    ``compute_token_targets`` with a budget equal to the corpus size. The squared errors, each divided by its domain's
    size, are minimized with Nesterov momentum until every error is at most ``tolerance`` times the mean target. If the
    targets are infeasible, the closest mix is returned and a warning is logged.
    """
    if any(not 0 <= weight < math.inf for weight in weights.values()) or max_rate <= 0:
        raise ValueError(
            "Weights must be finite and not negative, and max_rate must be positive"
        )
    sizes = list(memberships.tokens.values())
    if total_tokens is None:
        targets = list(
            compute_token_targets(memberships, weights, max_rate=max_rate).values()
        )
    else:
        targets = list(
            _allocate_token_budget(total_tokens, weights, memberships.tokens).values()
        )
    abs_tol = tolerance * sum(targets) / len(targets)
    initial_rate = float(min(max_rate, sum(targets) / (sum(sizes) or 1)))
    rows = memberships.rows.withColumns(
        {"rate": F.lit(initial_rate), "previous": F.lit(initial_rate)}
    )
    totals = prev_totals = [initial_rate * size for size in sizes]
    for step in range(max_steps):
        if _max_abs_diff(totals, targets) <= abs_tol or (
            step and _max_abs_diff(totals, prev_totals) <= abs_tol / 100
        ):
            break
        momentum = max(step - 1, 0) / (step + 2)
        # Totals are linear in the rates, so the lookahead needs no extra scan. With this scaling the step size is 1.
        lookahead = [
            total + momentum * (total - prev_total)
            for total, prev_total in zip(totals, prev_totals)
        ]
        residuals = [
            (total - target) / (size or 1)
            for total, target, size in zip(lookahead, targets, sizes)
        ]
        gradient = sum(
            F.col("posteriors")[i] * residual for i, residual in enumerate(residuals)
        )
        updated_rate = (
            F.col("rate") + momentum * (F.col("rate") - F.col("previous")) - gradient
        )
        projected_rate = F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
        )
        rows = rows.withColumns({"rate": projected_rate, "previous": F.col("rate")})
        if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
            rows = stored(rows)
        totals, prev_totals = _expected_tokens(rows, F.col("rate"), len(sizes)), totals
    if _max_abs_diff(totals, targets) > abs_tol:
        _log.warning(
            "The mix misses its targets: %s tokens for %s",
            totals,
            dict(zip(memberships.tokens, targets)),
        )
    return rows.drop("previous")


def sample_copy_counts(rates: DataFrame, seed: int = 1) -> DataFrame:
    """Add a ``copies`` column by unbiased stochastic rounding of ``rate``. Deterministic for a given ``seed``."""
    return rates.withColumn(
        "copies", F.floor(F.col("rate") + deterministic_uniform("doc_id", seed))
    )


def apply_mix(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """Repeat each row of ``documents`` by the count in ``copies`` for its ``doc_id``, keeping all columns."""
    sampled = stored(copies.filter("copies > 0").select("doc_id", "copies")).hint(
        "merge"
    )
    joined = documents.join(sampled, documents["doc_id"].eqNullSafe(sampled["doc_id"]))
    return joined.select(
        F.inline(
            F.array_repeat(F.struct(documents["*"]), sampled["copies"].cast("int"))
        )
    )


def _word_buckets(rows: DataFrame, key_col: str, buckets: int) -> DataFrame:
    """Return ``(key_col, bucket)`` per word. Each input row yields at least one row; empty words get a null bucket."""
    words = rows.select(key_col, F.explode_outer(F.split("text", r"\s+")).alias("word"))
    return words.select(
        key_col,
        F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(buckets))).alias(
            "bucket"
        ),
    )


def _expected_tokens(rows: DataFrame, rate: Column, num_domains: int) -> list[float]:
    sums = [
        F.sum(rate * F.col("n_tokens") * F.col("posteriors")[i])
        for i in range(num_domains)
    ]
    return [total or 0.0 for total in rows.agg(*sums).first()]


def _allocate_token_budget(
    total_tokens: float, weights: Mapping[str, float], sizes: Mapping[str, float]
) -> dict[str, float]:
    active_weights = {
        domain: weights[domain]
        for domain, size in sizes.items()
        if size and weights.get(domain)
    }
    shares = {
        domain: weight / sum(active_weights.values())
        for domain, weight in active_weights.items()
    }
    return {domain: total_tokens * shares.get(domain, 0.0) for domain in sizes}


def _max_abs_diff(left: Sequence[float], right: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right))
