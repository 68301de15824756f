"""Resample a corpus to target domain weights with soft domain assignments, using only built-in Spark functions.

A naive Bayes classifier trained on a labelled table gives each document a posterior over the domains. A
document with n tokens sampled at rate r contributes r * n * posterior to each domain's expected token count.
Projected gradient descent fits one nonnegative sampling rate per document so that these totals match the targets
in the least-squares sense. The corpus is never grouped or joined by domain, so large domains do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    map_from_arrays,
    pmod,
    sequence,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tollbook.llm.tables import deterministic_uniform, read_corpus, store, select_texts
from tollbook.sources.workspace import LoopState

# Words are hashed into buckets, so the broadcast model never exceeds WORD_BUCKETS * MAX_DOMAINS parameters.
WORD_BUCKETS = 2**16
MAX_DOMAINS = 64
# Pseudo-count, in tokens, used to smooth each domain's word distribution towards the pooled distribution.
_SMOOTHING_TOKENS = 100.0
_STEPS_PER_TABLE = 8


def mix_documents(
    documents: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    smoothing_exponent: float = 0.5,
    max_rate: float = 8.0,
    max_labelled: int = 20_000,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, domain, posteriors, rate, copies)`` for each document.

    ``posteriors`` maps domains to probabilities, and ``domain`` is the most likely one, with ties broken by name.
    ``copies`` is ``rate`` stochastically rounded, seeded by ``doc_id``, so its expected value equals the rate.

    Tokens are whitespace-separated words. Null or empty text has no tokens and gets rate 0. Rows with the same
    ``doc_id``, including null, are treated as one document with their tokens combined. Infeasible targets are
    approximated as closely as possible. Without labelled examples, there are no domains and the mix is unchanged.

    Args:
        labelled: Training examples with ``text`` and ``domain``. Rows where either is null are ignored.
        weights: Relative target weight of each domain; omitted domains get weight 0. Defaults to the corpus's
            current shares raised to the power ``smoothing_exponent``, which upsamples small domains.
        total_tokens: Target token count of the mix. Defaults to the token count of the corpus.
        max_rate: Maximum sampling rate, which limits how often a document is repeated.
        max_labelled: Approximate maximum number of training examples, split evenly across domains.
    """
    domains, posteriors = domain_posteriors(documents, labelled, max_labelled)
    posteriors = store(posteriors)
    rates_df = posteriors.withColumn("rate", (col("n_tokens") > 0).cast("double"))
    corpus_tokens = expected_tokens(rates_df, len(domains)) if domains else []
    if sum(corpus_tokens):
        shares = (
            [tokens**smoothing_exponent for tokens in corpus_tokens]
            if weights is None
            else _ordered_domain_weights(weights, domains)
        )
        token_budget = sum(corpus_tokens) if total_tokens is None else total_tokens
        rates_df = fit_rates(
            posteriors,
            [token_budget * share / sum(shares) for share in shares],
            max_rate,
        )

    domain_names = lit(domains).cast("array<string>")
    rate = col("rate")
    predicted_domain = get(
        domain_names,
        (array_position("posterior", array_max("posterior")) - 1).cast("int"),
    )
    return rates_df.select(
        "doc_id",
        "n_tokens",
        predicted_domain.alias("domain"),
        map_from_arrays(domain_names, "posterior").alias("posteriors"),
        rate,
        floor(rate + deterministic_uniform("copies", "doc_id")).alias("copies"),
    )


def resample_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row by its ``copies`` count in ``mix``, setting ``domain``, ``rate`` and a 1-based ``copy``."""
    sampled = mix.filter(col("copies") > 0).select(
        "doc_id", "domain", "rate", col("copies").alias("copy")
    )
    source_df = documents.drop("domain", "rate", "copy").alias("rows")
    joined = source_df.join(
        sampled.alias("drawn"), col("rows.doc_id").eqNullSafe(col("drawn.doc_id"))
    )
    return joined.select(
        "rows.*", "domain", "rate", explode(sequence(lit(1), "copy")).alias("copy")
    )


def domain_posteriors(
    documents: DataFrame, labelled: DataFrame, max_labelled: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted domains and ``(doc_id, n_tokens, posterior)`` with one probability per domain.

    Words are strongly correlated, so a document's log-likelihood ratios are divided by the square root of its
    length. This keeps the posterior of a mixed-domain text soft, where plain naive Bayes would be overconfident.
    """
    examples = labelled.select("text", col("domain").cast("string")).dropna()
    domain_counts = dict(
        examples.groupBy("domain")
        .count()
        .orderBy("domain")
        .limit(MAX_DOMAINS + 1)
        .collect()
    )
    if len(domain_counts) > MAX_DOMAINS:
        raise ValueError(f"There are more than {MAX_DOMAINS} domains.")
    domain_indices = range(len(domain_counts))

    words = select_texts(documents).select(
        "doc_id", explode_outer(_tokenize()).alias("word")
    )
    model = _word_log_likelihood_ratios(examples, domain_counts, max_labelled)
    word_scores = words.select("doc_id", _word_bucket()).join(
        broadcast(model), "bucket", "left"
    )
    sum_exprs = [
        coalesce(F.sum(f"evidence_{k}"), lit(0.0)).alias(f"evidence_{k}")
        for k in domain_indices
    ]
    totals = word_scores.groupBy("doc_id").agg(
        F.count("bucket").alias("n_tokens"), *sum_exprs
    )

    length_norm = sqrt(greatest("n_tokens", lit(1)))
    logits = [
        col(f"evidence_{k}") / length_norm + math.log(count)
        for k, count in enumerate(domain_counts.values())
    ]
    scored = totals.withColumn("logits", array(*logits).cast("array<double>"))
    scored = scored.withColumn(
        "odds", transform("logits", lambda logit: exp(logit - array_max("logits")))
    )
    posterior = transform("odds", lambda odds: odds / _array_sum(col("odds")))
    return list(domain_counts), scored.select(
        "doc_id", "n_tokens", posterior.alias("posterior")
    )


def fit_rates(
    posteriors: DataFrame,
    targets: Sequence[float],
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling ``rate`` to rows with ``n_tokens`` and ``posterior``, fitted to each domain's token target.

    The loss sums each domain's squared error divided by its original token count, and distances between rates
    are weighted by tokens. Under this scaling the gradient's Lipschitz constant is 1, so a step size of 1
    guarantees descent. Each step runs one aggregation that returns one value per domain. Iteration stops when no
    domain's total changes by more than ``tolerance`` times the target size of the mix.
    """
    rates_df = posteriors.withColumn("rate", (col("n_tokens") > 0).cast("double"))
    initial_totals = totals = expected_tokens(rates_df, len(targets))
    state = LoopState()
    for step in range(1, max_steps + 1):
        # Round off floating-point noise from task summation order so that sampling is reproducible across runs.
        errors = [
            round((total - target) / initial, 9) if initial else 0.0
            for total, target, initial in zip(totals, targets, initial_totals)
        ]
        gradient = _array_sum(
            zip_with("posterior", lit(errors), lambda prob, error: prob * error)
        )
        projected = least(
            greatest(col("rate") - gradient, lit(0.0)), lit(float(max_rate))
        )
        rates_df = rates_df.withColumn(
            "rate", when(col("n_tokens") > 0, projected).otherwise(0.0)
        )
        if step % _STEPS_PER_TABLE == 0:
            rates_df = state.store(rates_df)
        prev_totals, totals = totals, expected_tokens(rates_df, len(targets))
        if max(
            abs(total - prev) for total, prev in zip(totals, prev_totals)
        ) <= tolerance * sum(targets):
            break
    return rates_df


def expected_tokens(rates_df: DataFrame, n_domains: int) -> list[float]:
    """Return the expected token count per domain from the ``rate``, ``n_tokens`` and ``posterior`` columns."""
    sum_exprs = [
        F.sum(col("rate") * col("n_tokens") * col("posterior")[k])
        for k in range(n_domains)
    ]
    return [total or 0.0 for total in rates_df.agg(*sum_exprs).first()]


def language_labels(documents: DataFrame) -> DataFrame:
    """Build a labelled table using each document's declared language as its domain."""
    return documents.select("text", col("lang").alias("domain"))


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copies, weighting languages by the square root of their share."""
    documents = read_corpus(spark, data_dir, "documents")
    return mix_documents(documents, language_labels(documents))


def _word_log_likelihood_ratios(
    examples: DataFrame, domain_counts: Mapping[str, int], max_labelled: int
) -> DataFrame:
    """Return ``(bucket, evidence_0, ...)``: each word bucket's log-likelihood ratio per domain versus all domains."""
    domain_names = lit(list(domain_counts)).cast("array<string>")
    sample_fractions = lit(
        [max_labelled / len(domain_counts) / count for count in domain_counts.values()]
    ).cast("array<double>")
    indexed = examples.select(
        "text", (array_position(domain_names, col("domain")) - 1).cast("int").alias("k")
    )
    sample = indexed.filter(
        deterministic_uniform("domain examples", "text")
        < get(sample_fractions, col("k"))
    )
    words = (
        sample.select("k", explode(_tokenize()).alias("word"))
        .select("k", _word_bucket())
        .dropna()
    )
    count_exprs = [
        count_if(col("k") == k).alias(f"count_{k}") for k in range(len(domain_counts))
    ]
    counts = store(
        words.groupBy("bucket").agg(F.count("*").alias("pooled"), *count_exprs)
    )
    pooled_total, *totals = (
        total or 0 for total in counts.agg(*map(F.sum, counts.columns[1:])).first()
    )
    log_ratios = [
        log(
            (col(f"count_{k}") / col("pooled") * pooled_total + _SMOOTHING_TOKENS)
            / (total + _SMOOTHING_TOKENS)
        )
        for k, total in enumerate(totals)
    ]
    return counts.select(
        "bucket",
        *(log_ratio.alias(f"evidence_{k}") for k, log_ratio in enumerate(log_ratios)),
    )


def _ordered_domain_weights(
    weights: Mapping[str, float], domains: Sequence[str]
) -> list[float]:
    if unknown := sorted(set(weights) - set(domains)):
        raise ValueError(f"No labelled example has the domains {unknown}.")
    if min(weights.values(), default=0) < 0 or not sum(weights.values()):
        raise ValueError("Weights must not be negative, nor all be zero.")
    return [weights.get(domain, 0.0) for domain in domains]


def _tokenize() -> Column:
    return split(lower("text"), r"\s+")


def _word_bucket() -> Column:
    """Hash ``word`` to a bucket, returning null for the empty tokens that splitting leaves at either end of a text."""
    return when(col("word") != "", pmod(xxhash64("word"), lit(WORD_BUCKETS))).alias(
        "bucket"
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
