"""Mixing a corpus to target weights when documents belong to several domains at once.

A naive Bayes classifier, fitted on a labelled table, gives each document a share in
every domain. The mixing then looks for a rate per document, at least zero, such that
the expected tokens of each domain match the targets. It starts from rate one and takes
projected-gradient steps on the squared differences; a step needs only the domains'
totals, so the driver sees a few numbers per round, whatever the number of documents.

Defined results for unusual rows: a document without words belongs to the domains as
the labelled documents do, and keeps rate one times that mixture's change; rows that
repeat an id share its rate, and their tokens count each time; rows with a null id are
one document; labels that are null or name no target are ignored; without labels all
domains are equally likely for every document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.components import cut_lineage
from fleetledger.llm.text import read_documents, unused_name, words

#: Buckets of hashed words: the model has this many rows, whatever the corpus.
BUCKETS = 1 << 14
#: Labelled documents that the classifier is fitted on at most.
MOST_LABELLED = 5_000
#: A text's mean evidence counts as that of so many words, which keeps memberships soft.
EVIDENCE_WORDS = 20.0
#: The fit ends when every domain is this close to its target, or after so many rounds.
TOLERANCE, MOST_ROUNDS = 1e-3, 40
#: The targets' sum over the smallest one that needs no document's rate below one.
HEADROOM = 1.02

#: Target shares of the corpus's tokens by language.
LANGUAGE_TARGETS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14}


def language_labels(documents: DataFrame, reviewed: DataFrame) -> DataFrame:
    """(doc_id, domain) for the reviewed documents: the language recorded for them."""
    return documents.join(reviewed.select("doc_id").distinct(), "doc_id").select("doc_id", F.col("lang").alias("domain"))


def _word_rows(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """A row per word with its bucket; a null bucket for a document without words."""
    exploded = documents.select(*keep, F.explode_outer(words(F.col("text"))).alias("word"))
    bucket = F.when(F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int"))
    return exploded.select(*keep, bucket.alias("bucket"))


def fit_domains(documents: DataFrame, labelled: DataFrame, domains: Sequence[str]) -> tuple[DataFrame, list[float]]:
    """The log-likelihoods of each word bucket by domain, and the domains' log-priors.

    `labelled` has doc_id and domain; the MOST_LABELLED ids with the smallest hashes count.
    """
    sample = (
        labelled.where(F.col("domain").isin(*domains)).dropna().distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(MOST_LABELLED)
    )
    chosen = documents.select(F.col("doc_id").alias("id"), "text").join(sample, F.col("id") == F.col("doc_id"))
    counts = (
        _word_rows(chosen, ["domain"]).where("bucket IS NOT NULL").groupBy("bucket")
        .agg(*[F.count_if(F.col("domain") == domain).alias(f"n{k}") for k, domain in enumerate(domains)])
    )
    counts = cut_lineage(counts)
    totals = counts.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in range(len(domains))]).first()
    model = counts.select(
        "bucket",
        *[F.log((F.col(f"n{k}") + 0.5) / (total + 0.5 * BUCKETS)).alias(f"l{k}") for k, total in enumerate(totals)],
    )
    found = {row["domain"]: row["count"] for row in sample.groupBy("domain").count().collect()}
    everything = sum(found.values()) + len(domains)
    return model, [log((found.get(domain, 0) + 1) / everything) for domain in domains]


def memberships(documents: DataFrame, model: DataFrame, priors: Sequence[float]) -> DataFrame:
    """(doc_id, tokens, p0, p1, ...): the words of each document and its shares in the domains.

    The words are never shuffled: the model is broadcast, as BUCKETS bounds its size,
    and each task sums up the words of its own documents first.
    """
    names = [f"l{k}" for k in range(len(priors))]
    scored = (
        _word_rows(documents, ["doc_id"]).join(F.broadcast(model), "bucket", "left")
        .groupBy("doc_id")
        .agg(F.count("bucket").alias("tokens"), F.count("l0").alias("known"), *[F.sum(n).alias(n) for n in names])
    )
    scores = [
        F.coalesce(F.col(name) / F.col("known"), F.lit(0.0)) * EVIDENCE_WORDS + prior
        for name, prior in zip(names, priors, strict=True)
    ]
    scored = scored.select("doc_id", "tokens", *[score.alias(f"s{k}") for k, score in enumerate(scores)])
    best = F.greatest(*[F.col(f"s{k}") for k in range(len(priors))]) if len(priors) > 1 else F.col("s0")
    parts = scored.select("doc_id", "tokens", *[F.exp(F.col(f"s{k}") - best).alias(f"e{k}") for k in range(len(priors))])
    total = sum((F.col(f"e{k}") for k in range(len(priors))), F.lit(0.0))
    return parts.select("doc_id", "tokens", *[(F.col(f"e{k}") / total).alias(f"p{k}") for k in range(len(priors))])


def _rate(steps: Sequence[Sequence[float]]) -> Column:
    """Rate one after projected steps; a step lowers it by the document's shares times the step."""
    rate: Column = F.lit(1.0)
    for step in steps:
        change = sum((F.col(f"p{k}") * size for k, size in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - change)
    return rate


def fit_rates(members: DataFrame, weights: Sequence[float]) -> list[list[float]]:
    """The steps whose rates give the domains expected token totals in proportion to `weights`.

    The targets' sum is just above the smallest that samples no domain down: scarce
    domains are repeated rather than others thinned out. Each domain's step is its excess over the
    target divided by its tokens at rate one, which bounds the curvature.
    """
    def totals(steps: list[list[float]]) -> list[float]:
        kept = members.select((F.col("tokens") * _rate(steps)).alias("t"), *[f"p{k}" for k in range(len(weights))])
        row = kept.agg(*[F.coalesce(F.sum(F.col("t") * F.col(f"p{k}")), F.lit(0.0)) for k in range(len(weights))]).first()
        return [float(x) for x in row]

    start = current = totals([])
    steps: list[list[float]] = []
    if not sum(start):
        return steps
    budget = HEADROOM * max(tokens / weight for tokens, weight in zip(start, weights, strict=True) if weight > 0)
    targets = [budget * weight for weight in weights]
    while len(steps) < MOST_ROUNDS:
        excess = [now - target for now, target in zip(current, targets, strict=True)]
        if max(map(abs, excess)) <= TOLERANCE * budget * min(w for w in weights if w > 0):
            break
        steps.append([e / s if s else 0.0 for e, s in zip(excess, start, strict=True)])
        current = totals(steps)
    return steps


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """(doc_id, tokens, rate, copies, share_<domain>...) for each document id.

    `copies` is the rate rounded up or down by the id's hash, so that its mean is the rate.
    """
    if not targets or min(targets.values()) < 0 or not sum(targets.values()):
        raise ValueError("targets must be weights of at least zero, and not all zero")
    domains = sorted(targets)
    weights = [targets[domain] / sum(targets.values()) for domain in domains]
    texts = documents.select("doc_id", "text")
    model, priors = fit_domains(texts, labelled, domains)
    members = cut_lineage(memberships(texts, model, priors))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return members.withColumn("rate", _rate(fit_rates(members, weights))).select(
        "doc_id", "tokens", "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"),
        *[F.col(f"p{k}").alias(f"share_{domain}") for k, domain in enumerate(domains)],
    )


def mix(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """The documents, each as often as its `copies` say, with their own columns only."""
    copies = rates.select(F.col("doc_id").alias("mixing_id"), "copies")
    number = unused_name(documents.columns, "mixing_copy")
    repeated = documents.join(copies, documents["doc_id"].eqNullSafe(copies["mixing_id"])).select(
        *[documents[name] for name in documents.columns], F.explode(F.array_repeat(F.lit(0), copies["copies"])).alias(number)
    )
    return repeated.drop(number)


def run_mixing(spark: SparkSession, base: str, targets: Mapping[str, float] | None = None) -> DataFrame:
    """Rates that bring the languages of the corpus to LANGUAGE_TARGETS or the given targets."""
    documents = read_documents(spark, base)
    labelled = language_labels(documents, spark.read.parquet(f"{base}/labels.parquet"))
    return mixing_rates(documents, labelled, targets or LANGUAGE_TARGETS)
