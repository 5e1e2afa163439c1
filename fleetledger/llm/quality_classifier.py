"""Quality of documents by hierarchical empirical Bayes.

A classifier judges each text alone. Its host and path add what their other documents
say: their mean quality, shrunk towards the level above as strongly as the hosts of
this corpus resemble each other. A host with few documents thus stays near the global
mean, and one with many speaks for itself.

Defined results for unusual rows: a null text counts as an empty one; null hosts are
one host, and null paths one path of their host; repeated rows are judged one by one;
without any label every text is as likely good as not, and is kept; an empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.components import cut_lineage
from fleetledger.llm.logistic import fit_logistic
from fleetledger.llm.text import count_of, read_documents, words

#: Labelled documents that the classifier is fitted on at most.
MOST_LABELLED = 20_000

FEATURES = ("symbols", "exclamations", "variety", "size", "word_length", "repeated_lines")


def text_features(documents: DataFrame, keep: dict[str, Column], text_col: str = "text") -> DataFrame:
    """The `keep` columns and FEATURES of the whole text, each between about 0 and 10."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = documents.select(
        *[column.alias(name) for name, column in keep.items()],
        words(text).alias("words"),
        F.split(text, "\n").alias("lines"),
        count_of(text, "[#*$%&|<>]").alias("n_symbols"),
        count_of(text, "!").alias("n_exclamations"),
        F.length(text).alias("n_chars"),
    )
    n_words = F.size("words") + 1
    return read.select(
        *keep,
        F.least(F.lit(3.0), F.col("n_symbols") / n_words).alias("symbols"),
        F.least(F.lit(3.0), F.col("n_exclamations") / n_words).alias("exclamations"),
        (10 * F.log(F.size(F.array_distinct("words")) + 2.0) / F.log(n_words + 2.0)).alias("variety"),
        F.log(n_words + 0.0).alias("size"),
        (F.least(F.lit(100.0), F.col("n_chars") / n_words) / 10).alias("word_length"),
        (10 - 10 * F.size(F.array_distinct("lines")) / F.size("lines")).alias("repeated_lines"),
    )


def fit_text_classifier(
    documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", most_labelled: int = MOST_LABELLED,
) -> np.ndarray:
    """Weights of FEATURES and a constant, from at most `most_labelled` labelled documents.

    The sample is a fixed one: the ids with the smallest hashes.
    """
    sample = (
        labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("double").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("label_id"), "label_id")
        .limit(most_labelled)
    )
    chosen = documents.join(sample, documents[id_col] == sample["label_id"]).select(
        documents[text_col].alias("text"), sample["label"]
    )
    rows = text_features(chosen, {"label": F.col("label")}).collect()
    found = np.array([[row[name] for name in FEATURES] for row in rows]).reshape(len(rows), len(FEATURES))
    return fit_logistic(found, np.array([row["label"] for row in rows], dtype=float))


def _logit(p: Column) -> Column:
    safe = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(safe / (1 - safe))


def classify(
    documents: DataFrame, weights: np.ndarray, *, id_col: str = "doc_id", text_col: str = "text",
    host_col: str = "source", path_col: str = "lang", threshold: float = 0.5,
) -> DataFrame:
    """(id, text_quality, site_quality, quality, kept) for each document.

    `text_quality` is the classifier's probability, `site_quality` what the other
    documents of the host and path suggest, `quality` both combined.
    """
    keep = {
        "id": F.col(id_col),
        "host": F.coalesce(F.col(host_col).cast("string"), F.lit("")),
        "path": F.coalesce(F.col(path_col).cast("string"), F.lit("")),
    }
    score = F.lit(float(weights[-1]))
    for name, weight in zip(FEATURES, weights[:-1], strict=True):
        score = score + F.col(name) * float(weight)
    # Stored without the texts, which are thus read once.
    judged = cut_lineage(
        text_features(documents, keep, text_col).select("id", "host", "path", (1 / (1 + F.exp(-score))).alias("p"))
    )

    paths = judged.groupBy("host", "path").agg(F.sum("p").alias("path_sum"), F.count("p").alias("path_n"))
    hosts = paths.groupBy("host").agg(F.sum("path_sum").alias("host_sum"), F.sum("path_n").alias("host_n"))
    # One row: the global mean, and by how much hosts differ beyond chance.
    total, n, squares, n_hosts = hosts.agg(
        F.sum("host_sum"), F.sum("host_n"), F.sum(F.col("host_sum") ** 2 / F.col("host_n")), F.count(F.lit(1))
    ).first()
    mean = total / n if n else 0.5
    spread = mean * (1 - mean)
    between = (squares - n * mean**2 - (n_hosts - 1) * spread) / n if n else 0.0
    strength = min(1000.0, max(5.0, spread / between - 1)) if between > 0 else 1000.0

    sites = paths.join(hosts, "host")
    # Each document's own score stays out of what its site says.
    host_quality = (F.col("host_sum") - F.col("p") + strength * mean) / (F.col("host_n") - 1 + strength)
    site_quality = (F.col("path_sum") - F.col("p") + strength * host_quality) / (F.col("path_n") - 1 + strength)
    return (
        judged.join(sites, ["host", "path"])
        .select("id", F.col("p").alias("text_quality"), site_quality.alias("site_quality"))
        .withColumn(
            "quality",
            1 / (1 + F.exp(-_logit(F.col("text_quality")) - _logit(F.col("site_quality")) + _logit(F.lit(mean)))),
        )
        .select(F.col("id").alias(id_col), "text_quality", "site_quality", "quality")
        .withColumn("kept", F.col("quality") >= threshold)
    )


def run_quality_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Judges every document, with the labelled ones as the classifier's examples."""
    documents = read_documents(spark, base)
    weights = fit_text_classifier(documents, spark.read.parquet(f"{base}/labels.parquet"))
    return classify(documents, weights)
