"""Allow or block web pages by their address.

Listed rules decide first: the longest one that fits. For every other address a
logistic regression on hashed character n-grams of host and path decides, fitted on
a small table of labelled addresses.

Defined results for unusual rows: a null address, or one without `://`, has an empty
host and path, fits no rule and is allowed; repeated rows are judged one by one; an
empty table gives an empty result. Without labels of both kinds the model blocks
nothing, or everything if all labels say so.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of hashed n-grams, lengths of n-grams, and labelled addresses used at most.
BUCKETS = 1 << 12
LENGTHS = (3, 4, 5)
MOST_LABELLED = 5_000


@dataclass(frozen=True)
class Rule:
    """Applies to a host and its subdomains where the path starts with `path`."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def host_of(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matched(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """struct(rule, verdict) of the longest rule that fits, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        outcome = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found.append(F.when(fits, outcome))
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def buckets(host: str, path: str) -> np.ndarray:
    """The distinct buckets of an address's n-grams; host and path have their own n-grams."""
    grams = set()
    for kind, part in (("h", f"^{host}$"), ("p", f"^{path}$")):
        for length in LENGTHS:
            grams.update(kind + part[k : k + length] for k in range(max(1, len(part) - length + 1)))
    return np.fromiter({crc32(gram.encode()) % BUCKETS for gram in grams}, np.int64)


def fit_address_model(labelled: Iterable[tuple[str, str, int]], penalty: float = 0.05, steps: int = 25) -> np.ndarray:
    """Weights per bucket and a constant, from rows (host, path, 1 to block or 0 to allow).

    Newton's method, with its linear equations solved by conjugate gradients. An address
    has a few dozen n-grams, so only those are ever stored.
    """
    rows = sorted(labelled)
    y = np.array([label for _, _, label in rows], dtype=float)
    weights = np.zeros(BUCKETS + 1)
    if len(set(y.tolist())) < 2:
        weights[-1] = 4.0 * (2.0 * y.mean() - 1.0) if len(y) else 0.0
        return weights
    # The last bucket is the constant, which every address has.
    found = [np.append(buckets(host, path), BUCKETS) for host, path, _ in rows]
    sizes = np.array([len(at) for at in found])
    at, row = np.concatenate(found), np.repeat(np.arange(len(rows)), sizes)
    value = np.where(at == BUCKETS, 1.0, 1 / np.sqrt(np.maximum(sizes - 1, 1))[row])
    ridge = np.append(np.full(BUCKETS, penalty), 1e-3)

    def per_row(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, value * w[at], len(rows))

    def per_bucket(r: np.ndarray) -> np.ndarray:
        return np.bincount(at, value * r[row], BUCKETS + 1)

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(per_row(weights), -30, 30)))
        gradient = per_bucket(p - y) + ridge * weights
        change, rest = np.zeros_like(weights), gradient.copy()
        direction, size = rest.copy(), rest @ rest
        for _ in range(200):
            if size < 1e-14:
                break
            curved = per_bucket(p * (1 - p) * per_row(direction)) + ridge * direction
            step = size / (direction @ curved)
            change += step * direction
            rest -= step * curved
            size, before = rest @ rest, size
            direction = rest + size / before * direction
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def judge_pages(
    pages: DataFrame, labelled: DataFrame, *, rules: Sequence[Rule] = RULES, id_col: str = "page_id",
    url_col: str = "url", most_labelled: int = MOST_LABELLED,
) -> DataFrame:
    """(id, host, path, rule, verdict, block_probability) for each page.

    `labelled` has columns url and blocked (1 or 0); at most `most_labelled` of its
    distinct addresses, those with the smallest hashes, are used.
    """
    sample = (
        labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "blocked")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path", "blocked")
        .limit(most_labelled)
        .collect()
    )
    weights = fit_address_model((row.host, row.path, int(row.blocked)) for row in sample)

    @F.pandas_udf("double")
    def block_probability(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            scores = []
            for host, path in zip(hosts, paths, strict=True):
                at = buckets(host, path)
                scores.append(weights[at].sum() / np.sqrt(len(at)) + weights[-1])
            yield pd.Series(1 / (1 + np.exp(-np.array(scores, dtype=float))))

    url = F.col(url_col)
    split = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    found = split.withColumn("found", matched(rules, F.col("host"), F.col("path"))).withColumn(
        "block_probability", F.when(F.col("host") != "", block_probability("host", "path")).otherwise(0.0)
    )
    by_model = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return found.select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), by_model).alias("verdict"), "block_probability",
    )
