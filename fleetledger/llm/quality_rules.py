"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a policy is only a bit mask: changing a policy,
comparing two of them or asking what one rule costs never reads a text again.

Defined results for unusual rows: a null text counts as an empty one and fails
`few_words`; repeated rows are judged one by one; an empty table gives an empty
ledger. Columns other than the id and the text are ignored, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.text import BLANKS, count_of, read_documents, words


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; `fails` is a SQL condition that is never null."""

    name: str
    fails: str


#: A rule's place in this list is its bit, so new rules go to the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("exclamations", "10 * n_exclamations > 3 * n_words"),
    Rule("repeated_lines", "n_lines >= 4 AND 100 * n_dup_lines > 50 * n_lines"),
    Rule("word_length", "word_chars > 25 * n_words"),
)

#: Versions of the policy: the rules that reject a document. Old versions stay reproducible.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(rule.name for rule in RULES),
}

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words",
)

#: Low bits of a packed window that hold its position; the rest holds part of its hash.
_POSITION = (1 << 31) - 1


def mask_of(policy: str) -> int:
    """The bit mask of a policy version."""
    bits = {rule.name: 1 << k for k, rule in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def measure(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the id and MEASUREMENTS (all long).

    `n_repeat_words` counts the words inside 3-word windows that the text has at
    least twice. Windows are compared by 64-bit hash: sorting longs that hold part
    of the hash and the position finds the few windows worth an exact comparison,
    so the work per word stays small however long the text is.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    read = documents.select(
        F.col(id_col).alias("id"),
        words(text).alias("words"),
        lines.alias("lines"),
        count_of(text, "[#*$%&|<>]").alias("n_symbols"),
        count_of(text, "!").alias("n_exclamations"),
    )
    counted = read.select(
        "id", "n_symbols", "n_exclamations",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "CASE WHEN size(words) < 3 THEN array() ELSE transform(sequence(0, size(words) - 3),"
            " i -> xxhash64(words[i], words[i + 1], words[i + 2])) END"
        ).alias("windows"),
    )
    kept = [c for c in counted.columns if c != "windows"]
    packed = counted.select(
        *kept, "windows",
        F.expr(f"sort_array(transform(windows, (h, i) -> (h & ~{_POSITION}L) | i))").alias("packed"),
    )
    likely = packed.select(
        *kept,
        F.expr(
            "sort_array(transform(filter(packed, (p, i) ->"
            " shiftright(p, 31) = shiftright(get(packed, i + 1), 31)"
            " OR shiftright(p, 31) = shiftright(get(packed, i - 1), 31)),"
            f" p -> struct(windows[int(p & {_POSITION}L)] AS hash, int(p & {_POSITION}L) AS at)))"
        ).alias("likely"),
    )
    repeated = likely.select(
        *kept,
        F.expr(
            "sort_array(transform(filter(likely, (w, i) ->"
            " w.hash = get(likely, i + 1).hash OR w.hash = get(likely, i - 1).hash), w -> w.at))"
        ).alias("repeated"),
    )
    covered = (
        "aggregate(repeated, struct(0L AS words, -3 AS last),"
        " (a, at) -> struct(a.words + least(3, at - a.last) AS words, at AS last), a -> a.words)"
    )
    return repeated.select("id", *[c for c in kept if c != "id"], F.expr(covered).alias("n_repeat_words")).select(
        F.col("id").alias(id_col), *MEASUREMENTS
    )


def ledger(measured: DataFrame) -> DataFrame:
    """Adds `failure_bits` (long): bit k is set if the document fails rule k of RULES."""
    bits = [f"IF({rule.fails}, {1 << k}L, 0L)" for k, rule in enumerate(RULES)]
    return measured.withColumn("failure_bits", F.expr(" | ".join(bits)))


def rejected_by(policy: str, bits: Column | None = None) -> Column:
    """Whether a policy version rejects a ledger row."""
    bits = F.col("failure_bits") if bits is None else bits
    return bits.bitwiseAND(F.lit(mask_of(policy)).cast("long")) != 0


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only it rejects.

    The ledger shrinks to one row per distinct bit pattern before anything else.
    """
    mask = mask_of(policy)
    patterns = ledger_rows.groupBy((F.col("failure_bits").bitwiseAND(F.lit(mask))).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rules = F.array(*[
        F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
        for k, rule in enumerate(RULES)
        if mask >> k & 1
    ])
    return (
        patterns.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.expr("IF(bits & bit != 0, n, 0L)")).alias("fails"),
            F.sum(F.expr("IF(bits = bit, n, 0L)")).alias("rejected_by_it_alone"),
        )
    )


def run_quality_rules(spark: SparkSession, base: str, policy: str = "v1") -> DataFrame:
    """Judges every document: its measurements, `failure_bits`, `base_failed` and `kept`."""
    return ledger(measure(read_documents(spark, base))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected_by("base").alias("base_failed"),
        (~rejected_by(policy)).alias("kept"),
        "failure_bits", "n_exclamations", "n_lines",
    )
