"""Secrets in texts: candidates by their form, and a random forest that removes false findings.

Words are split at quotes, colons, equals signs, commas and the like, so that a value is
found that is attached to its key or stands in an address. A candidate is a long value
with a digit in it, or any value of SHORTEST_NAMED or more characters right after a word
like "password". What makes a secret of it is learned from labelled findings: its length,
how often letters and digits alternate, how much of it common words cover, the path it
was found under, and the words around it.

Defined results for unusual rows: a null text has no candidate; repeated rows give
repeated findings; null paths count as empty ones; an empty table gives an empty
result. Labels of one kind only give findings of that kind.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.components import cut_lineage
from fleetledger.llm.text import words

#: Characters of a candidate at least, and of one right after a naming word.
SHORTEST, SHORTEST_NAMED = 16, 4
#: Labelled findings that the forest is fitted on at most.
MOST_LABELLED = 20_000
#: Parts of identifiers and placeholders rather than of random strings.
COMMON = "test|example|sample|dummy|demo|user|name|file|path|data|http|www|com|org|html|index|page|item|version|total|order"
NAMING = "token|secret|passw|pwd|apikey|api_key|api-key|credential|bearer|auth|private"
#: A password in an address, and the part before it.
LOGIN, LOGIN_START = "://[^/@]*:[^/@]+@", "://[^/@ ]*:$"
#: The end of the text before a value that it names: a naming word, signs, and perhaps a short word such as "is".
NAMES_NEXT = f"(?i)({NAMING})[a-z0-9_-]*[^a-z0-9]*([a-z]{{1,3}}[^a-z0-9]*)?$|{LOGIN_START}"
#: What separates values, and a value; equals signs at the end of a long one are part of it.
_SIGNS = r"\p{L}\p{N}+/_.~$%^!#*\-"
PART = rf"""([^{_SIGNS}]*)([{_SIGNS}]{{{SHORTEST},}}={{1,2}}(?=["'`]?([,;)\]}}]|$))|[{_SIGNS}]+)"""

FEATURES = ("length", "changes", "letters", "covered", "hex", "named", "assigned", "placeholder", "test_path")


def candidates(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(doc_id, word_no, value, before, after, path): values that may be secrets, with what stands
    before and after them. `word_no` counts the words between blanks from zero; a word can hold several values."""
    listed = documents.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
        words(F.col(text_col)).alias("words"), F.coalesce(F.col(text_col).rlike(f"(?i){NAMING}|{LOGIN}"), F.lit(False)).alias("names"),
    )
    # Only long words, and those at or after a naming one, are looked at any closer.
    naming = F.when(F.col("names"), F.transform("words", lambda word: word.rlike(f"(?i){NAMING}|{LOGIN}"))).otherwise(F.array().cast("array<boolean>"))
    marked = listed.select("doc_id", "path", "words", naming.alias("naming"))
    near = " OR ".join(f"coalesce(get(naming, i - {k}), false)" for k in range(4))
    places = (
        f"filter(transform(words, (w, i) -> if(length(w) >= {SHORTEST} OR {near}, i, -1)),"
        f" i -> i >= 0 AND (get(words, i) rlike '[0-9]' OR {near}))"
    )
    around = (
        f"transform({places}, i -> struct(i AS word_no, get(words, i) AS word, coalesce(get(words, i + 1), '') AS next,"
        " array_join(slice(words, greatest(i - 2, 1), least(i, 3)), ' ') AS previous))"
    )
    found = marked.select("doc_id", "path", F.inline(F.expr(around)))
    parts = [F.regexp_extract_all("word", F.lit(PART), F.lit(group)).alias(name) for group, name in enumerate(("whole", "signs", "inner"))]
    # A word may be very long, so that only the three values before one are kept with it.
    each = (
        "transform(inner, (v, j) -> struct(v AS value, coalesce(get(inner, j + 1), next) AS after,"
        " concat(if(j < 3, concat(previous, ' '), ''), array_join(slice(whole, greatest(j - 2, 1), least(j, 3)), ''), get(signs, j)) AS before))"
    )
    values = found.select("doc_id", "word_no", "path", "previous", "next", *parts).select("doc_id", "word_no", "path", F.inline(F.expr(each)))
    cut = values.select(
        "doc_id", "word_no", F.btrim("value", F.lit(".!#$%*")).alias("value"),
        F.regexp_replace("before", r"""[\s"'`(\[{<]+$""", "").alias("before"), "after", "path",
    )
    long = (F.length("value") >= SHORTEST) & F.col("value").rlike("[0-9]")
    named = (F.length("value") >= SHORTEST_NAMED) & F.col("before").rlike(NAMES_NEXT)
    return cut.where(F.col("value").rlike(r"^[\x21-\x7E]+$")).where(long | named)


def with_features(found: DataFrame) -> DataFrame:
    """Adds FEATURES, all double."""
    length = F.length("value")
    near = F.lower(F.concat_ws(" ", "before", "after"))
    features = {
        "length": length,
        "changes": F.regexp_count("value", F.lit("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")) / length,
        "letters": F.regexp_count("value", F.lit("[A-Za-z]")) / length,
        "covered": 1 - F.length(F.regexp_replace(F.lower("value"), COMMON, "")) / length,
        "hex": F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "named": near.rlike(NAMING),
        "assigned": F.col("before").rlike("[=:]$"),
        "placeholder": near.rlike("example|sample|dummy|placeholder|fake"),
        "test_path": F.lower("path").rlike("test|example|sample|fixture"),
    }
    return found.withColumns({name: column.cast("double") for name, column in features.items()})


def fit_forest(labelled: DataFrame) -> PipelineModel:
    """A random forest from labelled findings: the columns of `candidates` and `real` (1 or 0).

    The MOST_LABELLED findings with the smallest hashes are used.
    """
    sample = labelled.orderBy(F.xxhash64("value", "doc_id", "word_no"), "doc_id", "word_no").limit(MOST_LABELLED)
    # Stored, as the fit reads it several times and each time would search the documents again.
    rows = with_features(cut_lineage(sample)).withColumn("label", F.col("real").cast("double")).select("label", *FEATURES)
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=7, featureSubsetStrategy="sqrt")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def scan(documents: DataFrame, labelled: DataFrame, **columns: str) -> DataFrame:
    """(doc_id, word_no, length, masked, sha256, probability, secret) for each candidate.

    The value itself does not leave the scan: `masked` has its first quarter, four characters at most.
    """
    judged = fit_forest(labelled).transform(with_features(candidates(documents, **columns)))
    return judged.select(
        "doc_id", "word_no", F.length("value").alias("length"), F.concat(F.expr("left(value, least(4, length(value) div 4))"), F.lit("...")).alias("masked"),
        F.sha2("value", 256).alias("sha256"), F.get(vector_to_array("probability"), F.lit(1)).alias("probability"),
    ).withColumn("secret", F.coalesce(F.col("probability") > 0.5, F.lit(False)))
