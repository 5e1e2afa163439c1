"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and all but the last return
documents with the same columns. `run` writes each stage's result as Parquet and reads
it again, so a stage that fails can be repeated on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import line_dedup, mixing, packing, quality_rules, simhash
from fleetledger.llm.components import cut_lineage, shared_folder
from fleetledger.llm.text import unused_name

#: Shingle length and most differing bits of near-duplicate documents.
SHINGLE, MOST_BITS = 3, 2


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Adds a key that only rows with the same id and text share, as ids may be null or repeated; and its column's name."""
    name = unused_name(docs.columns, "row_key")
    return docs.withColumn(name, F.struct(
        F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit("b"), "doc_id", "text").alias("b")
    )), name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; each row is judged by its own text, whatever its id."""
    keyed, key = with_row_key(docs)
    # The ledger is stored first: the optimizer would else push the filter into the measurements.
    measured = quality_rules.measure(keyed, id_col=key)
    ledger = cut_lineage(quality_rules.ledger(measured).select(key, "failure_bits"))
    rejected = ledger.where(quality_rules.rejected_by("v1")).select(key).distinct()
    return keyed.join(rejected, key, "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one has; `n_chars` follows the text."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Different texts under one id are different documents, and so are those without an id,
    which come after all others. Between equal ids, a hash of the text decides.
    """
    keyed, key = with_row_key(docs.select("doc_id", "text"))
    found = cut_lineage(simhash.fingerprints(keyed, shingle=SHINGLE, keep=[key]))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("key"))
    distinct = found.groupBy("fingerprint").agg(F.min(order).alias("first"))
    groups = simhash.groups(distinct, MOST_BITS).groupBy("component").agg(F.min("first").alias("first"))
    # Copies of a row, with id and text, share its key.
    rows, key = with_row_key(docs)
    return rows.dropDuplicates([key]).join(groups.select(F.col("first.key").alias(key)), key, "left_semi").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, repeated so that the languages' tokens match their target weights."""
    labelled = mixing.language_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return mixing.mix(docs, mixing.mixing_rates(docs, labelled, mixing.LANGUAGE_TARGETS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table. Results go to a new folder of the session's
    `spark.checkpoint.dir`, or to a temporary one in a local session that sets none."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
