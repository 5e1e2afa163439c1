"""Stages of the corpus pipeline on documents without ids or with repeated ones, all made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from fleetledger.llm import mixing

SCHEMA = "doc_id long, text string, lang string"


def text(seed: int, words: int = 80) -> str:
    """Random words: no two seeds give near duplicates."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def test_quality_rules_judge_each_row_on_its_own(spark):
    good = [(None, text(1), "en"), (None, text(2), "de"), (7, text(3), "en"), (8, text(4), None), (8, text(4), None)]
    bad = [(None, "too short", "en"), (None, None, "en"), (7, "short too", "en"), (9, "", "en")]
    found = corpus_pipeline.keep_good_documents(spark, spark.createDataFrame(good + bad, SCHEMA), "")
    assert found.columns == ["doc_id", "text", "lang"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(good, key=str)


def test_each_group_of_near_duplicates_keeps_one_document(spark):
    kept = [(None, text(1), "en"), (None, text(2), "en"), (7, text(3), "en"), (7, text(4), "en"), (3, text(5), "en")]
    # Copies: of a document without an id, of a whole row, under a larger id, and without an id.
    copies = [(None, text(1), "en"), (7, text(3), "en"), (4, text(5), "en"), (None, text(5), "en")]
    found = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(copies + kept, SCHEMA), "")
    assert found.columns == ["doc_id", "text", "lang"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(kept, key=str)


def test_later_stages_handle_odd_rows_and_clashing_names(spark):
    names = "doc_id long, text string, lang string, n_chars long, row_key string, lines_gone string, mixing_copy string, copies string"
    texts = [(1, text(1) + "\n" + text(2)), (2, text(2) + "\n" + text(3)), (3, None), (4, ""), (5, "x" * 50_000), (None, text(6)), (7, text(7)), (7, text(7))]
    docs = spark.createDataFrame([(d, t, "en", 0, "k", "l", "m", "c") for d, t in texts], names)
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert lines.columns == docs.columns and lines.count() == len(texts)
    found = {row.doc_id: row for row in lines.collect()}
    assert found[2].text == text(3) and found[2].n_chars == len(text(3)) and (found[1].row_key, found[1].lines_gone) == ("k", "l")
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert one.columns == docs.columns and one.where("row_key = 'k'").count() == one.count() == 6
    rates = docs.select("doc_id").distinct().withColumn("copies", F.when(F.col("doc_id") == 1, 3).otherwise(1))
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == docs.columns and mixed.where("doc_id = 1 AND mixing_copy = 'm' AND copies = 'c'").count() == 3
    pieces = corpus_pipeline.pack_sequences(spark, mixed, "")
    assert pieces.select("doc_id").distinct().count() == 7
    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.pack_sequences):
        assert stage(spark, docs.where("false"), "").count() == 0
