"""Column expressions that several corpus operators share."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text in order (maximal runs without BLANKS); null gives an empty array."""
    split = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.array_remove(split, "")


def count_of(text: Column, character_class: str) -> Column:
    """How many of a text's code points a regular expression's character class matches."""
    return F.regexp_count(text, F.lit(character_class)).cast("long")


def unused_name(columns: Collection[str], wish: str) -> str:
    """`wish`, with underscores after it for as long as a column has that name (in any case)."""
    while wish.lower() in {name.lower() for name in columns}:
        wish += "_"
    return wish


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents table of a folder that holds one Parquet table per name."""
    return spark.read.parquet(f"{base}/documents.parquet")
