"""The vendor document collection as a nested table.

Documents come either as Parquet with the declared struct, or as a JSON-lines
export of the document store, where ids may be written in extended JSON
(``{"$oid": "..."}``). Both are read with a declared schema, so only the fields the
reports use are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetledger import schemas

# In a JSON export the id is read as raw text, which is either the id itself or
# an extended-JSON object holding it under "$oid".
_JSON_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("ReceiptSystem", schemas.RECEIPT_SYSTEM),
        T.StructField("UpdatedAt", T.StringType()),
    ]
)


def id_text(raw: F.Column) -> F.Column:
    """The document id as text: the ``$oid`` of an extended-JSON id, else the value."""
    return F.coalesce(F.get_json_object(raw, "$['$oid']"), raw)


def read_vendor_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Vendor documents with the declared schema, from Parquet or JSON lines."""
    if fmt == "parquet":
        return spark.read.schema(schemas.VENDOR_DOCS).parquet(path)
    if fmt == "json":
        raw = spark.read.schema(_JSON_DOCS).json(path)
        return raw.select(
            id_text(F.col("_id")).alias("_id"),
            "Name",
            "ReceiptSystem",
            F.to_timestamp_ntz(F.col("UpdatedAt")).alias("UpdatedAt"),
        )
    raise ValueError(f"unsupported document format {fmt!r}")
