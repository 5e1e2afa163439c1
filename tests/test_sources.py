"""Readers: declared-schema tables, vendor documents as Parquet or JSON lines,
and the published ledger export."""

import json
import os

from fleetledger import schemas
from fleetledger.plans import fines
from fleetledger.sources.documents import read_vendor_documents
from fleetledger.sources.tables import read_table


def test_tables_use_declared_schemas(spark, data_root):
    base = str(data_root / "sf0.001")
    for name, schema in schemas.TABLES.items():
        assert read_table(spark, base, name).schema == schema


def test_vendor_documents_from_json(spark, scratch):
    # made-up documents for the test, one with an extended-JSON id
    docs = [
        {"_id": {"$oid": "64f0c0ffee0000000000000a"}, "Name": "north", "ReceiptSystem": {"Inn": " 0012345678 "},
         "UpdatedAt": "2025-01-02 03:04:05"},
        {"_id": "64f0c0ffee0000000000000b", "Name": "south", "ReceiptSystem": None, "UpdatedAt": "2025-01-02 03:04:05"},
        {"_id": "64f0c0ffee0000000000000c", "Name": "east", "ReceiptSystem": {"Provider": "x"},
         "UpdatedAt": "2025-01-02 03:04:05"},
    ]
    path = os.path.join(scratch, "docs.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(d) for d in docs))
    df = read_vendor_documents(spark, path, fmt="json")
    got = {r.vendor_id: r.INN for r in fines.vendor_docs_scan(df).collect()}
    assert got == {
        "64f0c0ffee0000000000000a": " 0012345678 ",
        "64f0c0ffee0000000000000b": None,
        "64f0c0ffee0000000000000c": None,
    }


def test_vendor_docs_scan_fails_when_empty(spark):
    import pytest

    empty = spark.createDataFrame([], schemas.VENDOR_DOCS)
    with pytest.raises(fines.EmptyExtractError):
        fines.vendor_docs_scan(empty)
