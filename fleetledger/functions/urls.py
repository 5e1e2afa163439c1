"""Splitting campaign links into a root and query parameters.

A link is well formed when it has exactly one ``?`` and every ``&``-separated
piece after it contains ``=``. Each piece splits at its first ``=``; a value may
be empty or contain further ``=``. Nothing is decoded or trimmed, so blanks,
percent-encoding and a trailing ``#fragment`` stay in the text. When a key
repeats, its last occurrence wins.

Everything is a higher-order array expression evaluated per row, so the split
needs no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pieces(url: Column) -> Column:
    return F.split(F.try_element_at(F.split(url, r"\?", -1), F.lit(2)), "&", -1)


def link_is_valid(url: Column) -> Column:
    parts = F.split(url, r"\?", -1)
    return F.coalesce(
        url.isNotNull()
        & (F.size(parts) == 2)
        & F.forall(_pieces(url), lambda p: F.instr(p, "=") > 0),
        F.lit(False),
    )


def link_root(url: Column) -> Column:
    """Text before the ``?`` of a well-formed link, else NULL."""
    return F.when(link_is_valid(url), F.try_element_at(F.split(url, r"\?", -1), F.lit(1)))


def link_entries(url: Column) -> Column:
    """``array<struct<pos, key, value>>`` of every piece, in URL order; NULL if invalid."""
    entries = F.transform(
        _pieces(url),
        lambda p, i: F.struct(
            i.alias("pos"),
            F.substring_index(p, "=", 1).alias("key"),
            F.substring(p, F.instr(p, "=") + 1, 1 << 30).alias("value"),
        ),
    )
    return F.when(link_is_valid(url), entries)


def link_params(url: Column) -> Column:
    """``array<struct<key, value>>`` with one entry per distinct key, the last
    occurrence winning, in order of each key's last position."""
    entries = link_entries(url)
    last = F.filter(
        entries,
        lambda e: ~F.exists(entries, lambda x: (x["key"] == e["key"]) & (x["pos"] > e["pos"])),
    )
    return F.transform(last, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))


def link_param(url: Column, key: str) -> Column:
    """Value of ``key`` (its last occurrence) in a well-formed link, else NULL."""
    matches = F.filter(link_entries(url), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))["value"]
