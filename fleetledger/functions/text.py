"""Keyword tests on payment comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word that marks a payment as a fine ("fine" in Russian).
FINE_KEYWORD = "штраф"

# ASCII-only case folding: the warehouse's lower() changes only A-Z, so Cyrillic
# capitals stay as they are.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

FOLDS = ("ascii", "unicode")


def fold_case(text: Column, fold: str = "ascii") -> Column:
    """Lower-case ``text``: only A-Z with ``ascii``, every letter with ``unicode``."""
    if fold == "ascii":
        return F.translate(text, ASCII_UPPER, ASCII_LOWER)
    if fold == "unicode":
        return F.lower(text)
    raise ValueError(f"fold must be one of {FOLDS}, got {fold!r}")


def has_keyword(text: Column, keyword: str = FINE_KEYWORD, fold: str = "ascii") -> Column:
    """True when the folded text contains ``keyword``; false for NULL text."""
    return F.coalesce(fold_case(text, fold).contains(keyword), F.lit(False))
