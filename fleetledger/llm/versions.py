"""Differences between versions of a document by invertible Bloom lookup tables.

A text's paragraph digests go into a small table whose cells hold a count and two
exclusive-ors. This table is the text's fingerprint. Fingerprints of two versions subtract
cell by cell, which cancels all common paragraphs; peeling cells with a single digest left
then recovers those that differ. Versions that differ too much for that are sketched again
in a larger table, with room for all digests of both. Where peeling gets stuck all the same,
as now and then happens, the digests are dealt to groups of a few, each with a table of its
own, and a group that fails again gets a table twice as large.

Defined results for unusual rows: a null text counts as an empty one, without
paragraphs; two empty texts are alike (1.0); repeated paragraphs count once; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of the fingerprint's table, and of a group's table by attempt; multiples of three.
CELLS = 12
GROUP_CELLS = (24, 48, 96, 192, 384, 768, 1536)
#: Digests of one version in a group, on average.
GROUP = 6
#: Cells of the table for versions that differ too much for their fingerprints. Empty cells take no memory.
SPARSE_CELLS = 2**40
#: Longer paragraphs are cut up, on average after so many words, or characters where words are long.
LONG, CUT_WORDS, CUT_LETTERS = 160, 8, 64
#: Text that repeats itself may have no such place for long, and is cut after so many characters.
BLOCK = 640


def _cut_long(parts: Column, separator: str, every: int) -> Column:
    """Parts of over LONG characters, cut wherever the hash of the last three units is a multiple of `every`.

    Where a cut falls depends on these units only, so an edit moves no cut further on.
    """

    def cut(units: Column) -> Column:
        def marked(unit: Column, i: Column) -> Column:
            first, second = F.get(units, i - 2), F.get(units, i - 1)
            # The end of a repetition is a cut too, as all places within one are alike.
            here = (F.pmod(F.xxhash64(first, second, unit), F.lit(every)) == 0) | ((first == second) & (second != unit))
            return F.when(here, F.concat(unit, F.lit("\n"))).otherwise(unit)

        return F.split(F.array_join(F.transform(units, marked), separator), "\n")

    def pieces(part: Column) -> Column:
        # The units are bound once, as the only element of an array.
        return F.get(F.transform(F.array(F.split(part, separator)), cut), F.lit(0))

    return F.flatten(F.transform(parts, lambda part: F.when(F.length(part) > LONG, pieces(part)).otherwise(F.array(part))))


def digests(text: Column) -> Column:
    """The digests of a text's distinct paragraphs.

    Paragraphs end at line ends, and long ones are cut after sentences and table cells,
    so that a change in one place leaves most digests as they are. What is still long is
    cut between words, and then between characters, at places that its content decides.
    """
    parts = F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?|]) ")
    pieces = _cut_long(_cut_long(parts, " ", CUT_WORDS), "", CUT_LETTERS)
    blocks = F.flatten(F.transform(pieces, lambda piece: F.when(
        F.length(piece) > BLOCK, F.regexp_extract_all(piece, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    ).otherwise(F.array(piece))))
    return F.array_distinct(F.transform(F.array_remove(blocks, ""), lambda part: F.xxhash64(part)))


def _checked(digests: str) -> str:
    """Digests as structs (d, c) with their check values, which also name their cells."""
    return f"transform({digests}, d -> struct(d AS d, xxhash64(d) AS c))"


def _hits(item: str, cells: int) -> str:
    """Whether cell i holds an item: each third of the table has one cell for it."""
    third = cells // 3
    return f"pmod(shiftright({item}.c, 20 * (i div {third})), {third}) = i % {third}"


def _sketch(items: str, cells: int) -> str:
    return (
        f"transform(sequence(0, {cells - 1}), i -> aggregate(filter({items}, x -> {_hits('x', cells)}),"
        " struct(0 AS n, 0L AS d, 0L AS c), (s, x) -> struct(s.n + 1 AS n, s.d ^ x.d AS d, s.c ^ x.c AS c)))"
    )


def _recovered(difference: str, cells: int) -> str:
    """The digests that differ, from a table of differences; null if some can't be recovered."""
    pure = "filter(s.cells, c -> abs(c.n) = 1 AND xxhash64(c.d) = c.c)"
    peeled = (
        f"transform(s.cells, (c, i) -> if({_hits('p', cells)}, struct(c.n - p.n AS n, c.d ^ p.d AS d, c.c ^ p.c AS c), c))"
    )
    return (
        f"aggregate(sequence(0, {cells}), struct({difference} AS cells, cast(array() AS array<bigint>) AS found, false AS done),"
        f" (s, step) -> if(s.done, s, transform(array(get({pure}, 0)), p -> if(p IS NULL,"
        " struct(s.cells AS cells, s.found AS found, true AS done),"
        f" struct({peeled} AS cells, array_append(s.found, p.d) AS found, false AS done)))[0]),"
        " s -> if(forall(s.cells, c -> c.n = 0 AND c.d = 0), s.found, NULL))"
    )


def _subtracted(a: str, b: str) -> str:
    return f"zip_with({a}, {b}, (a, b) -> struct(a.n - b.n AS n, a.d ^ b.d AS d, a.c ^ b.c AS c))"


def _compared(a: str, b: str, cells: int) -> str:
    return _recovered(_subtracted(_sketch(a, cells), _sketch(b, cells)), cells)


def differing(a: str, b: str) -> Column:
    """The digests that only one of two columns of `digests` has, from tables per group."""
    groups = f"greatest(size({a}), size({b})) div {GROUP} + 1"
    pair = "g.a", "g.b"
    attempts = [_compared(*pair, cells) for cells in GROUP_CELLS]
    # A table fails only if digests share all their cells, which the largest make next to impossible.
    failed = "raise_error('versions: two digests share all cells of the largest table')"
    split = (
        f"transform(sequence(0, {groups} - 1), k -> struct({_checked(f'filter({a}, x -> pmod(x, {groups}) = k)')} AS a,"
        f" {_checked(f'filter({b}, x -> pmod(x, {groups}) = k)')} AS b))"
    )
    return F.expr(f"flatten(transform({split}, g -> coalesce({', '.join(attempts)}, {failed})))")


def sketch(digests: str) -> Column:
    """The table of CELLS cells that a text's fingerprint is made of."""
    return F.expr(f"transform(array({_checked(digests)}), x -> {_sketch('x', CELLS)})[0]")


def fingerprint(cells: str) -> Column:
    """A sketch as hex digits: four for the count, sixteen each for digests and check values, per cell."""
    digits = "lpad(hex(s.n), 4, '0') || lpad(hex(s.d), 16, '0') || lpad(hex(s.c), 16, '0')"
    return F.expr(f"lower(array_join(transform({cells}, s -> {digits}), ''))")


def peeled(a: str, b: str) -> Column:
    """The digests that only one of two versions has, from their sketches; null if these are too small to tell.

    Each third of a table holds every digest once, so its counts show at once when there are too many.
    """
    fewest = f"aggregate(zip_with(slice({a}, 1, {CELLS // 3}), slice({b}, 1, {CELLS // 3}), (a, b) -> abs(a.n - b.n)), 0, (n, m) -> n + m)"
    return F.expr(f"if({fewest} > {CELLS}, NULL, {_recovered(_subtracted(a, b), CELLS)})")


def count_differing(a: str, b: str) -> Column:
    """How many digests only one of two columns of `digests` has; null if some can't be recovered.

    The table has so many cells that hardly two digests share one, and holds only those in
    use: the digests are sorted by cell, and each cell is summed up as it passes by. So time
    and memory follow the number of digests, and no row leaves its task.
    """
    signed = "transform({side}, d -> struct(pmod(xxhash64(d), {cells}L) AS cell, {n} AS n, d AS d, xxhash64(d) AS c))"
    items = ", ".join(signed.format(side=side, cells=SPARSE_CELLS, n=n) for side, n in ((a, 1), (b, -1)))
    pure = "(abs(s.n) = 1 AND xxhash64(s.d) = s.c)"
    found = f"s.found + int({pure})"
    stuck = f"(s.stuck OR (NOT {pure} AND (s.n != 0 OR s.d != 0)))"
    return F.expr(
        f"aggregate(sort_array(concat({items})), struct(-1L AS cell, 0 AS n, 0L AS d, 0L AS c, 0 AS found, false AS stuck),"
        " (s, x) -> if(x.cell = s.cell,"
        " struct(s.cell AS cell, s.n + x.n AS n, s.d ^ x.d AS d, s.c ^ x.c AS c, s.found AS found, s.stuck AS stuck),"
        f" struct(x.cell AS cell, x.n AS n, x.d AS d, x.c AS c, {found} AS found, {stuck} AS stuck)),"
        f" s -> if({stuck}, NULL, {found}))"
    )


def compare_versions(rows: DataFrame, keep: list[str], text: str, others: dict[str, str]) -> DataFrame:
    """The `keep` columns, the text's `fingerprint`, and for each other text column its likeness and fingerprint.

    The likeness is the share of both texts' paragraphs that the other has too, from 0 to 1.
    `others` maps a text column to the name of its likeness; `<column>_fingerprint` is added too,
    and `<column>_differs`: the recovered digests, where the fingerprints were enough to recover them.
    """
    names = {other: f"{other}_digests" for other in others}
    found = rows.select(
        *keep, digests(F.col(text)).alias("own"), *[digests(F.col(other)).alias(name) for other, name in names.items()]
    )
    found = found.withColumns({"own_cells": sketch("own")} | {f"{other}_cells": sketch(name) for other, name in names.items()})
    found = found.withColumns({f"{other}_differs": peeled("own_cells", f"{other}_cells") for other in others})
    likeness = []
    for other, name in names.items():
        total = F.size("own") + F.size(name)
        by_fingerprint = F.when(F.col(f"{other}_differs").isNotNull(), F.size(f"{other}_differs"))
        differ = F.coalesce(by_fingerprint, count_differing("own", name), F.size(differing("own", name)))
        likeness.append(F.when(total == 0, 1.0).otherwise(1 - differ / total).alias(others[other]))
    return found.select(
        *keep, fingerprint("own_cells").alias("fingerprint"),
        *[fingerprint(f"{other}_cells").alias(f"{other}_fingerprint") for other in others], *likeness,
        *[f"{other}_differs" for other in others],
    )
