"""Removal of passages that an earlier document has too, found with suffix arrays.

A byte goes if it lies in a string of WIDTH bytes that also starts in a document with a
smaller id. One suffix array over a whole corpus fits no machine, so equal strings must
meet in bounded texts first:

1. Documents are dealt to blocks of a few megabytes by a hash. Every string of WIDTH bytes
   has an anchor, the smallest hash of the GRAM-byte strings in it. Equal strings have equal
   anchors, and neighbouring strings mostly share theirs, so a document is cut into
   fragments of neighbouring strings with one anchor.
2. Blocks send their anchors to be compared, without text. Most occur in one document
   only, and nothing else of those fragments is ever moved.
3. Fragments whose anchor occurs in several documents meet under it, equal ones of a block
   only once. They are trimmed to what another fragment of the anchor may share. Where
   different texts are left under an anchor, a suffix array over them brings equal strings
   together, and each string's smallest document id is known.
4. Blocks get back which strings to remove.

An anchor in very many blocks would bring together too much text at once: the start of a
passage that a third of all documents share has other words before it each time. Its
fragments are cut into single strings instead, which meet under their own hashes.

Defined results for unusual rows: a null text counts as an empty one; a document without
an id comes after all others; rows with the same id (or without one) remove nothing from
each other; documents shorter than WIDTH bytes stay as they are; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.suffix_array import suffix_array
from fleetledger.llm.text import read_documents

#: Bytes of a string that counts as repeated, and of the strings that anchors are chosen from.
WIDTH, GRAM = 50, 16
#: Bytes of text in a block, and bytes of text whose anchors or fragments one task compares, on average.
BLOCK_BYTES, PART_BYTES = 4 << 20, 16 << 20
#: An anchor in more blocks than this has its fragments cut into single strings.
MOST_BLOCKS = 2_000
#: Symbols in one suffix array; only fragments with the same anchor may exceed it.
ARRAY_SYMBOLS = 400_000
#: The id that documents without one are compared by.
NO_ID = np.iinfo(np.int64).max

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_SIX_BYTES = np.uint64((1 << 48) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> _SHIFT
    x *= _ODD
    x ^= x >> _SHIFT
    return x


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on; the text is followed by zeros."""
    padded = np.concatenate([text, np.zeros(GRAM, np.uint8)])
    words = np.ndarray(len(text) + GRAM // 2, "<u8", padded.data, 0, (1,))
    first = words[: len(text)] * _ODD
    first ^= first >> _SHIFT
    first += words[GRAM // 2 :]
    return _mixed(first)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring elements."""
    size, found = 1, x
    while 2 * size <= width:
        found = np.minimum(found[:-size], found[size:])
        size *= 2
    rest = width - size
    return np.minimum(found[: len(found) - rest], found[rest:]) if rest else found


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where runs of rows that are equal in all columns start."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def lengths(first: np.ndarray, total: int) -> np.ndarray:
    """The lengths of runs that start at `first`, in `total` rows."""
    return np.diff(np.append(first, total))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for sizes[0] elements, then the same from starts[1], and so on."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class Block:
    """The texts of a group of documents, one after the other in a buffer."""

    def __init__(self, rows: pa.Table, width: int):
        # Always in the same order, so that other tasks can name a document by its row.
        rows = rows.sort_by("row_key")
        texts = [text or b"" for text in rows["text"].to_pylist()]
        self.rows, self.width = rows, width
        self.doc = rows["doc_id"].fill_null(NO_ID).to_numpy()
        self.buffer = b"".join(texts)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def fragments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, first place in the buffer, number of strings and anchor of each fragment."""
        strings = np.maximum(self.sizes - self.width + 1, 0)
        if not strings.any():
            none = np.zeros(0, np.int64)
            return none, none, none, none.astype(np.uint64)
        self.hashes = gram_hashes(np.frombuffer(self.buffer, np.uint8))
        smallest = sliding_minimum(self.hashes, self.width - GRAM + 1)
        at = ranges(self.offsets, strings)
        row = np.repeat(np.arange(len(strings)), strings)
        anchor = smallest[at]
        first = runs(anchor, row)
        return row[first], at[first], lengths(first, len(at)), anchor[first]

    def string_hashes(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the whole strings that start at the given places."""
        found = np.zeros(len(at), np.uint64)
        for offset in (*range(0, self.width - GRAM, GRAM), self.width - GRAM):
            found = _mixed(found * np.uint64(3) + self.hashes[at + offset])
        return found


def _packed(columns: dict[str, np.ndarray], to: np.ndarray, **fixed: int) -> Iterable[dict]:
    """A row for each value of `to`, with its elements of the columns as bytes."""
    order = np.argsort(to, kind="stable")
    to = to[order]
    columns = {name: column[order] for name, column in columns.items()}
    first = runs(to)
    for a, b in zip(first, first + lengths(first, len(to)), strict=True):
        yield fixed | {"to": int(to[a])} | {name: column[a:b].tobytes() for name, column in columns.items()}


def _unpacked(rows: pa.Table, name: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in rows[name].to_pylist() if x is not None), dtype)


def _shortened(anchors: bytes) -> bytes:
    """Six of the eight bytes of each anchor, which is enough to tell almost all apart."""
    return np.frombuffer(anchors, np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _lengthened(anchors: bytes) -> np.ndarray:
    found = np.zeros((len(anchors) // 6, 8), np.uint8)
    found[:, :6] = np.frombuffer(anchors, np.uint8).reshape(-1, 6)
    return found.view("<u8").ravel()


def _table(rows: Iterable[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema)


_ANCHORS = pa.schema([("to", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary())])
_SHARED = pa.schema([("block", pa.int64()), ("anchors", pa.binary()), ("frequent", pa.binary())])
_FRAGMENTS = pa.schema([
    ("to", pa.int64()), ("block", pa.int64()), ("removed", pa.bool_()), ("row", pa.binary()), ("doc", pa.binary()),
    ("start", pa.binary()), ("strings", pa.binary()), ("anchors", pa.binary()), ("text", pa.binary()),
])
_REMOVED = pa.schema([("block", pa.int64()), ("row", pa.binary()), ("start", pa.binary()), ("strings", pa.binary())])
_SPANS = "array<struct<start: long, end: long>>"


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def shared_anchors(sent: pa.Table, most_blocks: int) -> pa.Table:
    """For each block, which of its anchors other blocks have as well, and which very many have."""
    anchors = [_lengthened(x) for x in sent["anchors"].to_pylist()]
    block = np.repeat(sent["block"].to_numpy(), [len(x) for x in anchors])
    anchors = np.concatenate(anchors)
    order = np.argsort(anchors, kind="stable")
    anchors, block = anchors[order], block[order]
    first = runs(anchors)
    count = lengths(first, len(anchors))
    among = np.repeat(count, count)
    shared = among > 1
    found = []
    for row in _packed({"anchors": anchors[shared], "among": among[shared]}, block[shared]):
        own, times = np.frombuffer(row["anchors"], "<u8"), np.frombuffer(row["among"], np.int64)
        found.append({"block": row["to"], "anchors": own.tobytes(), "frequent": own[times > most_blocks].tobytes()})
    return _table(found, _SHARED)


def fragments_to_compare(block: Block, shared: pa.Table, number: int, parts: int) -> pa.Table:
    """The fragments that may hold a repeated string, to be compared under their anchors.

    Of equal fragments in the block, only those of the smallest document travel; the
    others are known to be repeated.
    """
    row, at, strings, anchor = block.fragments()
    order = np.argsort(anchor, kind="stable")
    first = runs(anchor[order])
    docs = row[order]
    several = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first) if len(first) else first.astype(bool)
    short = anchor & _SIX_BYTES
    known = np.union1d(short[order][first][several], _unpacked(shared, "anchors", "<u8"))
    chosen = np.isin(short, known)
    row, at, strings, anchor = row[chosen], at[chosen], strings[chosen], anchor[chosen]
    single = np.isin(anchor & _SIX_BYTES, _unpacked(shared, "frequent", "<u8"))
    if single.any():
        places = ranges(at[single], strings[single])
        row = np.concatenate([row[~single], np.repeat(row[single], strings[single])])
        at, anchor = np.concatenate([at[~single], places]), np.concatenate([anchor[~single], block.string_hashes(places)])
        strings = np.concatenate([strings[~single], np.ones(len(places), np.int64)])
    ends = at + strings + block.width - 1
    texts = [block.buffer[a:b] for a, b in zip(at.tolist(), ends.tolist(), strict=True)]
    doc, smallest = block.doc[row], {}
    for text, d in zip(texts, doc.tolist(), strict=True):
        if d < smallest.get(text, NO_ID + 1):
            smallest[text] = d
    removed = doc > np.fromiter(map(smallest.__getitem__, texts), np.int64, len(texts))
    columns = {"row": row.astype(np.int32), "start": at - block.offsets[row], "strings": strings}
    found = list(_packed({k: c[removed] for k, c in columns.items()}, np.full(removed.sum(), number % parts), block=number, removed=True))
    sent = np.flatnonzero(~removed)
    to = (anchor[sent] % np.uint64(parts)).astype(np.int64)
    sent = sent[np.argsort(to, kind="stable")]
    columns |= {"doc": doc, "anchors": anchor}
    packed = list(_packed({k: c[sent] for k, c in columns.items()}, np.sort(to), block=number, removed=False))
    k = 0
    for one in packed:
        size = len(one["doc"]) // 8
        one["text"] = pa.compress(b"".join(texts[i] for i in sent[k : k + size].tolist()), "zstd", asbytes=True)
        k += size
    return _table(found + packed, _FRAGMENTS)


def first_documents(texts: list[bytes], doc: np.ndarray, width: int) -> np.ndarray:
    """For each string of `width` bytes in the texts, in order, the smallest document that has it in any of them."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    # A zero ends each text, and every byte counts one more.
    ends = np.cumsum(sizes + 1)
    symbols = np.zeros(ends[-1], np.int64)
    places = ranges(ends - sizes - 1, sizes)
    symbols[places] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    order = np.array(suffix_array(symbols.tolist()), np.int64)
    starts = ranges(ends - sizes - 1, sizes - width + 1)
    number = np.full(len(symbols), -1)
    number[starts] = np.arange(len(starts))
    order = order[number[order] >= 0]
    # Neighbours in the suffix array are equal strings if their first `width` symbols are.
    padded = np.concatenate([symbols, np.zeros(8, np.int64)])
    words = np.zeros(len(symbols), np.int64)
    for k in range(7):
        words = words * 257 + padded[k : k + len(symbols)]
    columns = [words[order + offset] for offset in (*range(0, width - 7, 7), width - 7)]
    first = runs(*columns)
    owner = np.repeat(doc, sizes - width + 1)[number[order]]
    smallest = np.minimum.reduceat(owner, first)
    found = np.empty(len(starts), np.int64)
    found[number[order]] = np.repeat(smallest, lengths(first, len(order)))
    return found


def longest_shared(group: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How many leading bytes each row of `texts` shares with another row of its group, at most."""
    words = np.ascontiguousarray(texts).view(">u8")
    order = np.lexsort((*words.T[::-1], group))
    same = texts[order][1:] == texts[order][:-1]
    shared = np.where(same.all(axis=1), texts.shape[1], same.argmin(axis=1))
    shared[group[order][1:] != group[order][:-1]] = 0
    found = np.empty(len(group), np.int64)
    found[order] = np.maximum(np.append(shared, 0), np.append(0, shared))
    return found


def trimmed(texts: list[bytes], anchor: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the part of each text that another text with the same anchor may share.

    A shared string has the anchor's own bytes in it, so the texts are compared from there on
    to both sides.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.cumsum(sizes) - sizes
    reach = -(-(width - GRAM) // 8) * 8
    buffer = np.frombuffer(b"".join([*texts, bytes(reach)]), np.uint8)
    here = np.flatnonzero(gram_hashes(buffer[: sizes.sum()]) == np.repeat(anchor, sizes))
    text = np.searchsorted(offsets, here, "right") - 1
    inside = here + GRAM <= (offsets + sizes)[text]
    here, text = here[inside], text[inside]
    start, end = np.zeros(len(texts), np.int64), sizes.copy()
    # A text that repeats its anchor stays whole, and all others must count it as a match for any length.
    once = np.bincount(text, minlength=len(texts)) == 1
    here, text = here[once[text]], text[once[text]]
    whole = np.isin(anchor[text], anchor[~once])
    here, text = here[~whole], text[~whole]
    left = np.minimum(longest_shared(anchor[text], buffer[here[:, None] - 1 - np.arange(reach)]), here - offsets[text])
    right = longest_shared(anchor[text], buffer[here[:, None] + GRAM + np.arange(reach)])
    start[text] = here - offsets[text] - left
    end[text] = np.minimum(here - offsets[text] + GRAM + right, sizes[text])
    return start, end


def smallest_documents(texts: list[bytes], anchor: np.ndarray, owner: np.ndarray, width: int, array_symbols: int) -> np.ndarray:
    """For each string in the texts, in order, the smallest owner of a text with it."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) - width + 1
    base = np.cumsum(sizes) - sizes
    found = np.repeat(owner, sizes)
    _, group, among = np.unique(anchor, return_inverse=True, return_counts=True)
    several = np.flatnonzero(among[group] > 1)
    if not len(several):
        return found
    start, end = trimmed([texts[i] for i in several.tolist()], anchor[several], width)
    wide = end - start >= width
    several, start, end = several[wide], start[wide], end[wide]
    # What is left of the texts is often equal, and then it is one text with the smallest owner.
    numbers: dict[bytes, int] = {}
    cuts = zip(several.tolist(), start.tolist(), end.tolist(), strict=True)
    number = np.fromiter((numbers.setdefault(texts[i][a:b], len(numbers)) for i, a, b in cuts), np.int64, len(several))
    parts, least, of_part = list(numbers), np.full(len(numbers), NO_ID), np.zeros(len(numbers), np.int64)
    np.minimum.at(least, number, owner[several])
    of_part[number] = group[several]
    part_sizes = np.fromiter(map(len, parts), np.int64, len(parts)) - width + 1
    part_base = np.cumsum(part_sizes) - part_sizes
    smallest = np.repeat(least, part_sizes)
    order = np.argsort(of_part, kind="stable")
    first = runs(of_part[order])
    size = lengths(first, len(order))
    # Whole groups of texts with the same anchor share a suffix array; a text alone needs none.
    chunks: list[list[int]] = [[]]
    symbols = 0
    for a, n in zip(first[size > 1].tolist(), size[size > 1].tolist(), strict=True):
        own = order[a : a + n].tolist()
        more = sum(len(parts[i]) + 1 for i in own)
        if symbols + more > array_symbols:
            chunks.append([])
            symbols = 0
        chunks[-1] += own
        symbols += more
    for chunk in filter(None, chunks):
        at = np.array(chunk)
        smallest[ranges(part_base[at], part_sizes[at])] = first_documents([parts[i] for i in chunk], least[at], width)
    found[ranges(base[several] + start, part_sizes[number])] = smallest[ranges(part_base[number], part_sizes[number])]
    return found


def repeated_strings(sent: pa.Table, width: int, array_symbols: int) -> pa.Table:
    """Which strings of the fragments that meet here occur in a smaller document too."""
    known = sent.filter(sent["removed"]).select(_REMOVED.names)
    sent = sent.filter(pa.compute.invert(sent["removed"]))
    strings, anchor = _unpacked(sent, "strings", "<i8"), _unpacked(sent, "anchors", "<u8")
    if not len(anchor):
        return known
    doc, row, start = _unpacked(sent, "doc", "<i8"), _unpacked(sent, "row", "<i4"), _unpacked(sent, "start", "<i8")
    counts = [len(x) // 8 for x in sent["doc"].to_pylist()]
    block = np.repeat(sent["block"].to_numpy(), counts)
    sizes = strings + width - 1
    of_row = np.add.reduceat(sizes, np.cumsum([0, *counts[:-1]])).tolist()
    buffer = b"".join(pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(sent["text"].to_pylist(), of_row, strict=True))
    ends = np.cumsum(sizes).tolist()
    # Equal fragments are one text from here on, with their smallest document.
    numbers: dict[bytes, int] = {}
    cuts = zip([0, *ends], ends, strict=False)
    text = np.fromiter((numbers.setdefault(buffer[a:b], len(numbers)) for a, b in cuts), np.int64, len(anchor))
    owner, of_text, of_size = np.full(len(numbers), NO_ID), np.zeros(len(numbers), np.uint64), np.zeros(len(numbers), np.int64)
    np.minimum.at(owner, text, doc)
    of_text[text], of_size[text] = anchor, strings
    smallest = smallest_documents(list(numbers), of_text, owner, width, array_symbols)
    removed = smallest[ranges((np.cumsum(of_size) - of_size)[text], strings)] < np.repeat(doc, strings)
    fragment = np.repeat(np.arange(len(text)), strings)
    first = runs(removed, fragment)
    size = lengths(first, len(removed))
    first, size = first[removed[first]], size[removed[first]]
    fragment = fragment[first]
    begin = start[fragment] + first - (np.cumsum(strings) - strings)[fragment]
    found = _packed({"row": row[fragment], "start": begin, "strings": size}, block[fragment])
    return pa.concat_tables([known, _table(({"block": one.pop("to")} | one for one in found), _REMOVED)])


def cut(block: Block, removed: pa.Table) -> pa.Table:
    """The documents with the spans to remove, and what is left of their texts."""
    row, start, strings = _unpacked(removed, "row", "<i4"), _unpacked(removed, "start", "<i8"), _unpacked(removed, "strings", "<i8")
    begin = block.offsets[row] + start
    change = np.zeros(len(block.buffer) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + strings + block.width - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    row = np.repeat(np.arange(len(block.sizes)), block.sizes)
    first = runs(gone, row)
    ends = (first + lengths(first, len(gone)))[gone[first]]
    first = first[gone[first]]
    spans: list[list[dict]] = [[] for _ in block.sizes]
    for k, a, b in zip(row[first].tolist(), first.tolist(), ends.tolist(), strict=True):
        spans[k].append({"start": a - int(block.offsets[k]), "end": b - int(block.offsets[k])})
    kept = []
    for a, size, own in zip(block.offsets.tolist(), block.sizes.tolist(), spans, strict=True):
        edges = [0, *(x for span in own for x in (span["start"], span["end"])), size]
        kept.append(b"".join(block.buffer[a + x : a + y] for x, y in zip(edges[::2], edges[1::2], strict=True)))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({
        "doc_id": block.rows["doc_id"], "n_bytes": pa.array(block.sizes), "spans": pa.array(spans, span), "kept": pa.array(kept, pa.binary()),
    })


def remove_repeats(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
    block_bytes: int = BLOCK_BYTES, most_blocks: int = MOST_BLOCKS, array_symbols: int = ARRAY_SYMBOLS,
) -> DataFrame:
    """(id, n_bytes, spans, kept): the byte spans of each text that smaller documents have too, and the rest.

    `kept` is binary, as a span may start or end within a character.
    """
    if width < GRAM + 8:
        raise ValueError(f"width must be at least {GRAM + 8}")
    total = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = total // block_bytes + 1
    parts = total // PART_BYTES + 1
    # All uses of `dealt` read one shuffle of the texts.
    key = F.xxhash64(id_col, text_col)
    dealt = documents.select(
        F.pmod(F.hash(key), F.lit(blocks)).cast("long").alias("block"), key.alias("row_key"),
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
    ).groupBy("block")

    def send_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        anchors = np.unique(Block(rows, width).fragments()[3])
        rows = _packed({"anchors": anchors}, ((anchors & _SIX_BYTES) % np.uint64(parts)).astype(np.int64), block=key[0].as_py())
        return _table((row | {"anchors": _shortened(row["anchors"])} for row in rows), _ANCHORS)

    def send_fragments(key: tuple, rows: pa.Table, shared: pa.Table) -> pa.Table:
        return fragments_to_compare(Block(rows, width), shared, key[0].as_py(), parts)

    shared = dealt.applyInArrow(send_anchors, _ddl(_ANCHORS)).groupBy("to").applyInArrow(
        lambda sent: shared_anchors(sent, most_blocks), _ddl(_SHARED)
    )
    sent = dealt.cogroup(shared.groupBy("block")).applyInArrow(send_fragments, _ddl(_FRAGMENTS))
    removed = sent.groupBy("to").applyInArrow(lambda rows: repeated_strings(rows, width, array_symbols), _ddl(_REMOVED))
    found = dealt.cogroup(removed.groupBy("block")).applyInArrow(
        lambda rows, removed: cut(Block(rows, width), removed), f"doc_id long, n_bytes long, spans {_SPANS}, kept binary"
    )
    return found.withColumnRenamed("doc_id", id_col)


def run_remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All documents: how much of each smaller ones hold already, and a hash of the rest."""
    found = remove_repeats(read_documents(spark, base))
    return found.select(
        "doc_id", "n_bytes", F.expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
