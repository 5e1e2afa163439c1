"""Packing of tokenized documents into training sequences, by reciprocal-capacity classes.

A document is cut into pieces of 1/1, 1/2, 1/4, ... of a sequence and a short tail.
A piece belongs to the class j of its length, where j such pieces fill one sequence:
every sequence of class j takes exactly j pieces, so a task fills its sequences on
its own, in one pass, without a shuffle and with a bounded number of open ones. At
the end of a task the pieces of sequences that are not full are cut into powers of
two and laid end to end in sequences whose lengths are powers of two, which need no
padding. Full sequences of tails are the only padded ones.

Sequence numbers hold the partition and a counter, so that a repeated task gives the
same ones.

Defined results for unusual rows: a null text counts as an empty one and still gives
its end token; repeated rows are packed one by one; an empty table gives no piece.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count
from string import punctuation
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.text import read_documents

CAPACITY = 2048
#: The end token that follows each document.
END_ID = 1
#: Shorter pieces than this are not cut further.
LEAST_CUT = 64
#: Words whose ids a task keeps; beyond it, it starts afresh.
KNOWN_WORDS = 600_000
#: Rows of a result batch.
BATCH = 20_000

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def powers_of_two(length: int) -> list[int]:
    """The powers of two that sum to a length, largest first."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


def cut(length: int, capacity: int = CAPACITY, least: int = LEAST_CUT) -> list[int]:
    """Piece lengths of a document: whole sequences, halves, quarters, ... and a tail below `least`."""
    whole, rest = divmod(length, capacity)
    tail = rest % least
    return [capacity] * whole + powers_of_two(rest - tail) + [tail] * (tail > 0)


def byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 0x100 + k for k, byte in enumerate(others)}


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """A function from a UTF-8 text to its token ids as little-endian unsigned 32-bit integers.

    For a lower-casing byte-level vocabulary whose tokenizer drops white space and
    splits letters from signs, so that each distinct word is tokenized once. A word of
    letters, apart from signs at its end, needs neither the tokenizer's normalizer nor
    its splitter, which take most of its time; any other word goes through them.
    Python workers keep the words they know between tasks.
    """
    import numpy as np
    from tokenizers import Tokenizer

    # Spark runs one task per core already; more threads would only compete.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    full = Tokenizer.from_str(tokenizer_json)
    merges_only = Tokenizer.from_str(
        json.dumps(json.loads(tokenizer_json) | {"normalizer": None, "pre_tokenizer": None})
    )
    letters = byte_letters()
    words: dict[bytes, bytes] = {}
    parts: dict[str, bytes] = {}

    def learn(new: list[str], tokenizer: Tokenizer, spelled: list[str]) -> None:
        for part, found in zip(new, tokenizer.encode_batch_fast(spelled, add_special_tokens=False), strict=True):
            parts[part] = np.array(found.ids, "<u4").tobytes()

    def is_plain(part: str) -> bool:
        return part.isalpha() and part == part.lower() and is_normalized("NFC", part)

    def split(word: str) -> tuple[str, str]:
        """A plain core and the signs after it, or the word as it is and nothing."""
        core = word.rstrip(punctuation)
        # A capital sigma's lower case depends on its place in Python, not in the tokenizer.
        low = core if "\u03a3" in core else core.lower()
        return (low, word[len(core) :]) if is_plain(low) else (word, "")

    def encode(text: bytes) -> bytes:
        found = text.split()
        new = {word for word in found if word not in words}
        if new:
            if len(words) + len(new) > KNOWN_WORDS:
                words.clear()
                parts.clear()
                new = set(found)
            pairs = [(word, *split(word.decode())) for word in new]
            unseen = {part for pair in pairs for part in pair[1:] if part not in parts}
            plain = [part for part in unseen if is_plain(part)]
            learn(plain, merges_only, [part.encode().decode("latin-1").translate(letters) for part in plain])
            other = list(unseen.difference(plain))
            learn(other, full, other)
            for word, core, signs in pairs:
                words[word] = parts[core] + parts[signs]
        return b"".join(map(words.__getitem__, found))

    return encode


class Packer:
    """Fills the sequences of one task. `place` and `finish` return rows in SCHEMA's order."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.capacity = capacity
        self.numbers = count(first_sequence)
        #: By class: pieces (doc_id, start, ids, doc_tokens) of the sequence that is not full yet.
        self.open: dict[int, list[tuple]] = {}

    def _sequence(self, pieces: list[tuple]) -> list[tuple]:
        number, offset, rows = next(self.numbers), 0, []
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            rows.append((doc_id, start, length, zlib.crc32(ids), doc_tokens, number, offset))
            offset += length
        return rows

    def place(self, doc_id: int | None, ids: bytes) -> list[tuple]:
        rows, start, doc_tokens = [], 0, len(ids) // 4
        for length in cut(doc_tokens, self.capacity):
            size = self.capacity // length
            pieces = self.open.setdefault(size, [])
            pieces.append((doc_id, start, ids[4 * start : 4 * (start + length)], doc_tokens))
            start += length
            if len(pieces) == size:
                rows += self._sequence(self.open.pop(size))
        return rows

    def finish(self) -> list[tuple]:
        by_length: dict[int, list[tuple]] = {}
        for pieces in self.open.values():
            for doc_id, start, ids, doc_tokens in pieces:
                at = 0
                for length in powers_of_two(len(ids) // 4):
                    part = (doc_id, start + at, ids[4 * at : 4 * (at + length)], doc_tokens)
                    by_length.setdefault(length, []).append(part)
                    at += length
        self.open = {}
        rows = []
        for length, pieces in by_length.items():
            full = self.capacity // length
            while pieces:
                take = min(full, 1 << (len(pieces).bit_length() - 1))
                rows += self._sequence(pieces[:take])
                pieces = pieces[take:]
        return rows


def pack(
    documents: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """One row per piece: its document, place in the document, place in the sequence and checksum of ids."""
    # The tokenizer's file has a fixed size; executors need not have it on their disks.
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    fields = [name.split()[0] for name in SCHEMA.split(", ")]

    def batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(rows), BATCH):
            columns = zip(*rows[at : at + BATCH], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], fields)

    def packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(shared.value)
        end = END_ID.to_bytes(4, "little")
        packer = Packer(TaskContext.get().partitionId() << 40, capacity)
        rows: list[tuple] = []
        for part in parts:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                rows += packer.place(doc_id, encode(text.as_py() or b"") + end)
                if len(rows) >= BATCH:
                    yield from batches(rows)
                    rows = []
        yield from batches(rows + packer.finish())

    read = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return read.mapInArrow(packed, SCHEMA)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def run_packing(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Packs every document into sequences of at most CAPACITY tokens."""
    return pack(read_documents(spark, base), read_tokenizer(tokenizer))
