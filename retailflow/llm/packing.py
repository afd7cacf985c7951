"""Packing of tokenised documents into training sequences of fixed length.

Each task packs its documents online with a fixed number of open sequences: a
document goes to the fullest sequence that still has room for it. When none has,
the fullest is topped up with the document's beginning and emitted. The sequences
still open at the end of the tasks are merged with each other in a last step, many
tasks at a time, so memory stays bounded however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.storage import stored
from retailflow.llm.tokens import shared_tokenizer, tokenizer_json
from retailflow.sources.tables import read_table

#: Open sequences per task.
OPEN = 16
#: Tasks whose open sequences are merged together.
MERGED_TASKS = 64
#: Sequence ids are task << 40 | number; those of merged sequences have this bit set.
MERGED = 1 << 62
ID_BYTES = 4

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long, task int"
COLUMNS = [column.split()[0] for column in PIECES.split(", ")]


class Packer:
    """Packs pieces of (doc_id, start, tokens, doc_tokens) into sequences, of which
    at most ``most_open`` are open."""

    def __init__(self, length: int, first_id: int, most_open: int):
        self.length, self.next_id, self.most_open = length, first_id, most_open
        self.open: list[tuple[int, list]] = []  # tokens in it, pieces

    def _emit(self, at: int) -> list[tuple]:
        _, pieces = self.open.pop(at)
        rows, offset = [], 0
        for doc_id, start, tokens, doc_tokens in pieces:
            size = len(tokens) // ID_BYTES
            rows.append((doc_id, start, size, tokens, doc_tokens, self.next_id, offset))
            offset += size
        self.next_id += 1
        return rows

    def add(self, doc_id: int, start: int, tokens: bytes, doc_tokens: int) -> list[tuple]:
        """Place one piece; returns the rows of the sequences that got full."""
        done = []
        while tokens:
            size = len(tokens) // ID_BYTES
            fits = [i for i, (used, _) in enumerate(self.open) if used + size <= self.length]
            if not fits and len(self.open) < self.most_open:
                self.open.append((0, []))
                fits = [len(self.open) - 1]
            at = max(fits or range(len(self.open)), key=lambda i: self.open[i][0])
            used, pieces = self.open[at]
            taken = min(size, self.length - used)
            pieces.append((doc_id, start, tokens[:taken * ID_BYTES], doc_tokens))
            self.open[at] = (used + taken, pieces)
            if used + taken == self.length:
                done += self._emit(at)
            start, tokens = start + taken, tokens[taken * ID_BYTES:]
        return done

    def close(self) -> list[tuple]:
        """The rows of all sequences still open."""
        return [row for _ in range(len(self.open)) for row in self._emit(0)]


def _frame(rows: list[tuple], task: int | None) -> pd.DataFrame:
    return pd.DataFrame([(*row, task) for row in rows], columns=COLUMNS).astype({"task": "Int32"})


def _pack(batches: Iterator[pd.DataFrame], tokenizer, end_id: int, length: int) -> Iterator[pd.DataFrame]:
    """Tokenise and pack one task's documents; ``task`` marks the pieces left open."""
    encode, end = shared_tokenizer(tokenizer.value).encode, end_id.to_bytes(ID_BYTES, "little")
    task = TaskContext.get().partitionId()
    packer, rows = Packer(length, task << 40, OPEN), []
    for batch in batches:
        for doc_id, text in batch.itertuples(index=False):
            tokens = encode(text) + end
            rows += packer.add(doc_id, 0, tokens, len(tokens) // ID_BYTES)
            if len(rows) > 2000:
                yield _frame(rows, None)
                rows = []
    yield _frame(rows, None)
    yield _frame(packer.close(), task)


def _merge(key: tuple, pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """Fill one sequence after another, so that only the last is short."""
    packer, rows = Packer(length, MERGED | int(key[0]) << 40, 1), []
    for piece in pieces.sort_values(["doc_id", "start"]).itertuples():
        rows += packer.add(piece.doc_id, piece.start, piece.tokens, piece.doc_tokens)
    return _frame(rows + packer.close(), None)


def pack_documents(documents: DataFrame, length: int, end_id: int, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the texts of (doc_id, text) into sequences of at most ``length`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Documents may be cut, and each id lies in exactly one piece.
    Returns one row per piece: doc_id, start (ids of the document before it),
    length, tokens (the ids as little-endian 32-bit integers), doc_tokens (the
    document's ids), sequence_id and offset (place in the sequence, without gaps).
    Repeated rows are packed each time; other columns are ignored; an empty table
    gives no rows.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    placed = stored(documents.select("doc_id", "text").mapInPandas(
        partial(_pack, tokenizer=tokenizer, end_id=end_id, length=length), PIECES), "packed_pieces")
    merged = placed.where("task IS NOT NULL").groupBy(F.floor(F.col("task") / MERGED_TASKS)).applyInPandas(
        partial(_merge, length=length), PIECES)
    return placed.where("task IS NULL").union(merged).drop("task")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096, with their checksums."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), length=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
