"""Packing of whole documents into as few sequences as possible.

Each task packs bounded partitions of its documents by best-fit decreasing. Dual
feasible functions (Fekete and Schepers, 2001) give a lower bound on the number of
sequences that any packing of the same lengths needs. A partition that reaches its
bound is certified: only its emptiest sequence may still be worth joining with others.
A partition above its bound has a gap, and gives up all sequences that are not full.
What partitions give up is dealt to new partitions, which exchanges documents between
them, and packed again, until the bound of all lengths is reached or nothing is saved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.remembering import remembered
from retailflow.llm.storage import stored
from retailflow.llm.tokens import ByteTokenizer, tokenizer_json
from retailflow.sources.tables import read_table

#: Pieces that are packed together, at most; a task holds their tokens in memory.
PARTITION_PIECES = 10_000
#: Rows that a task returns at once.
BATCH_ROWS = 2_000
#: Sequence ids are round << 56 | partition << 32 | number.
ROUND_BITS, PARTITION_BITS = 56, 32

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("tokens", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])
COLUMNS = "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long, open boolean"


@lru_cache(maxsize=2)
def dual_feasible(capacity: int) -> np.ndarray:
    """Dual feasible functions, one a row, by length from 0 to ``capacity``.

    The values of lengths that fit into one sequence never add up to more than 1, so the
    sum over all lengths is a lower bound on the number of sequences.
    """
    length = np.arange(capacity + 1)
    share = length / capacity
    rows = [share]
    for k in range(1, 21):  # rounds shares to multiples of 1 / k, except whole multiples of 1 / (k + 1)
        steps, rest = np.divmod((k + 1) * length, capacity)
        rows.append(np.where(rest == 0, share, steps / k))
    for short in range(1, capacity // 2 + 1):  # leaves short lengths out; a long one then fills a sequence alone
        rows.append(np.where(length < short, 0, np.where(length > capacity - short, 1, share)))
    return np.array(rows)


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can do without, given how many pieces
    there are of each length from 0 to ``capacity``."""
    return int(np.ceil((dual_feasible(capacity) @ counts).max() - 1e-6))


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Places of the pieces in each sequence: the longest piece goes first, each to the
    sequence whose room it fills best."""
    sequences: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has room for exactly r more
    for at in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[at]
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(sequences)
            sequences.append([])
        sequences[sequence].append(at)
        by_room[room - length].append(sequence)
        if room > length:
            rooms |= 1 << room - length
    return sequences


def _packed(pieces: list[tuple], capacity: int, first_id: int) -> Iterator[pa.RecordBatch]:
    """Pack (doc_id, piece, start, length, tokens) rows; ``open`` marks what to exchange."""
    lengths = [piece[3] for piece in pieces]
    sequences = best_fit_decreasing(lengths, capacity)
    room = [capacity - sum(lengths[at] for at in own) for own in sequences]
    gap = len(sequences) > fewest_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
    emptiest = max(range(len(room)), key=room.__getitem__, default=None)
    rows = []
    for number, own in enumerate(sequences):
        offset, is_open = 0, room[number] > 0 and (gap or number == emptiest)
        for at in own:
            rows.append((*pieces[at], first_id + number, offset, is_open))
            offset += lengths[at]
        if len(rows) >= BATCH_ROWS:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(PIECES)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, PIECES)], schema=PIECES)


def _cut_and_pack(batches: Iterator[pa.RecordBatch], tokenizer, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Tokenise one task's documents. Whole pieces are sequences of their own; the
    others are packed, a partition at a time."""
    encode = remembered(("byte tokenizer", hash(tokenizer.value)), lambda: ByteTokenizer(tokenizer.value)).encode
    next_id, waiting, done = TaskContext.get().partitionId() << PARTITION_BITS, [], []
    for batch in batches:
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            tokens = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
            end = (len(tokens) - 1) % capacity + 1
            waiting.append((doc_id, 0, 0, end, tokens[:end].tobytes()))
            for piece, start in enumerate(range(end, len(tokens), capacity), 1):
                done.append((doc_id, piece, start, capacity, tokens[start:start + capacity].tobytes(), next_id, 0, False))
                next_id += 1
                if len(done) >= BATCH_ROWS:
                    yield _batch(done)
                    done = []
            if len(waiting) >= PARTITION_PIECES:
                yield from _packed(waiting, capacity, next_id)
                next_id, waiting = next_id + len(waiting), []
    yield _batch(done)
    yield from _packed(waiting, capacity, next_id)


def _repacked(exchanged: DataFrame, partitions: int, capacity: int, round_number: int) -> DataFrame:
    """Deal the pieces to new partitions, and pack each again."""
    def repack(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        first_id = (round_number << ROUND_BITS) + (key[0].as_py() << PARTITION_BITS)
        rows = list(zip(*(pieces[name].to_pylist() for name in PIECES.names[:5])))
        return pa.Table.from_batches(_packed(rows, capacity, first_id), PIECES)

    partition = F.pmod(F.xxhash64("sequence_id", F.lit(round_number)), F.lit(partitions))
    return exchanged.groupBy(partition.alias("partition")).applyInArrow(repack, COLUMNS)


def _lengths(pieces: DataFrame, capacity: int) -> np.ndarray:
    """How many pieces there are of each length."""
    counts = np.zeros(capacity + 1, int)
    for length, count in pieces.groupBy("length").count().collect():  # no more rows than a sequence has tokens
        counts[length] = count
    return counts


def pack_whole_documents(documents: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the texts of (doc_id, text) into few sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. A document that fits into a sequence stays whole. A longer one is
    cut into pieces of ``capacity`` tokens, of which the first may be shorter. Returns
    one row per piece: doc_id, piece (from 0), start (ids of the document before it),
    length, tokens (the ids as little-endian 32-bit integers), sequence_id and offset
    (place in the sequence, without gaps). Rows with a repeated or null doc_id are
    packed each time; other columns are ignored; an empty table gives no rows.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path, "byte_bpe_50k.json"))
    packed = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_cut_and_pack, tokenizer=tokenizer, end_id=end_id, capacity=capacity), COLUMNS), "packed_documents")
    done, exchanged = packed.where("NOT open"), packed.where("open")
    sequences, pieces = exchanged.agg(F.count_if(F.col("offset") == 0), F.count("*")).first()
    rounds = 0
    while sequences > fewest_sequences(_lengths(exchanged, capacity), capacity):
        rounds += 1
        packed = stored(_repacked(exchanged, -(-pieces // PARTITION_PIECES), capacity, rounds), "packed_documents")
        now = packed.agg(F.count_if(F.col("offset") == 0)).first()[0]
        if now >= sequences:
            break
        done, exchanged = done.union(packed.where("NOT open")), packed.where("open")
        sequences, pieces = exchanged.agg(F.count_if(F.col("offset") == 0), F.count("*")).first()
    return done.union(exchanged).drop("open")


def compactly_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in few sequences of 1024 tokens, with checksums."""
    pieces = pack_whole_documents(read_table(spark, tables_dir, "documents"), capacity=1024, end_id=2)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
