"""Alignment of two tokenizers' tokens over the same bytes.

The ends of both tokenizers' tokens are merged in byte order. Diagonals cut the merge
path into pieces of equal work, whatever the lengths of the documents: a binary search
finds where the path crosses each diagonal, and from there all pieces are walked at
once, independently of each other. Each step either links two overlapping tokens or
finds an end that both share; these ends, put together across pieces, cut the tokens
into groups. Documents are merged in blocks of bounded size. A block names each of its
pairs of linked ids once, so counting the pairs of all documents, and bringing the
counts back to them, moves few rows; its links refer to them by number, and all else
follows from the links.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from retailflow.llm.remembering import remembered
from retailflow.llm.storage import compressed, stored, uncompressed
from retailflow.llm.tokens import ByteTokenizer, tokenizer_json
from retailflow.sources.tables import read_table

#: Steps of the merge path in a piece.
STEPS = 512
#: Tokens of both kinds after which a block ends.
BLOCK_TOKENS = 1 << 21
#: Linked ids are first << 32 | second.
ID_BITS = 32

#: What ends with a link: the first tokenizer's token, the second's, or both and so their group.
FIRST, SECOND, GROUP = 1, 2, 3

BLOCKS = "block long, documents binary, pair array<long>, links array<long>"
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def model_bytes(path: str | None = None) -> bytes:
    """Content of the sentencepiece model, by default piece_bpe_32k.model in the folder
    that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class TokenizerPair:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, byte_level: str, pieces: bytes):
        self._first, self._second = ByteTokenizer(byte_level, plain=True), SentencePieceProcessor(model_proto=pieces)
        words, second = self._first.token_bytes, self._second
        self.first_bytes = [words.get(i, b"") for i in range(max(words) + 1)]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(second.get_piece_size()) for piece in [second.id_to_piece(i)]]
        self.first_sizes, self.second_sizes = (np.array(list(map(len, own))) for own in (self.first_bytes, self.second_bytes))

    @cached_property
    def names(self) -> np.ndarray:
        """Each id as text, with the mark after it: a first id within a group and last
        of its group, a second id within a group and last of it."""
        count = max(len(self.first_bytes), len(self.second_bytes))
        return np.array([f"{i}{mark}".encode() for i in range(count) for mark in ",|,;"])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and the text; none if the text is null or
        empty, or if one of them changes its bytes."""
        if text:
            data = f" {text}".encode()
            first, second = self._first.encode(f" {text}"), np.array(self._second.encode(text), np.uint32)
            # Byte-level tokens are parts of the text, so only their sizes can differ.
            if self.first_sizes[first].sum() == len(data) and b"".join(map(self.second_bytes.__getitem__, second.tolist())) == data:
                return first, second
        return np.empty(0, np.uint32), np.empty(0, np.uint32)


def merge_path(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two ascending lists of token ends, both with the same last end.

    Returns, for every step, how many tokens of each list end before it, and whether
    the next ones overlap. If they don't, the step is at an end that both lists share.
    """
    total = len(first) + len(second)
    diagonals = np.arange(0, total, STEPS)
    low, high = np.maximum(0, diagonals - len(second)), np.minimum(diagonals, len(first))
    while (searching := low < high).any():  # how many ends of the first list are before each diagonal
        middle = (low + high) // 2
        before = first[np.minimum(middle, len(first) - 1)] <= second[np.maximum(diagonals - middle - 1, 0)]
        low, high = np.where(searching & before, middle + 1, low), np.where(searching & ~before, middle, high)
    never = np.iinfo(np.int64).max
    started, ends, others = np.append(0, first), np.append(first, never), np.append(second, never)
    i, j = low, diagonals - low
    crossed, overlaps = np.empty((STEPS, len(diagonals)), np.int64), np.empty((STEPS, len(diagonals)), bool)
    for step in range(STEPS):
        other = others[j]
        crossed[step], overlaps[step] = i, started[i] < other
        takes_first = ends[i] <= other
        i, j = np.minimum(i + takes_first, len(first)), np.minimum(j + ~takes_first, len(second))
    i = crossed.T.ravel()[:total]
    return i, np.arange(total) - i, overlaps.T.ravel()[:total]


def _block(number: int, documents: list[tuple], pair: TokenizerPair) -> pa.RecordBatch:
    """Align a block of (doc_id, first ids, second ids). Returns its distinct pairs of
    linked ids with their counts, and its documents, compressed: each has a list of
    links, as places among those pairs and with what ends there."""
    doc_ids, *lists = zip(*documents)
    first, second = (np.concatenate(own).astype(np.int64) for own in lists)
    i, j, overlaps = merge_path(np.cumsum(pair.first_sizes[first]), np.cumsum(pair.second_sizes[second]))
    at = np.flatnonzero(overlaps)
    after = np.minimum(at + 1, len(i) - 1)
    ending = np.where(~overlaps[after], GROUP, np.where(i[after] > i[at], FIRST, SECOND)).astype(np.uint8)
    linked = pa.array(first[i[at]] << ID_BITS | second[j[at]]).dictionary_encode()
    order = np.argsort(linked.dictionary)
    pairs, places = np.asarray(linked.dictionary)[order], np.argsort(order)[np.asarray(linked.indices)]
    steps = np.cumsum([0, *(len(a) + len(b) for a, b in zip(*lists))])
    starts = pa.array(np.searchsorted(at, steps), pa.int32())
    batch = pa.RecordBatch.from_pydict({
        "doc_id": pa.array(doc_ids, pa.int64()), "ending": pa.ListArray.from_arrays(starts, ending),
        "place": pa.ListArray.from_arrays(starts, places.astype(np.min_scalar_type(len(pairs))))})
    return pa.RecordBatch.from_pydict({"block": [number], "documents": pa.array([compressed(batch)], pa.binary()),
                                       "pair": pa.array([pairs]), "links": pa.array([np.bincount(places, minlength=len(pairs))])})


def _group_codes(pairs: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """The tokens of whole groups in the order of their text, as places among the names of a
    tokenizer pair: of each group the first tokenizer's tokens, and then the second's."""
    closes = ending == GROUP
    group = np.cumsum(closes) - closes
    tokens = []
    for number, kind in enumerate((FIRST, SECOND)):
        ends = ending & kind > 0
        ids = pairs[ends] >> ID_BITS if kind == FIRST else pairs[ends] & (1 << ID_BITS) - 1
        tokens.append((group[ends], 4 * ids + 2 * number + closes[ends]))
    (first_group, first), (second_group, second) = tokens
    codes = np.empty(len(first) + len(second), np.int64)
    codes[np.arange(len(first)) + np.searchsorted(second_group, first_group)] = first
    codes[np.arange(len(second)) + np.searchsorted(first_group, second_group, "right")] = second
    return codes


def _aligned(block: pa.RecordBatch, counts: pa.Table, names: np.ndarray) -> pa.Table:
    """The documents of a block, given how often each of its pairs is linked in all documents."""
    order = np.argsort(np.asarray(counts["pair"]))
    known, links, best = (np.asarray(counts[name])[order] for name in ("pair", "links", "best"))
    place, ending, starts = np.asarray(block["place"].flatten()), np.asarray(block["ending"].flatten()), np.asarray(block["place"].offsets)

    def by_document(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[starts])

    ends_first, ends_second = by_document(ending & FIRST > 0), by_document(ending & SECOND > 0)
    codes, texts = _group_codes(known[place], ending), []
    for end, size in zip(np.cumsum(ends_first + ends_second).tolist(), (ends_first + ends_second).tolist()):
        text = names[codes[end - size:end]].view(np.uint8)
        texts.append(text[text != 0].tobytes()[:-1].decode())
    return pa.table({
        "doc_id": block["doc_id"], "n_a": ends_first, "n_b": ends_second, "n_groups": by_document(ending == GROUP),
        "n_links": np.diff(starts).astype(np.int64), "n_best": by_document((links == best)[place]),
        "count_sum": by_document(links[place]), "groups": pa.array(texts, pa.string())})


def align_tokens(documents: DataFrame, byte_level_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level BPE (a) and a sentencepiece model (b) on (doc_id, text).

    Both encode a space and the text, without special tokens. Returns per document
    doc_id, n_a and n_b (tokens), n_groups (between byte offsets where tokens of both
    end), n_links (pairs of tokens whose bytes overlap), n_best (links whose two ids
    are linked as often, in all documents, as any ids with the same b), count_sum (how
    often the ids of each link are linked in all documents, added up) and groups: the
    ids as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or whose bytes a
    tokenizer changes, has no tokens. Every row is aligned by itself, also those with a
    repeated or null doc_id; other columns are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast((tokenizer_json(byte_level_path, "byte_bpe_50k.json"), model_bytes(pieces_path)))

    def tokenizers() -> TokenizerPair:
        return remembered(("tokenizer pair", hash(files.value)), lambda: TokenizerPair(*files.value))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block, size, waiting = tokenizers(), TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                waiting.append((doc_id, *pair.encode(text.as_py())))
                size += len(waiting[-1][1]) + len(waiting[-1][2])
                if size >= BLOCK_TOKENS:
                    yield _block(block, waiting, pair)
                    block, size, waiting = block + 1, 0, []
        if waiting:
            yield _block(block, waiting, pair)

    def align(key: tuple[pa.Scalar, ...], blocks: pa.Table, counts: pa.Table) -> pa.Table:
        return _aligned(uncompressed(blocks["documents"][0].as_py()), counts, tokenizers().names)

    blocks = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, BLOCKS), "token_blocks")
    pairs = blocks.select(F.col("block").alias("asked_by"), F.inline(F.arrays_zip("pair", "links")))
    same_second = Window.partitionBy(F.col("pair").bitwiseAND((1 << ID_BITS) - 1))  # no more rows than the first has ids
    counts = pairs.groupBy("pair").agg(F.sum("links").alias("links")).withColumn("best", F.max("links").over(same_second))
    return blocks.select("block", "documents").groupBy("block").cogroup(
        pairs.select("asked_by", "pair").join(counts, "pair").groupBy("asked_by")).applyInArrow(align, ALIGNED)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of both tokenizers line up in each document, with a checksum."""
    aligned = align_tokens(read_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
