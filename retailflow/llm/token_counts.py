"""Token counts that follow edits without encoding whole documents again.

A document's pre-tokens (the pieces that the tokenizer never joins) are gathered in
leaves of a segment tree that sums their characters and tokens. An edit finds its
leaves by character position, encodes them and a little context before them anew, up
to a boundary that the old text also had, and updates the sums above.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame

from retailflow.llm.remembering import remembered

#: How the tokenizer cuts a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRE_TOKEN = regex.compile(PATTERN)
#: Pre-tokens in a leaf of a new tree.
LEAF = 16
#: Distinct pre-tokens remembered per Python worker; the store is emptied when full, which only costs time.
REMEMBERED = 1_000_000


class PieceCounts(dict):
    """Maps a pre-token to its number of tokens, encoding each once."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines())
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                           mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def __missing__(self, piece: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        count = self[piece] = len(self._encoding.encode_ordinary(piece))
        return count


class TokenTree:
    """Characters and tokens of a text, summed over its pre-tokens.

    ``sums`` has a row of (characters, tokens) for each node: the root at 1, the
    children of i at 2i and 2i + 1, the leaves in the second half.
    """

    def __init__(self, text: str, counts: PieceCounts, leaves: bytes | None = None):
        """Build the tree of ``text``, or take its ``leaves`` as stored before."""
        self.text, self._counts, self.encoded = text, counts, 0
        if leaves is None:
            pieces = self._measure(PRE_TOKEN.findall(text))
            own = np.add.reduceat(pieces, np.arange(0, len(pieces), LEAF)) if len(pieces) else pieces
        else:
            own = np.frombuffer(leaves, "<u4").reshape(-1, 2)
        self._half = 1 << max(0, len(own) - 1).bit_length()
        self.sums = np.zeros((2 * self._half, 2), np.int64)
        self.sums[self._half:self._half + len(own)] = own
        self._add_up(self._half, 2 * self._half - 1)

    def _measure(self, pieces: list[str]) -> np.ndarray:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.encoded += int(sizes.sum())
        return np.stack([sizes, np.fromiter(map(self._counts.__getitem__, pieces), np.int64, len(pieces))], axis=1)

    def _add_up(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            self.sums[first:last + 1] = self.sums[2 * first:2 * last + 2].reshape(-1, 2, 2).sum(axis=1)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def leaves(self) -> bytes:
        """What to store to take up the tree again."""
        return self.sums[self._half:].astype("<u4").tobytes()

    def _leaf(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self._half:
            node *= 2
            if position >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node, start

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to before ``end`` by ``new``.

        Positions beyond the text mean its end; an end before the start, the start.
        """
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        # A pre-token may depend on two characters after it, so go back two leaves.
        first, begin = self._leaf(max(start - 1, 0))
        if begin:
            first, begin = self._leaf(begin - 1)
        last, last_start = self._leaf(max(end - 1, start - 1, 0))
        shift = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        boundary = last_start + int(self.sums[last, 0]) + shift
        pieces, at = [], begin
        for match in PRE_TOKEN.finditer(self.text, begin):
            pieces.append(match.group())
            at = match.end()
            while at > boundary and last < 2 * self._half - 1:
                last += 1
                boundary += int(self.sums[last, 0])
            if at == boundary and at >= start + len(new):
                break
        measured = self._measure(pieces)
        if at == len(self.text):
            last = 2 * self._half - 1
        spread = np.linspace(0, len(pieces), last - first + 2).astype(int)
        running = np.vstack([np.zeros((1, 2), np.int64), measured.cumsum(axis=0)])
        self.sums[first:last + 1] = np.diff(running[spread], axis=0)
        self._add_up(first, last)


def _recount(batches: Iterator[pd.DataFrame], ranks) -> Iterator[pd.DataFrame]:
    counts = remembered(("piece counts", hash(ranks.value)), lambda: PieceCounts(ranks.value))
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            for doc_id, text, tree, edits in batch[at:at + 500].itertuples(index=False):
                own = TokenTree(text or "", counts, tree)
                before, built = own.tokens, own.encoded
                for edit in edits if edits is not None else ():
                    if edit is not None:
                        start, end = (0 if pd.isna(edit[name]) else int(edit[name]) for name in ("start", "end"))
                        own.edit(start, end, edit["text"] or "")
                rows.append((doc_id, own.text, own.leaves, before, own.tokens, own.encoded - built))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "tree", "tokens_before", "tokens", "encoded_chars"])


def recount_edited(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Apply edits to documents and keep their token counts.

    Takes (doc_id, text, tree, edits). ``tree`` is what an earlier call returned for
    this text, or null for a new document. ``edits`` is an array of (start, end, text),
    applied in order, each to the text that the one before left: the characters from
    start to before end become text. Nulls count as 0 and as an empty text, and null
    edits change nothing. Returns doc_id, the new text, its tree, tokens_before, tokens
    and encoded_chars (how much the edits made it encode). ``ranks_path`` is a tiktoken
    rank file, by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    return documents.select("doc_id", "text", "tree", "edits").mapInPandas(
        partial(_recount, ranks=ranks),
        "doc_id long, text string, tree binary, tokens_before long, tokens long, encoded_chars long")
