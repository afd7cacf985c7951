"""Tokens, packing, sharding and edited counts: exact round trips and balance."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailflow.llm.packing import pack_documents
from retailflow.llm.sharding import deal_to_shards, longest_first
from retailflow.llm.token_counts import PieceCounts, TokenTree, recount_edited
from retailflow.llm.tokens import WordTokenizer, tokenizer_json

TEXTS = [None, "", "One fine day, it's 12 o'clock. É…", "word " * 3000, "(a) b!! 日本 語\x1cx y", "<|endoftext|>. A", "same", "same"]
DOCS = "doc_id long, text string, length int, task string"


def table(spark, texts):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], DOCS).repartition(3)


def test_word_tokenizer_equals_whole_text_encoding():
    content = tokenizer_json()
    whole, by_word = Tokenizer.from_str(content), WordTokenizer(content)
    for text in filter(None, TEXTS):
        assert np.frombuffer(by_word.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_once(spark):
    whole = Tokenizer.from_str(tokenizer_json())
    texts = TEXTS + [" ".join(random.Random(i).choices("abcdefgh", k=i * 7)) for i in range(60)]
    pieces = pack_documents(table(spark, texts), length=128, end_id=2).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        documents[piece.doc_id].append((piece.start, np.frombuffer(piece.tokens, "<u4").tolist()))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        assert piece.length == len(piece.tokens) // 4
    for doc_id, text in enumerate(texts):
        ids = [i for _, part in sorted(documents[doc_id]) for i in part]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(size for _, size in own[:i]) for i in range(len(own))]
    sizes = [sum(size for _, size in own) for own in sequences.values()]
    assert max(sizes) == 128 and sum(size < 128 for size in sizes) <= 1
    assert pack_documents(spark.createDataFrame([], DOCS), 128, 2).count() == 0


def _one_by_one(sizes, loads):
    """The shard of each item, placing one after another on the least loaded."""
    for size in sizes:
        shard = loads.index(min(loads))
        loads[shard] += size
        yield size, shard


def test_runs_of_equal_sizes_are_dealt_as_if_one_by_one():
    rng = random.Random(4)
    for _ in range(200):
        runs = sorted({rng.randint(1, 60): rng.choice([1, 2, 3, 50]) for _ in range(rng.randint(0, 12))}.items(), reverse=True)
        shards = rng.randint(1, 6)
        expected = Counter(_one_by_one([size for size, count in runs for _ in range(count)], [0] * shards))
        assert list(longest_first(runs, shards)) == [(size, [expected[size, shard] for shard in range(shards)]) for size, _ in runs]


def test_shards_get_the_largest_groups_first(spark):
    texts = ["x" * (i % 37) + str(i % 11) for i in range(900)] + ["hot"] * 500 + [None, "", "é"]
    rows = deal_to_shards(table(spark, texts), shards=4).collect()
    groups = Counter(text or "" for text in texts)
    totals = sorted((count * (len(text.encode()) + 1) for text, count in groups.items()), reverse=True)
    loads = [0] * 4
    list(_one_by_one(totals, loads))
    found = Counter()
    for row in rows:
        text = (texts[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        found[row.shard] += row["size"]
    assert [found[shard] for shard in range(4)] == loads


def test_rows_without_or_with_repeated_ids_are_dealt_each(spark):
    rows = [(None, "a"), (None, "b"), (1, "a"), (1, "a"), (2 ** 60 + 1, None)]
    dealt = deal_to_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=2).collect()
    assert sorted(str(r.doc_id) for r in dealt) == sorted(str(doc_id) for doc_id, _ in rows)
    assert len({(r.shard, r.slot) for r in dealt}) == len(rows)


def test_shards_are_even_and_keep_equal_texts(spark):
    texts = [None, ""] + [f"text {i % 400} " * (i % 400 % 9 + 1) for i in range(1200)]
    rows = deal_to_shards(table(spark, texts), shards=4).collect()
    assert len(rows) == len(texts)
    shard_of, slots, sizes = {}, defaultdict(list), defaultdict(int)
    for row in rows:
        assert shard_of.setdefault(texts[row.doc_id] or "", row.shard) == row.shard
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    assert deal_to_shards(spark.createDataFrame([], DOCS), 4).count() == 0


@pytest.fixture(scope="module")
def counts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return PieceCounts(file.read())


def test_edited_counts_equal_a_full_count(counts):
    random.seed(3)
    parts = ["a", "b", " ", "  ", "\n", "'s", "1", "23", "!", "é", "the ", " of", "日本", "\t", " \n x"]
    for _ in range(400):
        tree = TokenTree("".join(random.choices(parts, k=random.choice([0, 1, 5, 60, 400]))), counts)
        for _ in range(5):
            start = random.randint(0, len(tree.text))
            end, new = start + random.choice([0, 1, 30]), "".join(random.choices(parts, k=random.choice([0, 1, 40])))
            expected = tree.text[:start] + new + tree.text[end:]
            tree.edit(start, end, new)
            assert tree.text == expected and tree.tokens == TokenTree(expected, counts).tokens
            tree = TokenTree(tree.text, counts, tree.leaves)


def test_an_edit_encodes_little(counts):
    tree = TokenTree("some words of a long text. " * 2000, counts)
    before = tree.encoded
    tree.edit(20_000, 20_005, "new")
    assert tree.encoded - before < 500


def test_trees_carry_over_between_calls(spark):
    kind = "doc_id long, text string, tree binary, edits array<struct<start:int,end:int,text:string>>"
    rows = [(1, "one two three", None, [(0, 3, "1"), None]), (2, None, None, [(5, 2, "new")]), (3, "", None, None),
            (4, "abc", None, [(None, None, None), (1, 99, None)])]
    once = recount_edited(spark.createDataFrame(rows, kind))
    assert {r.doc_id: r.text for r in once.collect()} == {1: "1 two three", 2: "new", 3: "", 4: "a"}
    again = recount_edited(once.selectExpr("doc_id", "text", "tree", "array(struct(0 AS start, 0 AS end, '' AS text)) AS edits"))
    assert {r.doc_id: r.tokens_before for r in again.collect()} == {r.doc_id: r.tokens for r in once.collect()}
