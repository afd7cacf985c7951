"""Packing of whole documents: exact round trip, certified bounds, few sequences."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailflow.llm import repacking
from retailflow.llm.repacking import best_fit_decreasing, fewest_sequences, pack_whole_documents
from retailflow.llm.tokens import ByteTokenizer, WordTokenizer, tokenizer_json

DOCS = "doc_id long, text string, piece int, open string"


def fewest_by_trial(lengths, capacity):
    """The least number of sequences over all orders of next fit."""
    best = len(lengths)
    for order in set(permutations(lengths)):
        used, count = capacity, 0
        for length in order:
            used, count = (used + length, count) if used + length <= capacity else (length, count + 1)
        best = min(best, count)
    return best


def test_bounds_never_exceed_the_fewest_sequences():
    random.seed(1)
    for _ in range(60):
        capacity = random.choice([7, 10, 24])
        lengths = [random.randint(1, capacity) for _ in range(random.randint(1, 6))]
        packed = best_fit_decreasing(lengths, capacity)
        assert sorted(at for own in packed for at in own) == list(range(len(lengths)))
        assert all(sum(lengths[at] for at in own) <= capacity for own in packed)
        bound = fewest_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        assert bound <= fewest_by_trial(lengths, capacity) <= len(packed)
    assert fewest_sequences(np.bincount([6] * 5, minlength=11), 10) == 5  # more than their sum needs


@pytest.mark.parametrize("partition_pieces", [10, 10_000])
def test_whole_documents_are_packed_once_and_tightly(spark, monkeypatch, partition_pieces):
    monkeypatch.setattr(repacking, "PARTITION_PIECES", partition_pieces)
    whole, capacity = Tokenizer.from_str(tokenizer_json(None, "byte_bpe_50k.json")), 64
    texts = [None, "", "<|endoftext|>. A", "word " * 63, "word " * 62 + "word", "word " * 1000, "same", "same"]
    texts += [" ".join(random.Random(i).choices(["one", "two", "日本", "é!"], k=i % 40 + 1)) for i in range(150)]
    rows = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], DOCS).repartition(3)
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pack_whole_documents(rows, capacity, end_id=2).collect():
        documents[piece.doc_id].append((piece.piece, piece.start, np.frombuffer(piece.tokens, "<u4").tolist()))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        assert piece.length == len(piece.tokens) // 4
    counts = np.zeros(capacity + 1, int)
    for doc_id, text in enumerate(texts):
        own = sorted(documents[doc_id])
        assert [number for number, _, _ in own] == list(range(len(own)))
        assert [start for _, start, _ in own] == [sum(len(ids) for *_, ids in own[:i]) for i in range(len(own))]
        assert all(len(ids) == capacity for *_, ids in own[1:])
        assert [i for *_, ids in own for i in ids] == whole.encode(text or "", add_special_tokens=False).ids + [2]
        for *_, ids in own:
            counts[len(ids)] += 1
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(size for _, size in own[:i]) for i in range(len(own))]
        assert sum(size for _, size in own) <= capacity
    assert len(sequences) <= 1.02 * fewest_sequences(counts, capacity)


def test_rows_without_an_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a", 1, "x"), (7, "a", 1, "x"), (7, None, 1, "x")], DOCS)
    packed = pack_whole_documents(rows, 64, end_id=2).collect()
    assert sorted((row.doc_id or 0, row.length) for row in packed) == [(0, 2), (7, 1), (7, 2)]
    assert pack_whole_documents(spark.createDataFrame([], DOCS), 64, end_id=2).count() == 0


def test_byte_tokenizer_equals_its_own_library():
    random.seed(4)
    content = tokenizer_json(None, "byte_bpe_50k.json")
    whole = Tokenizer.from_str(content)
    parts = ["a", "The", " ", "\n", "\t ", "'s", "1", "²", "é", "日本", "🙂", "̀", "\x85", " ", "<|endoftext|>", "!?", "\x00"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 40))) for _ in range(500)] + [" " * 300_000 + "x"]
    for plain in (False, True):
        whole.encode_special_tokens, tokenizer = plain, ByteTokenizer(content, plain)
        for text in texts:
            assert tokenizer.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_word_tokenizer_equals_whole_texts_in_any_script():
    random.seed(6)
    content = tokenizer_json()
    whole, by_word = Tokenizer.from_str(content), WordTokenizer(content)
    ranges = [(0x20, 0x7F), (0xA0, 0x250), (0x370, 0x530), (0x5D0, 0x6F0), (0x900, 0x9FF), (0x1E00, 0x1F00), (0xAC00, 0xAD00)]
    words = ["হয়,", "आवाज़.", "DENİZLİ.", "ΣΟΦΟΣ,", "it's", "A.B.", "é!", "J\u030c.", "H\u0331x", "I\u0307,", "E\u0301!"]
    for _ in range(3000):
        low, high = random.choice(ranges)
        words.append("".join(chr(random.randrange(low, high)) for _ in range(random.randint(1, 8))) + random.choice(["", ".", ",", "!?"]))
    for at in range(0, len(words), 5):
        text = " ".join(words[at:at + 5])
        assert np.frombuffer(by_word.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text
