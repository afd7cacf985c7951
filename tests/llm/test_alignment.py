"""Token alignment against a direct version that compares all byte ranges."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from retailflow.llm.alignment import align_tokens, merge_path, model_bytes
from retailflow.llm.tokens import byte_alphabet, tokenizer_json

DOCS = "doc_id long, text string, pair int, block string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd white space, several scripts, special tokens' names, and long ones."""
    random.seed(5)
    parts = ["the ", "quick", " brown", "\n", "  ", "don't", "é", "日本語", "🙂", "12", "...", "\t", "<s>", "<|endoftext|>", "ß", "ﬁ"]
    return [None, "", " ", "a", "two words", "two words", "a▁b", "the end. " * 3000, "x" * 5000,
            *("".join(random.choices(parts, k=random.randint(1, 60))) for _ in range(80))]


def ranges(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(piece) for piece in pieces]).tolist()
    return list(zip([0, *ends], ends))


def aligned(texts):
    """(n_a, n_b, groups text, links) of each text, by comparing the tokens' byte ranges."""
    first, second = Tokenizer.from_str(tokenizer_json(None, "byte_bpe_50k.json")), SentencePieceProcessor(model_proto=model_bytes())
    first.encode_special_tokens = True
    alphabet = byte_alphabet()
    for text in texts:
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text or "")
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            yield 0, 0, "", []
            continue
        a_ranges, b_ranges = ranges(a_bytes), ranges(b_bytes)
        links, at = [], 0
        for i, (start, end) in enumerate(a_ranges):
            while b_ranges[at][1] <= start:
                at += 1
            j = at
            while j < len(b) and b_ranges[j][0] < end:
                links.append((a[i], b[j]))
                j += 1
        groups, start = [], 0
        for cut in sorted({end for _, end in a_ranges} & {end for _, end in b_ranges}):
            own = [",".join(str(i) for i, span in zip(ids, spans) if start < span[1] <= cut)
                   for ids, spans in ((a, a_ranges), (b, b_ranges))] if len(a) < 2000 else []
            groups.append("|".join(own))
            start = cut
        yield len(a), len(b), ";".join(groups), links


def test_alignment_equals_a_comparison_of_all_ranges(spark, texts):
    rows = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], DOCS).repartition(3)
    found = {row.doc_id: row for row in align_tokens(rows).collect()}
    expected = list(aligned(texts))
    counts = Counter(link for *_, links in expected for link in links)
    best = Counter()
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    assert len(found) == len(texts)
    for doc_id, (n_a, n_b, groups, links) in enumerate(expected):
        row = found[doc_id]
        assert (row.n_a, row.n_b, row.n_links) == (n_a, n_b, len(links)), texts[doc_id]
        assert row.n_groups == (groups.count(";") + 1 if n_a else 0)
        assert n_a >= 2000 or row.groups == groups
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)
    assert found[0].groups == found[1].groups == "" and found[3].n_a > 0


def test_rows_without_an_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b", 1, "x"), (7, "a b", 1, "x"), (7, None, 1, "x")], DOCS)
    assert sorted((row.doc_id or 0, row.n_a) for row in align_tokens(rows).collect()) == [(0, 2), (7, 0), (7, 2)]
    assert align_tokens(spark.createDataFrame([], DOCS)).count() == 0


def test_merge_path_walks_every_end_once():
    random.seed(2)
    for size in (1, 2, 63, 64, 65, 500):
        ends = [np.array(sorted({*random.sample(range(1, 1000), size - 1), 1000})) for _ in range(2)]
        i, j, overlaps = merge_path(*ends)
        assert (i + j == np.arange(len(ends[0]) + len(ends[1]))).all()
        assert (~overlaps).sum() == len(set(ends[0].tolist()) & set(ends[1].tolist()))


def test_the_byte_alphabet_is_that_of_the_decoder():
    assert all(ByteLevel().decode([char]).encode() == bytes([byte]) for char, byte in byte_alphabet().items() if byte < 0x80)
