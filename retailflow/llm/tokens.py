"""Token ids of whole texts from a public tokenizer file, inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from struct import pack
from unicodedata import normalize

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from retailflow.llm.remembering import remembered

#: Distinct words remembered per Python worker; the store is emptied when full, which only costs time.
REMEMBERED_WORDS = 1_000_000
#: Longer words are not remembered.
LONGEST_WORD = 64
#: Combining marks, and capitals with which they compose differently once A-Z is lower-cased.
MARKS = re.compile("[\u0300-\u036f]")
MARKED_CAPITALS = re.compile("[HJTWY][\u0300-\u036f]")
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of the tokenizer file, to be sent to tasks; by default the one
    called ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordTokenizer(dict):
    """Maps a word to the bytes of its ids, encoding each distinct word once.

    For tokenizers that lower-case, give white space no ids, and never join
    letters or digits with a punctuation mark after them; the ids of a text's
    words then equal those of the whole text. Punctuation is cut off only after a
    letter or digit that stays one when the tokenizer normalises it.
    """

    def __init__(self, content: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(content)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if stem and stem != word and (stem[-1:].isalnum() or normalize("NFC", stem.decode()).lower()[-1].isalnum()):
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = self._whole(word.decode())
        if len(word) <= LONGEST_WORD:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids, each as four little-endian bytes; none for null."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        text = text or ""
        # Special tokens are matched before anything else.
        if "<|" in text or not text.isascii() and MARKS.search(text) and MARKED_CAPITALS.search(text):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.encode().lower().split()))

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)


def shared_tokenizer(content: str) -> WordTokenizer:
    """The worker's tokenizer for this file content, kept from task to task."""
    return remembered(("tokenizer", hash(content)), lambda: WordTokenizer(content))


#: How the byte-level tokenizer cuts a text before it merges bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters for themselves, those from U+0100 on for the other bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE tokenizer file, with the ids that its own library gives.

    tiktoken merges the same vocabulary several times faster. Texts that it refuses
    (very long runs of white space) go to the file's own library. ``plain`` takes the
    names of special tokens inside texts as ordinary text.
    """

    def __init__(self, content: str, plain: bool = False):
        parsed, alphabet = json.loads(content), byte_alphabet()
        special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        #: The bytes of each token that isn't special.
        self.token_bytes = {i: bytes(map(alphabet.__getitem__, word))
                            for word, i in parsed["model"]["vocab"].items() if word not in special}
        self._fast = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_WORDS, special_tokens={} if plain else special,
                                       mergeable_ranks={word: i for i, word in self.token_bytes.items()})
        self._own = Tokenizer.from_str(content)
        self._own.encode_special_tokens = plain

    def encode(self, text: str) -> np.ndarray:
        """The text's ids, as unsigned 32-bit integers."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self._own.encode(text, add_special_tokens=False).ids, np.uint32)
