"""Whole-text tokenisation with a public tokenizer file, one dictionary lookup per repeated word.

The supported byte-level tokenizers cut a text into words by a pattern, and ids
never span two words. So the ids of a text are the ids of its words in a row,
and a word met before needs no second pass through the tokenizer.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable

#: Bytes that the table of known words may take, and what an entry takes beside its text and ids.
CACHED_BYTES = 160 << 20
ENTRY_BYTES = 180
#: Finds characters that may change when a text is composed.
COMBINING = re.compile("[\u0300-\U0010ffff]").search
#: The word pattern that a byte-level pre-tokenizer uses when its file names none.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The letter that stands for each byte; those without a printable Latin-1 character have 256 and up, in byte order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in plain)}
    return [others.get(b, chr(b)) for b in range(256)]


class IdTable(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit bytes; a new one is encoded on first use.

    A full table becomes the older one, which still answers, so words in steady use are never encoded again.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older, self.held = encode, {}, 0

    def __missing__(self, word: str) -> bytes:
        coded = self.older.get(word)
        if coded is None:
            coded = self.encode(word)
        size = ENTRY_BYTES + len(word) + len(coded)
        if 2 * (self.held + size) > CACHED_BYTES:
            self.older, self.held = dict(self), 0
            self.clear()
        if 2 * size <= CACHED_BYTES:
            self[word] = coded
            self.held += size
        return coded


class TextEncoder:
    """Ids of whole texts by the tokenizers library; strings of special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer = tokenizer.model, tokenizer.normalizer
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"]
        steps = steps.get("pretokenizers", [steps])
        self.words = regex.compile(next((s["pattern"]["Regex"] for s in steps if "pattern" in s), BYTE_LEVEL_WORDS))
        self.letters = byte_letters()
        self.space = self.letters[32]
        self.id_bytes = [n.to_bytes(4, "little") for n in range(tokenizer.get_vocab_size())]
        self.word_ids = IdTable(self.encode_word)

    def encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            spelled = word.replace(" ", self.space)
        else:
            spelled = "".join([self.letters[byte] for byte in word.encode()])
        return b"".join([self.id_bytes[token.id] for token in self.model.tokenize(spelled)])

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null or empty text has none."""
        if not text:
            return b""
        if self.normalizer:
            text = self.normalizer.normalize_str(text) if COMBINING(text) else text.lower()
        return b"".join(map(self.word_ids.__getitem__, self.words.findall(text)))


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return TextEncoder(path)
