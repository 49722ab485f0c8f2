"""Token ids of whole texts with a public byte-level BPE vocabulary.

The vocabulary file is read once by the driver (a few MB) and sent to the
tasks, so that executors need no copy of it.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
#: Words that a worker remembers, about 200 bytes each; it keeps them between tasks.
MAX_CACHED = 200_000
#: Marks that form a piece of their own behind a word; an apostrophe may begin a contraction.
MARKS = string.punctuation.replace("'", "")
_ODD_SPACE = re.compile(r" (?!\S)")
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}


def byte_alphabet() -> dict[int, str]:
    """Byte-level BPE writes each byte as one printable character: itself, or the next free one from 256."""
    spare = iter(range(256, 512))
    return {b: chr(b if b in _PRINTABLE else next(spare)) for b in range(256)}


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's JSON text as a broadcast; ``path`` defaults to the file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Encodes texts; words seen before come from a cache of bounded size.

    A space before a visible character always starts a new piece, so a text
    whose spaces all do so can be encoded word by word.  Other texts go to the
    tokenizer whole.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.alphabet = byte_alphabet()
        self.space = self.alphabet[ord(" ")]
        self.line_break = self.whole("\n")
        self.known: dict[str, bytes] = {}
        self.openings: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def after_space(self, word: str) -> bytes:
        """Ids of a space and ``word``."""
        if "\n" in word:
            # A line break before a visible character is a piece of its own, so both sides are words as well.
            first, *lines = word.split("\n")
            if first and all(line and not line[0].isspace() for line in lines) and not first[-1].isspace():
                parts = [self.known.get(first) or self.after_space(first)]
                for line in lines:
                    parts += self.line_break, self.openings.get(line) or self.after_break(line)
                return b"".join(parts)
            return self.whole(f" {word}")
        ids = self.piece(word, self.space)
        if len(self.known) < MAX_CACHED and len(word) < 100:
            self.known[word] = ids
        return ids

    def after_break(self, word: str) -> bytes:
        """Ids of ``word`` at the beginning of a line."""
        ids = self.piece(word, "")
        if len(self.openings) < MAX_CACHED and len(word) < 100:
            self.openings[word] = ids
        return ids

    def piece(self, word: str, space: str) -> bytes:
        """Ids of ``word`` behind ``space`` (in the byte alphabet) or nothing."""
        letters = word.rstrip(MARKS)
        if not letters.isalpha() or not letters.isascii() and max(letters) >= "ɐ":
            return self.whole(f" {word}" if space else word)
        # ASCII letters stand for themselves in the byte alphabet.
        mapped = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.alphabet)
        ids = array("I", [token.id for token in self.model.tokenize(space + mapped)]).tobytes()
        return ids if letters == word else ids + self.mark(word[len(letters):])

    def mark(self, marks: str) -> bytes:
        """Ids of ``marks`` behind letters: a piece of their own."""
        ids = self.marks.get(marks) or self.whole(marks)
        if len(marks) < 4:
            self.marks[marks] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if _ODD_SPACE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        found = list(map(self.known.get, rest))
        if None in found:
            found = [ids or self.after_space(word) for ids, word in zip(found, rest, strict=True)]
        return b"".join([self.whole(first) if first else b"", *found])


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each Python worker, kept between tasks."""
    return Encoder(vocabulary)
