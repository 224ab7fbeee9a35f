"""Fast exact encoding of texts with a file of the tokenizers library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from string import punctuation

#: Words kept with their ids by each Python worker, about 150 MB.
KNOWN_WORDS = 900_000
#: Longer words are rare and large, so they are encoded each time.
KNOWN_LENGTH = 48

#: Byte-level vocabularies write each byte as one visible character: printable
#: bytes as themselves, the others as the characters from 256 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_VISIBLE = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Words(dict):
    """Ids by word, computed at a word's first use."""

    def __init__(self, tokenizer):
        super().__init__()
        self.blank: set[str] = set()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._keeps_space = bool(self.whole(" "))
        self._lowers = self.whole("A") == self.whole("a")
        self._line_feed = self.whole("\n")
        self._marks: dict[str, bytes] = {"": b""}

    def whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _split(self, piece: str) -> bytes:
        """A Latin word between a space or line feed and closing marks goes straight to the merges."""
        start = piece[:1] if piece[:1] in (" ", "\n") else ""
        word = piece[len(start):].rstrip(punctuation)
        if not word.isalpha() or max(word) > "\xff":
            return self.whole(piece)
        marks = piece[len(start) + len(word):]
        if marks not in self._marks:
            self._marks[marks] = self.whole(marks)
        text = (" " if start == " " and self._keeps_space else "") + (word.lower() if self._lowers else word)
        found = self._model.tokenize(text.encode().decode("latin-1").translate(_VISIBLE))
        ids = array("I", [t.id for t in found]).tobytes() + self._marks[marks]
        return self._line_feed + ids if start == "\n" else ids

    def __missing__(self, piece: str) -> bytes:
        ids = self._split(piece)
        if piece.isspace():
            self.blank.add(piece)
        if len(piece) <= KNOWN_LENGTH and len(self) < KNOWN_WORDS:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts to token ids, each distinct word only once.

    No token spans the start of a space or line feed that follows another
    character, nor the border of letters and marks, so a text's ids are those
    of its pieces. Only runs of white space can reach across a cut; a text
    with a piece of white space alone is encoded whole. A special token's
    string in a text gives that token, as it does in the library.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._words = _Words(Tokenizer.from_file(tokenizer_file))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if "\0" in text:
            return self._words.whole(text)
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        ids = b"".join(map(self._words.__getitem__, pieces))
        if self._words.blank and len(pieces) > 1 and not self._words.blank.isdisjoint(pieces):
            return self._words.whole(text)
        return ids


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer_file: str) -> Encoder:
    """This Python worker's encoder for a file, kept from task to task."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]
