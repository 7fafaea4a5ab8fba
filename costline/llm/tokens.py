"""Token ids of whole texts, from a tokenizer file, at a cost that grows with new words only.

Byte-pair encoding is slow per word and most words repeat.  A text is split before each single
space that stands between two visible characters, and marks after a letter at the end of such a
piece are split off.  Tokenizers that separate words and marks encode each piece alone as they would
within the text, so a piece's ids are remembered and reused.  Where a tokenizer drops white space,
a text is split at all spaces and line ends.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    return TextEncoder(tokenizer_file)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering up to ``max_pieces`` pieces."""

    def __init__(self, tokenizer_file: str, max_pieces: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._pieces = _Pieces(self._tokenizer, max_pieces)
        normalizer = self._tokenizer.normalizer
        self._lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        # A control token's text may span pieces, so texts with one are encoded as a whole.
        self._control = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in self._control):
            return _ids(self._tokenizer, text)
        # Where case is ignored anyway, fewer pieces differ in lower case.
        if self._lowers and _is_latin1(text):
            text = text.lower()
        if self._pieces.drops_space:
            return b"".join(map(self._pieces.__getitem__, text.replace("\n", " ").split(" ")))
        head, *rest = text.split(" ")
        try:
            return self._pieces.of_head(head) + b"".join(map(self._pieces.__getitem__, rest))
        except _NotSeparable:
            return _ids(self._tokenizer, text)


def _is_latin1(text: str) -> bool:
    """Whether all letters are of the range in which lower case depends on the letter alone."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class _NotSeparable(Exception):
    """The text has white space next to a space, where a tokenizer may look at both."""


class _Pieces(dict):
    def __init__(self, tokenizer: Tokenizer, max_pieces: int):
        super().__init__()
        self._tokenizer, self._max = tokenizer, max_pieces
        self._marks: dict[str, bytes] = {}
        normalizer = tokenizer.normalizer
        self._normal = normalizer.normalize_str if normalizer else str
        self.drops_space = _ids(tokenizer, " a \n\n b\n") == _ids(tokenizer, "a b")

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(string.punctuation)
        # Some letters are normalised to a letter and an accent, which joins the marks that follow.
        if word != piece and word[-1:].isalpha() and self._normal(word[-1])[-1:].isalpha():
            marks = piece[len(word):]
            tail = self._marks.get(marks) or self._marks.setdefault(marks, _ids(self._tokenizer, marks))
            return self[word] + tail
        ids = self._encode(piece, " " + piece)
        if len(self) >= self._max:
            self.clear()
            self._marks.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def of_head(self, piece: str) -> bytes:
        return self._encode(piece, piece)

    def _encode(self, piece: str, text: str) -> bytes:
        if not self.drops_space and (not piece or piece[0].isspace() or piece[-1].isspace()):
            raise _NotSeparable
        return _ids(self._tokenizer, text)


def _ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
