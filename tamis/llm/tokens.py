"""Whole texts to token ids with a byte-level BPE tokenizer."""

from __future__ import annotations

import os
import re
from array import array

_SPACE_INSIDE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")
_PLAIN = re.compile(r"[^\s'<]+(?:\n[^\s'<]+)*")


def _byte_letters() -> dict[int, int]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from 256 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {**{b: b for b in own}, **{b: 256 + k for k, b in enumerate(others)}}


class _Pieces(dict):
    """Ids of every piece met so far, as it stands after a space."""

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._letters = _byte_letters()

    def whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _plain(self, text: str) -> bytes:
        letters = text.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._tokenize(letters)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            ids = self._plain(" " + piece)
        elif piece[-1] in ".," and piece[:-1].isalpha():
            return self[piece[:-1]] + self._plain(piece[-1])
        elif _PLAIN.fullmatch(piece):
            ids = self._plain(" " + piece)
        else:
            ids = self.whole(" " + piece)
        self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    A byte-level BPE never joins text across a space that is followed by a
    visible character, so each such piece is encoded once and remembered.
    Texts that repeat their words then cost a lookup per word. Beyond
    ``remember`` pieces the memory starts afresh.

    A plain piece (no apostrophe, no white space but single line ends) goes
    straight to the tokenizer's model, since no merge crosses the borders that
    the split pattern would set in it.
    """

    def __init__(self, path: str, remember: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._remember = remember
        self._pieces = _Pieces(self._tokenizer)

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        if len(self._pieces) > self._remember:
            self._pieces = _Pieces(self._tokenizer)
        known = self._pieces
        cut = _WORD_START.split(text) if _SPACE_INSIDE.search(text) else text.split(" ")
        head, cut[0] = cut[0], ""
        return (known.whole(head) if head else b"") + b"".join(map(known.__getitem__, cut))


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
