"""Token ids of whole texts from a byte-level BPE vocabulary of the tokenizers library.

A merge never crosses the border in front of a space that a non-space character
follows, so a text is cut there and each distinct piece is encoded once per
Python worker. The ids of a text are the joined ids of its pieces, exactly those
the library gives for the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Distinct pieces kept by one Python worker; beyond it the cache starts anew.
CACHED_PIECES = 1_000_000
#: Longer pieces are encoded each time they occur, so that the cache stays small.
LONGEST_CACHED = 200

END_ID = (0).to_bytes(4, "little")
#: Signs that form pre-tokens of their own behind a word; the apostrophe may start a contraction.
_SIGNS = '.,;:!?#$%&*|<>()[]{}"/+=-_~@'
_BEFORE_WORD = re.compile(r" (?=\S)")
#: A lone line break between two non-space characters: a token border on both sides.
_LONE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _CutInsideSpaces(Exception):
    """A piece starts with white space, so the cut before it is no token border."""


def _byte_letters() -> dict[int, str]:
    """The printable letter that a byte-level vocabulary uses for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Pieces(dict):
    """Packed ids of text pieces that all follow ``lead`` (a space, or nothing)."""

    def __init__(self, encoder: ByteLevelEncoder, lead: str):
        self.encoder, self.lead = encoder, lead

    def __missing__(self, piece: str) -> bytes:
        enc = self.encoder
        if piece.isalpha() and (piece.isascii() or max(piece) < "ɐ"):
            ids = enc.encode_word(self.lead, piece)
        elif not piece or piece[0].isspace():
            if self.lead:
                raise _CutInsideSpaces
            return enc.encode(piece)
        elif (stem := piece.rstrip(_SIGNS)) != piece and stem.isalpha():
            ids = self[stem] + enc.after_nothing[piece[len(stem) :]]
        elif len(lines := _LONE_BREAK.split(piece)) > 1:
            ids = enc.line_break.join([self[lines[0]], *map(enc.after_nothing.__getitem__, lines[1:])])
        else:
            ids = enc.encode(self.lead + piece)
        if len(piece) > LONGEST_CACHED:
            return ids
        if len(self) >= enc.cached_pieces:
            self.clear()
        self[piece] = ids
        return ids


class ByteLevelEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids.

    The strings of special tokens become their tokens, or ordinary text with ``plain``.
    """

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES, plain: bool = False):
        from tokenizers import Tokenizer

        self.cached_pieces = cached_pieces
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.vocab_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.merge = self.tokenizer.model.tokenize
        self.line_break = self.encode("\n")
        self.after_nothing = _Pieces(self, "")
        self.after_space = _Pieces(self, " ")

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode_word(self, lead: str, word: str) -> bytes:
        """Ids of one pre-token: a run of letters after ``lead``, a space or nothing."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.merge(self.letters[32] + word if lead else word)]).tobytes()

    def pack(self, text: str | None) -> bytes:
        """The packed ids of a whole text; a null text counts as empty."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self.encode(text)
        first, *rest = text.split(" ")
        try:
            return self.after_nothing[first] + b"".join(map(self.after_space.__getitem__, rest))
        except _CutInsideSpaces:
            first, *rest = _BEFORE_WORD.split(text)
            return self.after_nothing[first] + b"".join(map(self.after_space.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(path: str, cached_pieces: int = CACHED_PIECES, plain: bool = False) -> ByteLevelEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return ByteLevelEncoder(path, cached_pieces, plain)
