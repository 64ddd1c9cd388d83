"""Encoding whole texts with a byte-level tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

# A single space between two characters that are not white space always begins
# a new token in byte-level vocabularies that split texts into words, so texts
# can be cut there and each distinct piece encoded once.
CUT = re.compile(r"(?<=\S) (?=\S)")
# A space next to more white space.  Texts without any can be cut at every space.
WIDE = re.compile(r" (?:\s|(?<=\s ))")
MOST_REMEMBERED = 600_000
# A word of Latin letters, with or without ASCII marks behind it.  The two parts
# are always separate tokens, and the word needs no further splitting.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: visible Latin-1 signs as they are, the rest from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: 256 + i for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()
BYTE_SPACE = chr(BYTE_LETTERS[ord(" ")])


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PieceIds(dict):
    """The ids of pieces of text, worked out when first asked for and then remembered.

    Ids are bytes, little-endian unsigned 32-bit integers.  A piece that follows
    a space is named without it, the first piece of a text with a space before
    it, which no other piece has.  The memory is bounded; pieces beyond it are
    encoded each time they occur.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        written = piece[1:] if piece.startswith(" ") else " " + piece
        plain = PLAIN.fullmatch(written)
        if plain is None:
            ids = array("I", self.tokenizer.encode(written, add_special_tokens=False).ids).tobytes()
        else:
            word, marks = plain.groups()
            ids = (self.get(piece[:-len(marks)]) if marks else None) or self._word(word)
            if marks:
                ids += self.get(" " + marks) or self._word(marks)
        if len(self) < MOST_REMEMBERED:
            self[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """The ids of a plain word, which goes straight to the tokenizer's model."""
        letters = (word.replace(" ", BYTE_SPACE) if word.isascii()
                   else word.encode().decode("latin-1").translate(BYTE_LETTERS))
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()


class TextEncoder:
    """Encodes texts to ids, as bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        self.ids = PieceIds(path)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, without special tokens; null counts as empty."""
        text = text or ""
        pieces = CUT.split(text) if WIDE.search(text) else text.split(" ")
        pieces[0] = " " + pieces[0]
        return b"".join(map(self.ids.__getitem__, pieces))


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a Python process, so that later tasks find what earlier ones remember."""
    return TextEncoder(path)
