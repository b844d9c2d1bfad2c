"""Token ids of whole texts from a public tokenizer file, through a word cache."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
# Cached pieces per worker process; about 200 bytes each.
CACHED_PIECES = 800_000
# A run of Latin letters with the punctuation after it. No token of the word
# vocabulary spans the border between the two. Other characters beyond ASCII may
# be signs that do merge with what follows, and a dotted capital I leaves such a sign.
LETTERS_THEN_SIGNS = re.compile(
    rb"((?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|\xc4[\x80-\xaf\xb1-\xbf]|\xc5[\x80-\xbf])+)([.,;:!?*&%$#|()\"]+)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Little-endian 32-bit ids of each piece between white space, filled on demand.

    The tokenizer lower-cases, drops white space and never joins pieces across
    it, so a text's ids are those of its pieces in a row. Plain lower-case
    Latin words skip the library's normaliser, which leaves them as they are.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()

    def __missing__(self, piece: bytes) -> bytes:
        parts = LETTERS_THEN_SIGNS.fullmatch(piece)
        if parts:
            ids = self[parts[1]] + self[parts[2]]
        else:
            word = piece.decode()
            if word.isalpha() and word == word.lower() and max(word) < "ƀ":
                spelled = "".join(map(self.letters.__getitem__, piece))
                found = [token.id for token in self.tokenizer.model.tokenize(spelled)]
            else:
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        if len(self) > CACHED_PIECES:
            self.clear()
        # Special tokens are told apart by case, so texts that may hold one keep theirs.
        folded = text if b"<|" in text else text.lower()
        return b"".join(map(self.__getitem__, folded.split()))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One cache per worker process, kept from task to task."""
    return WordIds(path)
