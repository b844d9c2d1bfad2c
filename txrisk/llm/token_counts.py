"""Exact token counts of every prefix of every text.

Byte-pair encoding has a useful law: the encoding of a prefix is that of a
shorter prefix and one more token, and the pair of its last two tokens must
itself encode to those two. One pass over the prefixes therefore finds all
their counts. Questions on truncation and budgets are then lookups: how many
tokens the first n characters take, or how many characters fit a limit.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.llm.common import per_text
from txrisk.llm.tokens import byte_letters

# Words whose counts a worker process remembers, about 250 bytes each.
CACHED_WORDS = 2_000_000
# The characters with the Unicode property White_Space.
WHITE = "\t-\r \x85\xa0  -     　"
SPACES = re.compile(f"[{WHITE}]+")
UNITS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
WORD_THEN_SIGNS = re.compile(rf"( ?[{LATIN}]+)([.,;:!?*&%$#|()\"]+)")
PLAIN_WORD = re.compile(f" ?[{LATIN}]+")


class Borders(dict):
    """For pairs of tokens, whether their joint text encodes to just those two."""

    def __init__(self, merges: list[tuple[str, str]]):
        super().__init__()
        self.pairs = merges
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made = {left + right: rank for rank, (left, right) in enumerate(merges)}

    def __missing__(self, tokens: tuple[str, str]) -> bool:
        """The merges that built the tokens are undone from the last to the first.
        The parts that face each other at every moment must not have had a
        merge of their own before one of them was merged into something larger.
        """
        left, right = tokens
        left_until = right_until = len(self.ranks)
        while True:
            rank = self.ranks.get((left, right), left_until)
            if rank < left_until and rank <= right_until:
                break
            left_made, right_made = self.made.get(left, -1), self.made.get(right, -1)
            if left_made > right_made:
                left_until, left = left_made, self.pairs[left_made][1]
            elif right_made >= 0:
                right_until, right = right_made, self.pairs[right_made][0]
            else:
                self[tokens] = True
                return True
        self[tokens] = False
        return False


class PrefixCounts(dict):
    """Token counts of the prefixes of a byte-level vocabulary, cached per word.

    Keys are words with the white space before them. The value holds, as 32-bit
    integers, the count after each of the word's characters.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as source:
            settings = json.load(source)
        self.specials = [t["content"] for t in settings["added_tokens"] if t["special"]]
        self.special = re.compile("|".join(map(re.escape, self.specials)))
        self.vocabulary = settings["model"]["vocab"]
        self.apart = Borders([tuple(m.split(" ") if isinstance(m, str) else m)
                              for m in settings["model"]["merges"]])
        self.letters = byte_letters()

    def spelled(self, text: str) -> str:
        return "".join(map(self.letters.__getitem__, text.encode()))

    def piece(self, text: str) -> list[int]:
        """Counts after each character of a piece that is merged on its own."""
        spelled, vocabulary, apart = self.spelled(text), self.vocabulary, self.apart
        counts, last, at = [0], [""], 0
        for end in range(1, len(spelled) + 1):
            # Exactly one start fits; the last token growing by a character is the likeliest.
            token = spelled[at:end]
            if token not in vocabulary or (at and not apart[last[at], token]):
                for at in range(end - 1, -1, -1):
                    token = spelled[at:end]
                    if token in vocabulary and (not at or apart[last[at], token]):
                        break
            counts.append(counts[at] + 1)
            last.append(token)
        if len(spelled) == len(text):
            return counts[1:]
        return [counts[end] for end in accumulate(len(c.encode()) for c in text)]

    def __missing__(self, unit: str) -> bytes:
        parts = WORD_THEN_SIGNS.fullmatch(unit)
        if parts:
            word = np.frombuffer(self[parts[1]], np.int32)
            counts = np.concatenate([word, np.frombuffer(self[parts[2]], np.int32) + word[-1]])
        elif PLAIN_WORD.fullmatch(unit):
            counts = self.piece(unit)
        else:
            counts = self.unit(unit)
        self[unit] = value = np.asarray(counts, np.int32).tobytes()
        return value

    def unit(self, text: str) -> list[int]:
        counts: list[int] = []
        for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            base = counts[-1] if counts else 0
            here = self.piece(text[start:end])
            if text[start:end] in ("'re", "'ve", "'ll"):
                here[1] = 2  # cut before its last letter, the apostrophe stands alone
            counts += [base + count for count in here]
        for run in SPACES.finditer(text):
            # A prefix that ends in white space keeps the whole run together.
            base = counts[run.start() - 1] if run.start() else 0
            if run.end() < len(text):
                counts[run.start():run.end()] = [base + count for count in self.piece(run[0])]
        return counts

    def of(self, text: str) -> np.ndarray:
        """The count after each character of a text."""
        parts, total, at = [], 0, 0
        for found in self.special.finditer(text) if self.specials else ():
            # Until its last character, a special string counts like any other text.
            inside = self.ordinary(text[at:found.end() - 1]) + total
            total = (int(inside[found.start() - at - 1]) if found.start() > at else total) + 1
            parts += [inside, [total]]
            at = found.end()
        rest = self.ordinary(text[at:])
        return np.concatenate([*parts, rest + total]).astype(np.int32) if parts else rest

    def ordinary(self, text: str) -> np.ndarray:
        """The same for a text without special strings."""
        units = UNITS.findall(text)
        if not units:
            return np.zeros(0, np.int32)
        if len(self) > CACHED_WORDS:
            self.clear()
            self.apart.clear()
        counts = np.frombuffer(b"".join(map(self.__getitem__, units)), np.int32)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        totals = counts[np.cumsum(sizes) - 1]
        return counts + np.repeat(np.cumsum(totals) - totals, sizes).astype(np.int32)


@lru_cache(maxsize=2)
def prefix_counts_of(path: str) -> PrefixCounts:
    """One cache per worker process, kept from task to task."""
    return PrefixCounts(path)


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes and ``prefix_tokens``, the token count after each character.

    A null or empty text has no bytes and an empty array. Every row of the
    input gives one row, repeated and missing ids included. ``tokenizer`` is
    the file of a byte-level vocabulary, at the same place on every executor.
    """
    def make():
        counts = prefix_counts_of(tokenizer)
        return lambda text: (len(text), counts.of(text.decode()))

    return per_text(docs, ["doc_id"], make, "n_bytes long, prefix_tokens array<int>")


def tokens_of_prefix(characters: int | Column, counts: str = "prefix_tokens") -> Column:
    """Tokens of the first ``characters`` characters, or of the text if it is shorter."""
    at = F.least(F.lit(characters), F.size(counts))
    return F.when(at <= 0, 0).otherwise(F.get(F.col(counts), at - 1))


def longest_prefix(budget: int, counts: str = "prefix_tokens") -> Column:
    """The most characters that take at most ``budget`` tokens."""
    fitting = F.transform(F.col(counts), lambda count, i: F.when(count <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fitting), F.lit(0))
