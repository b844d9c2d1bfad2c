"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed hashes 6 of up to 10 neighbouring words and ignores those between, so a
changed word only spoils the masks that look at it. Any 10 or more aligned words
of which 80% are equal hold a hit of one of the five masks, wherever the changed
words stand. Around each hit the words themselves are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from txrisk.llm.common import emit, stored, text_bytes

# Positions that each mask reads, the fewest masks of six words that reach every such overlap.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 3, 5, 6), (0, 1, 4, 5, 6, 7), (0, 1, 2, 4, 8, 9), (0, 1, 3, 7, 8, 9))
SPANS = np.array([mask[-1] + 1 for mask in MASKS])
# Shorter benchmark items are not searched.
SHORTEST = 10
MIN_WORDS = 13
MIN_EQUAL = 0.8
WORDS = re.compile(r"\w+")
CACHED_WORDS = 1_000_000
# Benchmark seeds are entered in a filter of this many bits, 8 MB, whatever their number.
FILTER_BITS = 26
SEEDED = "doc_id long, first int, words array<long>, hits array<struct<seed:long,at:int>>"


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = value = xxh64_intdigest(word) - (1 << 63)
        return value

    def of(self, text: str) -> np.ndarray:
        """A 64-bit hash of each word, without case and punctuation."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = WORDS.findall(text.lower())
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def seeds_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per mask with the seed at every position, and whether the mask ends within the text there."""
    count = max(0, len(words) - int(SPANS.min()) + 1)
    values = np.append(words, np.zeros(SPANS.max(), np.int64)).view(np.uint64)
    seeds = np.zeros((len(MASKS), count), np.uint64)
    for number, mask in enumerate(MASKS):
        for at in mask:
            seeds[number] = (seeds[number] + values[at:at + count]) * np.uint64(0x9E3779B97F4A7C15 + 2 * number)
            seeds[number] ^= seeds[number] >> np.uint64(29)
    return seeds.view(np.int64), np.arange(count) + SPANS[:, None] <= len(words)


def seeded(texts: DataFrame, key: str, passes: np.ndarray | None) -> DataFrame:
    """Stretches of words that hold seeds, with these seeds and their positions.

    Without a filter, each text is one stretch with all its seeds. With one,
    only seeds that pass count, and a stretch reaches MIN_WORDS beyond them.
    """
    schema = to_arrow_schema(StructType.fromDDL(SEEDED))
    shared = texts.sparkSession.sparkContext.broadcast(passes)

    def stretches(words: np.ndarray) -> Iterator[tuple]:
        (seeds, inside), known = seeds_of(words), shared.value
        if known is None:
            masks, at = np.nonzero(inside & (len(words) >= SHORTEST))
            edges = np.array([0, len(at)])
        else:
            bits = seeds.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            found = known[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1
            at, masks = np.nonzero((found & inside).T)
            edges = np.flatnonzero(np.diff(at, prepend=-10 ** 9, append=2 ** 40) > 2 * MIN_WORDS)
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            first = 0 if known is None else max(0, int(at[a]) - MIN_WORDS)
            last = len(words) if known is None else int(at[b - 1]) + int(SPANS.max()) + MIN_WORDS
            yield first, words[first:last], [
                {"seed": seed, "at": where} for seed, where in zip(seeds[masks[a:b], at[a:b]].tolist(), at[a:b].tolist())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [(doc_id, *stretch) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for stretch in stretches(hashes.of(text.as_py().decode()))]
            if rows:
                yield emit([list(column) for column in zip(*rows)], schema)

    return texts.select(F.col(key).cast("long"), text_bytes().alias("_text")).mapInArrow(run, SEEDED)


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap over the top bits of all seeds, built by Spark in parts of 4 KB."""
    top = F.shiftrightunsigned("seed", 64 - FILTER_BITS) + 1
    parts = seeds.groupBy(F.bitmap_bucket_number(top).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(top)).alias("bits")).collect()
    bitmap = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for part in parts:
        start = (part["part"] - 1) * len(part["bits"])
        bitmap[start:start + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)
    return bitmap


def best_overlap(left: np.ndarray, right: np.ndarray, least: int) -> tuple[int, int, int]:
    """(start, words, equal words) of the longest stretch with at least MIN_EQUAL equal words.

    The two arrays are aligned. Without a stretch of ``least`` words the result is (0, 0, 0).
    """
    equal = np.concatenate([[0], np.cumsum(left == right)])
    # A stretch passes if this sum does not fall over it; five times the sum keeps it whole.
    balance = 5 * equal - round(5 * MIN_EQUAL) * np.arange(len(equal))
    lowest = np.minimum.accumulate(balance)
    best = (0, 0, 0)
    for end in range(least, len(equal)):
        start = int(np.searchsorted(-lowest, -balance[end]))
        if end - start >= max(least, best[1] + 1):
            best = start, end - start, int(equal[end] - equal[start])
    return best


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word, n_words and n_equal for each benchmark item a document repeats.

    A document repeats an item if 13 or more words in a row, or the whole of a
    shorter item, are equal in at least 80% of places. Items of fewer than 10
    words are too short to tell from ordinary language and are not searched.
    Case and punctuation do not count. The longest overlap of each pair is
    returned; clean documents and null or empty texts have no row.
    """
    items = stored(seeded(benchmark, "item_id", None), "benchmark-seeds")
    entries = items.select(F.col("doc_id").alias("item_id"), F.explode("hits").alias("hit")).select(
        "item_id", F.col("hit.seed").alias("seed"), F.col("hit.at").alias("item_at"))
    found = stored(seeded(docs, "doc_id", seed_filter(entries)).withColumn(
        "stretch", F.monotonically_increasing_id()), "seed-hits")
    pairs = found.select("stretch", F.explode("hits").alias("hit")).select(
        "stretch", F.col("hit.seed").alias("seed"), F.col("hit.at").alias("at")).join(entries, "seed").select(
        "stretch", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    # Aligned parts of both: item word i stands at document word i + shift.
    start = F.greatest(F.col("first"), F.col("shift"))
    aligned = pairs.join(found.select("stretch", "doc_id", "first", "words"), "stretch").join(
        items.select(F.col("doc_id").alias("item_id"), F.col("words").alias("item")), "item_id").select(
        "doc_id", "item_id", start.alias("start"), F.size("item").alias("item_words"),
        F.slice("words", start - F.col("first") + 1, F.size("item")).alias("words"),
        F.slice("item", start - F.col("shift") + 1, F.size("words")).alias("item"))
    fields = "doc_id long, item_id long, first_word int, n_words int, n_equal int"
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, item_id, first, size, words, item in zip(*(c.to_pylist() for c in batch.columns)):
                shared = min(len(words), len(item))
                at, count, equal = best_overlap(np.array(words[:shared]), np.array(item[:shared]), min(size, MIN_WORDS))
                if count:
                    rows.append((doc_id, item_id, first + at, count, equal))
            if rows:
                yield emit([list(column) for column in zip(*rows)], schema)

    overlaps = aligned.mapInArrow(verify, fields)
    longest = F.max_by(F.struct("first_word", "n_words", "n_equal"), F.struct("n_words", "n_equal", -F.col("first_word")))
    return overlaps.groupBy("doc_id", "item_id").agg(longest.alias("best")).select("doc_id", "item_id", "best.*")
