"""Ranked search for the words of given items, exact and without scoring most documents.

Documents are indexed in blocks. A block has a posting list for each searched
term: the documents that hold it, in order, with what the term adds to their
score. A sparse table over the lists answers what the largest such addition is
in any interval of documents. Its sum over an item's terms bounds every score in
the interval, so the most promising interval is split first, at the document with
the largest single addition, and intervals below the best found are never opened.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from txrisk.llm.common import per_text, stored

# Items searched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 10_000
BLOCK_BITS = 14
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 1 << BLOCK_BITS, 1 << 19
# Intervals that are split together.
SPLITS = 48
# ASCII letters and digits and every byte beyond ASCII belong to terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(TERM_BYTES).split()


class ImpactIndex:
    """Posting lists of one block with a sparse table of their range maxima.

    ``owners``, ``terms`` and ``impacts`` describe the postings; documents are
    numbered from 0 in the order in which ties are ranked.
    """

    def __init__(self, owners: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        keys = terms.astype(np.int64) << BLOCK_BITS | owners
        order = keys.argsort()
        self.keys, self.impacts = keys[order], impacts[order]
        # The largest value names the largest impact and, among equals, the first document.
        level = self.impacts << BLOCK_BITS | (BLOCK_DOCUMENTS - 1 - owners[order])
        levels, longest = [level], np.bincount(terms).max(initial=1)
        while 2 << len(levels) - 1 <= longest:
            half = 1 << len(levels) - 1
            level = level.copy()
            np.maximum(level[:-half], level[half:], out=level[:-half])
            levels.append(level)
        self.maxima = np.stack(levels)
        self.logs = np.frexp(np.arange(longest + 1))[1] - 1

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The largest (impact, document) among the postings from ``start`` to ``end``; 0 if there are none."""
        size = end - start
        level = self.logs[size]
        held = size > 0
        level[~held] = 0
        last = np.where(held, end - (1 << level), 0)
        first = np.where(held, start, 0)
        return np.where(held, np.maximum(self.maxima[level, first], self.maxima[level, last]), 0)

    def best(self, terms: np.ndarray, count: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the best ``count``, ties to the first.

        Documents without a term are left out, and those that score below ``floor`` may be.
        """
        lists = terms.astype(np.int64) << BLOCK_BITS
        start, end = (np.searchsorted(self.keys, lists + edge)[None] for edge in (0, BLOCK_DOCUMENTS))
        used = (end > start)[0]
        lists, start, end = lists[used], start[:, used], end[:, used]
        first, documents, scores = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        peaks = self.largest(start, end)
        bounds = (peaks >> BLOCK_BITS).sum(axis=1)
        floor, last = max(floor, 1), BLOCK_DOCUMENTS
        while True:
            # An interval that can only tie must lie before the last document kept.
            open_ = (bounds > floor) | ((bounds == floor) & (first < last))
            if not open_.any():
                return documents, scores
            first, start, end, peaks, bounds = first[open_], start[open_], end[open_], peaks[open_], bounds[open_]
            now = np.argpartition(-bounds, SPLITS)[:SPLITS] if len(bounds) > SPLITS else np.arange(len(bounds))
            at = BLOCK_DOCUMENTS - 1 - (peaks[now].max(axis=1) & (BLOCK_DOCUMENTS - 1))
            wanted = lists + at[:, None]
            place = np.searchsorted(self.keys, wanted)
            here = (place < end[now]) & (self.keys[np.minimum(place, len(self.keys) - 1)] == wanted)
            score = np.where(here, self.impacts[np.minimum(place, len(self.keys) - 1)], 0).sum(axis=1)
            documents, scores = np.append(documents, at), np.append(scores, score)
            kept = np.lexsort((documents, -scores))[:count]
            documents, scores = documents[kept], scores[kept]
            if len(scores) == count and scores[-1] >= floor:
                floor, last = scores[-1], documents[-1]
            rest = np.ones(len(bounds), bool)
            rest[now] = False
            halves = np.concatenate([start[now], place + here]), np.concatenate([place, end[now]])
            peak = self.largest(*halves)
            first = np.concatenate([first[rest], first[now], at + 1])
            start, end = np.concatenate([start[rest], halves[0]]), np.concatenate([end[rest], halves[1]])
            peaks = np.concatenate([peaks[rest], peak])
            bounds = np.concatenate([bounds[rest], (peak >> BLOCK_BITS).sum(axis=1)])


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, its number of terms, and number and count of each searched term in it."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def make():
        numbers = shared.value

        def count(text: bytes) -> tuple[int, list[int], list[int]]:
            found = terms_of(text)
            searched = Counter(map(numbers.get, found))
            searched.pop(None, None)
            return len(found), list(searched), list(searched.values())

        return count

    return per_text(docs, ["doc_id"], make, "n long, terms array<int>, counts array<int>")


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of bounded numbers of documents and postings."""
    held, rows, postings = [], 0, 0
    for batch in batches:
        sizes = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy())
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            fits = int(np.searchsorted(sizes, before + BLOCK_POSTINGS - postings, side="right")) - at
            take = min(fits, BLOCK_DOCUMENTS - rows, batch.num_rows - at)
            if take < 1 and held:
                yield pa.Table.from_batches(held)
                held, rows, postings = [], 0, 0
                continue
            take = max(take, 1)
            held.append(batch.slice(at, take))
            rows, postings, at = rows + take, postings + int(sizes[at + take - 1] - before), at + take
    if held:
        yield pa.Table.from_batches(held)


def search_pass(docs: DataFrame, items: list, id_field: StructField, count: int) -> DataFrame:
    """The best documents of each task for the given rows of (item_id, texts)."""
    spark = docs.sparkSession
    words = [set().union(*(terms_of(text.encode()) for text in item["texts"])) for item in items]
    numbers = {word: i for i, word in enumerate(sorted(set().union(*words)))}
    counted = stored(term_counts(docs, numbers), "term-counts").where("n > 0")
    total = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    holding = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = np.zeros(len(numbers) + 1, np.int64)
    for term, held in holding.items():
        weights[term] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * held + 1)))
    searched = [np.array(sorted(number for word in found if weights[number := numbers[word]] > 0), np.int64)
                for found in words]
    n_documents, n_terms = total["documents"], total["terms"]
    number, score = StructType.fromDDL("item int, score long").fields
    fields = StructType([number, docs.schema["doc_id"], score])
    schema = to_arrow_schema(fields)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {}
        for block in blocks_of(batches):
            block = block.take(pc.sort_indices(block.column("doc_id"), null_placement="at_start")).combine_chunks()
            owners = np.repeat(np.arange(block.num_rows), pc.list_value_length(block.column("terms")).to_numpy())
            terms, counts = (pc.list_flatten(block.column(name)).to_numpy().astype(np.int64)
                             for name in ("terms", "counts"))
            length = 50 + 50 * block.column("n").to_numpy() * n_documents // n_terms
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[owners]))
            if not len(terms):
                continue
            index, ids = ImpactIndex(owners, terms, impacts), block.column("doc_id")
            for item, wanted in enumerate(searched):
                before = best.get(item, [])
                found, scores = index.best(wanted, count, before[-1][0] if len(before) == count else 0)
                if len(found):
                    more = zip(scores.tolist(), ids.take(pa.array(found)).to_pylist())
                    best[item] = sorted([*before, *more], key=lambda row: (-row[0], row[1] is not None, row[1]))[:count]
        rows = [(item, doc_id, score) for item, found in best.items() for score, doc_id in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
                                             schema=schema)

    ids = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], StructType(
        [number, StructField("item_id", id_field.dataType)]))
    return counted.mapInArrow(search, fields).join(F.broadcast(ids), "item").select("item_id", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of each item's ``count`` best documents with a score above 0.

    Scores are integers: a term counts more the fewer documents hold it, the more
    often it occurs and the shorter the document is. Equal scores are ranked by
    doc_id, missing ones first. Texts that are null or have no term are never
    found, and items without terms find nothing. Rows of ``items`` that share an
    item_id are one item with the terms of all. Rows of ``docs`` that share a
    doc_id are documents of their own.
    """
    grouped = items.where("text IS NOT NULL").groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    passes = -(-grouped.count() // ITEMS_PER_PASS)
    if not passes:
        no_item = F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id")
        return docs.select(no_item, F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score")).limit(0)
    turn = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = reduce(DataFrame.unionByName, (
        search_pass(docs, grouped.where(turn == i).collect(), items.schema["item_id"], count) for i in range(passes)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "item_id", "rank", "doc_id", "score")
