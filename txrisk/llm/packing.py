"""Packing documents into token sequences with a grouping genetic algorithm.

A chromosome is a whole packing and its genes are full sequences. Crossover
injects well-filled sequences of one parent into the other, drops the ones that
would hold a piece twice, and puts displaced pieces where they fit best.
Pieces are dealt into blocks, several islands evolve packings of each block in
tasks of their own, and between epochs each island sends its elite to the next.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.common import emit, stored, text_bytes
from txrisk.llm.tokens import END_ID, word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, key long"
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 6, 6
# Sequences' worth of tokens in a block.
BLOCK_SEQUENCES = 256


def cut_documents(docs: DataFrame, capacity: int, tokenizer: str) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of ``capacity`` only where longer."""
    schema = to_arrow_schema(StructType.fromDDL(PIECES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, key = word_ids(tokenizer), TaskContext.get().partitionId() << 33
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(words.encode(text.as_py()) + end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), key))
                    key += 1
            yield emit([list(column) for column in zip(*rows)] or [[]] * len(schema), schema)

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("_text")).mapInArrow(run, PIECES)


class Packings:
    """Packings of pieces with given lengths: lists of sequences, each a list of piece numbers."""

    def __init__(self, lengths: list[int], capacity: int, seed: list[int]):
        self.lengths, self.capacity = lengths, capacity
        self.random = np.random.default_rng(seed)
        self.fewest = -(-sum(self.lengths) // capacity)

    def room(self, sequence: list[int]) -> int:
        return self.capacity - sum(self.lengths[i] for i in sequence)

    def best_fit(self, sequences: list[list[int]], pieces: list[int]) -> list[list[int]]:
        """Put each piece, longest first, into the fullest sequence that still has room for it."""
        rooms = sorted((self.room(sequence), number) for number, sequence in enumerate(sequences))
        for piece in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            at = bisect.bisect_left(rooms, (self.lengths[piece], -1))
            if at == len(rooms):
                room, number = self.capacity, len(sequences)
                sequences.append([])
            else:
                room, number = rooms.pop(at)
            sequences[number].append(piece)
            bisect.insort(rooms, (room - self.lengths[piece], number))
        return sequences

    def fitness(self, packing: list[list[int]]) -> float:
        """The mean squared share that is filled; for equal counts, uneven filling is better."""
        return sum((1 - self.room(s) / self.capacity) ** 2 for s in packing) / max(1, len(packing))

    def first(self) -> list[list[int]]:
        """Best fit around a few random sequences, so that packings differ."""
        order = self.random.permutation(len(self.lengths)).tolist()
        some = len(order) // 8
        return self.best_fit(self.best_fit([], order[:some]), order[some:])

    def cross(self, giver: list[list[int]], taker: list[list[int]]) -> list[list[int]]:
        full = sorted(giver, key=self.room)[:max(1, len(giver) // 2)]
        injected = [list(s) for s in full if self.random.random() < 0.5] or [list(full[0])]
        moved = {piece for sequence in injected for piece in sequence}
        kept = [list(s) for s in taker if moved.isdisjoint(s)]
        placed = moved.union(*kept)
        return self.best_fit(injected + kept, [i for i in range(len(self.lengths)) if i not in placed])

    def evolve(self, elites: list[list[list[int]]]) -> list[list[int]]:
        """The best packing found; ends early at the least count that any packing can have."""
        population = elites or [self.best_fit([], list(range(len(self.lengths))))]
        best = max(population, key=self.fitness)
        if len(best) <= self.fewest:
            return best
        population += [self.first() for _ in range(POPULATION - len(population))]
        for _ in range(GENERATIONS):
            population.sort(key=self.fitness, reverse=True)
            if len(population[0]) <= self.fewest:
                break
            parents = population[:POPULATION // 2]
            population = parents + [self.cross(*(parents[i] for i in self.random.permutation(len(parents))[:2]))
                                    for _ in range(POPULATION - len(parents))]
        return max(population, key=self.fitness)


def packed_numbers(packing: list[list[int]], pieces: int) -> list[int]:
    numbers = [0] * pieces
    for number, sequence in enumerate(packing):
        for piece in sequence:
            numbers[piece] = number
    return numbers


def packing_of(numbers: list[int]) -> list[list[int]]:
    packing: list[list[int]] = [[] for _ in range(max(numbers) + 1)]
    for piece, number in enumerate(numbers):
        packing[number].append(piece)
    return packing


def evolve_blocks(pieces: DataFrame, capacity: int, level: int) -> DataFrame:
    """(key, length, block, sequence_id) for every piece."""
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    blocks = -(-tokens // (capacity * BLOCK_SEQUENCES))
    islands = pieces.groupBy(F.pmod(F.xxhash64("key", F.lit(level)), F.lit(max(1, blocks))).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("key", "length"))).alias("items")).select(
        "block", "items", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.array().cast("array<array<int>>").alias("elites"))
    fields = "block long, items array<struct<key:long,length:long>>, island int, elite array<int>"
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(batch.num_rows):
                    block, items, island, elites = (column[at].as_py() for column in batch.columns)
                    lengths = [item["length"] for item in items]
                    search = Packings(lengths, capacity, [block, island, number, level])
                    best = search.evolve([packing_of(elite) for elite in elites])
                    yield emit([[block], [items], [island], [packed_numbers(best, len(items))]], schema)
        return run

    for number in range(EPOCHS):
        evolved = stored(islands.repartition("block", "island").mapInArrow(epoch(number), fields), "packings")
        sent = evolved.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                              F.col("elite").alias("guest"))
        islands = evolved.join(sent, ["block", "island"]).select(
            "block", "items", "island", F.array("elite", "guest").alias("elites"))
    fewest = F.min_by("elite", F.struct(F.array_max("elite"), "island"))
    best = evolved.groupBy("block").agg(F.first("items").alias("items"), fewest.alias("elite"))
    return best.select("block", F.explode(F.arrays_zip("items", "elite")).alias("at")).select(
        F.col("at.items.key").alias("key"), F.col("at.items.length").alias("length"), "block",
        (F.lit(level << 56) + F.shiftleft("block", 20) + F.col("at.elite")).alias("sequence_id"))


def pack_documents(docs: DataFrame, capacity: int, tokenizer: str) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    The least filled sequence of every block is opened again, and its pieces
    are packed with those of the other blocks, until one block is left. A null
    or empty text is one piece with the end id; each row of the input is a
    document of its own, whatever its doc_id.
    """
    pieces = stored(cut_documents(docs, capacity, tokenizer), "pieces")
    waiting, settled, level = pieces.where(F.col("length") < capacity).select("key", "length"), [], 0
    whole = pieces.where(F.col("length") == capacity).select(
        "key", "length", (-1 - F.col("key")).alias("sequence_id"))
    while True:
        packed = stored(evolve_blocks(waiting, capacity, level), "packed")
        fills = packed.groupBy("block", "sequence_id").agg(F.sum("length").alias("fill"))
        emptiest = fills.groupBy("block").agg(F.min_by("sequence_id", F.struct("fill", "sequence_id")).alias("sequence_id")).select("sequence_id")
        if emptiest.count() <= 1:
            settled.append(packed.drop("block"))
            break
        settled.append(packed.join(emptiest, "sequence_id", "left_anti").select("key", "length", "sequence_id"))
        waiting, level = packed.join(emptiest, "sequence_id", "left_semi").select("key", "length"), level + 1
    places = reduce(DataFrame.unionByName, settled, whole)
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "key")
    placed = places.select("key", "sequence_id", F.coalesce(
        F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    return pieces.join(placed, "key").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
