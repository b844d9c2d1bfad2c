"""Near-duplicates by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most one bit
in one of their halves. Every fingerprint is therefore entered in a table under
each half, and looked up there under each half with none or one bit changed.
Whole distances are verified between those that meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from txrisk.llm.common import fold_case, per_text, stored
from txrisk.llm.components import component_roots

HASH_SEED = 42
HALF = 32


def fingerprint(text: bytes, words: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A bit is 1 if over half of the shingle hashes, repeats included, have it. A
    text shorter than a shingle counts as one; without words the result is 0.
    """
    found = fold_case(text)
    if not found:
        return 0
    parts = [found[i:len(found) - words + 1 + i] for i in range(words)] if len(found) > words else [[w] for w in found]
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, zip(*parts))], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int32) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def clusters(members: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """(smallest member, other member) for members that chains of close pairs connect.

    A member found is taken out at once, so a tight group of any size costs
    about one comparison per member, not one per pair.
    """
    left = np.sort(members)
    while len(left) > 1:
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= distance
            if near.any():
                frontier.extend(left[near])
                yield from ((int(root), int(member)) for member in left[near])
                left = left[~near]


def table_matches(distance: int):
    """Turns rows (key, fingerprint), sorted by key, into verified links (a, b)."""
    def links_of(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        own = np.where(keys >> HALF == 0, prints & 0xFFFFFFFF, prints >> HALF & 0xFFFFFFFF)
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        ends = np.append(starts[1:], len(keys))
        entered = np.add.reduceat(own == keys & 0xFFFFFFFF, starts)
        links = [link for a, b in zip(*(x[(ends - starts > 1) & (entered > 0)] for x in (starts, ends)))
                 for link in clusters(prints[a:b], distance)]
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for batch in batches:
            keys, prints = (column.to_numpy() for column in batch.columns)
            if not len(keys):
                continue
            cut = np.searchsorted(keys, keys[-1])
            if cut or (len(held[-1][0]) and held[-1][0][-1] != keys[-1]):
                held.append((keys[:cut], prints[:cut]))
                ready = [np.concatenate(x) for x in zip(*held)]
                if len(ready[0]):
                    yield links_of(*ready)
                held = []
            held.append((keys[cut:], prints[cut:]))
        ready = [np.concatenate(x) for x in zip(*held)]
        if len(ready[0]):
            yield links_of(*ready)

    return run


def close_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits (at most 3)."""
    if not 0 <= distance <= 3:
        raise ValueError("two tables with one changed bit find distances up to 3")
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", HALF).bitwiseOR(F.lit(1 << HALF))
    changes = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit).cast("long") for bit in range(HALF)))
    entries = prints.select("fingerprint", F.explode(F.array(low, high)).alias("key")).select(
        "fingerprint", "key", F.explode(changes).alias("change")).select(
        F.col("key").bitwiseXOR(F.col("change")).alias("key"), "fingerprint")
    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(
        table_matches(distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; component_id is the smallest doc_id that links reach. Null and empty
    texts share the fingerprint 0. Rows that repeat a doc_id get a row each. A
    null doc_id stays null and never names a component, unless no other can.
    """
    prints = stored(per_text(docs, ["doc_id"], lambda: lambda text: (fingerprint(text, words),),
                             "fingerprint long"), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    roots = component_roots(close_links(classes.select("fingerprint"), distance))
    joined = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(joined.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
