"""Shards of nearly equal size that keep equal texts together.

Groups are scheduled by longest processing time: sorted by size, each goes to
the least loaded place, kept in a heap. A single heap over all groups would be
one task, so it runs twice: in each of many slices of the groups it fills as
many bundles as there are shards, and then it deals all bundles to the shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.common import emit, positions, stored

BUNDLED = "text_key binary, slice int, bundle int, group_size long"


def least_loaded(places: int) -> Iterator:
    """A coroutine that takes sizes, largest first, and answers with the place of each."""
    heap = [(0, place) for place in range(places)]
    size = yield
    while True:
        load, place = heap[0]
        heapq.heapreplace(heap, (load + size, place))
        size = yield place


def balanced_shards(docs: DataFrame, shards: int = 16, slices: int = 512) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    size is the UTF-8 length of the text plus 1. Documents with equal texts
    share a shard; null and empty texts count as equal. slot is the position in
    the shard, without gaps from 0. Rows with a repeated or null doc_id are
    documents of their own. The driver sees one number per bundle, at most
    ``shards * slices`` of them, and a task's heap holds ``shards`` entries.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text.cast("binary"))).alias("text_key")), "text-sizes")
    schema = to_arrow_schema(StructType.fromDDL(BUNDLED))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place = None, None
        for batch in batches:
            keys, parts, sizes = (column.to_pylist() for column in batch.columns)
            places = []
            for part, size in zip(parts, sizes):
                if part != current:
                    current, place = part, least_loaded(shards)
                    next(place)
                places.append(place.send(size))
            yield emit([keys, parts, places, sizes], schema)

    groups = slim.groupBy("text_key").agg(F.sum("size").alias("group_size")).select(
        "text_key", F.pmod(F.xxhash64("text_key"), F.lit(slices)).cast("int").alias("slice"), "group_size")
    bundled = stored(groups.repartition("slice").sortWithinPartitions("slice", F.desc("group_size"), "text_key")
                     .mapInArrow(bundle, BUNDLED), "text-bundles")
    place = least_loaded(shards)
    next(place)
    loads = bundled.groupBy("slice", "bundle").agg(F.sum("group_size").alias("load")).collect()
    dealt = [(row["slice"], row["bundle"], place.send(row["load"]))
             for row in sorted(loads, key=lambda r: (-r["load"], r["slice"], r["bundle"]))]
    where = docs.sparkSession.createDataFrame(dealt, "slice int, bundle int, shard int")
    placed = slim.join(bundled.join(F.broadcast(where), ["slice", "bundle"]).select("text_key", "shard"), "text_key")
    return positions(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long"))
