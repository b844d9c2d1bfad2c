"""Token ids in compact binary files: patched frame-of-reference blocks.

A file holds whole documents. Its ids are cut into blocks of 1024. A block
stores its minimum, the differences from it packed at a width that holds 90% of
them, and an exception list with the positions and high bits of the others. An
index of block starts lets a reader decode any range without the rest.

Layout, all little-endian: the magic number; counts of documents, ids and
blocks; document ids, a flag for each missing one, and token counts; per block
its minimum, width and number of exceptions; block starts; the blocks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.common import emit, stored, text_bytes
from txrisk.llm.tokens import END_ID, word_ids

MAGIC = b"TOKPFOR1"
BLOCK = 1024
PACKED_SHARE = 0.9
# Ids gathered before a file is written: 16 MB in memory.
IDS_PER_FILE = 4_000_000
FILES = "part int, sequence int, path string, n_ids long"
DOCUMENTS = "doc_id long, first long, n_tokens long, ids_crc32 long"


def pack_block(ids: np.ndarray) -> tuple[int, int, int, bytes]:
    """(minimum, width, exceptions, bytes) of at most BLOCK ids."""
    low = int(ids.min())
    rest = np.zeros(BLOCK, "<u4")
    rest[:len(ids)] = ids - np.uint32(low)
    width = int(np.partition(rest, int(BLOCK * PACKED_SHARE))[int(BLOCK * PACKED_SHARE)]).bit_length()
    bits = np.unpackbits(rest.view(np.uint8).reshape(BLOCK, 4), axis=1, bitorder="little")
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    at = np.flatnonzero(high)
    return low, width, len(at), (np.packbits(bits[:, :width], bitorder="little").tobytes()
                                 + at.astype("<u2").tobytes() + high[at].astype("<u4").tobytes())


def unpack_block(data: bytes, low: int, width: int, exceptions: int) -> np.ndarray:
    packed = BLOCK * width // 8
    bits = np.zeros((BLOCK, 32), np.uint8)
    if width:
        bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, packed),
                                        bitorder="little").reshape(BLOCK, width)
    values = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    at = np.frombuffer(data, "<u2", exceptions, packed)
    values[at] |= np.frombuffer(data, "<u4", exceptions, packed + 2 * exceptions) << np.uint32(width)
    return values + np.uint32(low)


def encode_file(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    blocks = [pack_block(ids[at:at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0] + [len(block[3]) for block in blocks])
    return b"".join([
        MAGIC, np.array([len(doc_ids), len(ids), len(blocks)], "<u8").tobytes(),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([d is None for d in doc_ids], np.uint8).tobytes(),
        np.array(lengths, "<u8").tobytes(),
        np.array([block[0] for block in blocks], "<u4").tobytes(),
        np.array([block[1] for block in blocks], np.uint8).tobytes(),
        np.array([block[2] for block in blocks], "<u2").tobytes(),
        starts.astype("<u8").tobytes(), *(block[3] for block in blocks)])


class TokenFile:
    """Reads one encoded file; ``ids`` decodes only the blocks a range touches."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.data, self.at = data, 8
        n_docs, self.n_ids, n_blocks = map(int, self.take("<u8", 3))
        doc_ids, missing = self.take("<i8", n_docs), self.take("u1", n_docs)
        self.doc_ids = [None if gone else int(d) for d, gone in zip(doc_ids, missing)]
        self.lengths = self.take("<u8", n_docs).astype(np.int64)
        self.lows, self.widths = self.take("<u4", n_blocks), self.take("u1", n_blocks)
        self.exceptions, self.starts = self.take("<u2", n_blocks), self.take("<u8", n_blocks + 1)

    def take(self, kind: str, count: int) -> np.ndarray:
        values = np.frombuffer(self.data, kind, count, self.at)
        self.at += values.nbytes
        return values

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Token ids start to stop (exclusive) of the file."""
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK
        blocks = [unpack_block(self.data[self.at + int(self.starts[b]):self.at + int(self.starts[b + 1])],
                               int(self.lows[b]), int(self.widths[b]), int(self.exceptions[b]))
                  for b in range(first, last + 1)]
        return np.concatenate(blocks)[start - first * BLOCK:stop - first * BLOCK]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write every document's ids, each followed by the end id, in ascending doc_id order.

    Returns the written files in order (part, sequence, path, n_ids). A retried
    task writes files under new names, and only those of the attempt that Spark
    accepted are listed. Documents without an id come first, a null text is
    empty and holds the end id only, and rows that share a doc_id stay together
    in any order. ``folder`` is a path or URI that all executors can write to.
    """
    schema = to_arrow_schema(StructType.fromDDL(FILES))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, words = TaskContext.get().partitionId(), word_ids(tokenizer)
        store, root = fs.FileSystem.from_uri(folder)
        end = np.array([END_ID], "<u4").tobytes()
        doc_ids, texts, size, sequence = [], [], 0, 0

        def flush():
            name = f"{root}/tokens-{part:06d}-{sequence:06d}-{uuid.uuid4().hex[:8]}.bin"
            ids = np.frombuffer(b"".join(texts), "<u4")
            with store.open_output_stream(name) as out:
                out.write(encode_file(doc_ids, [len(t) // 4 for t in texts], ids))
            return emit([[part], [sequence], [name], [len(ids)]], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(words.encode(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= IDS_PER_FILE:
                    yield flush()
                    doc_ids, texts, size, sequence = [], [], 0, sequence + 1
        if doc_ids:
            yield flush()

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    ordered = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("_text")
                          ).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the listed files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. The offsets of the
    files come from one row per file, of up to four million ids each.
    """
    schema = to_arrow_schema(StructType.fromDDL(DOCUMENTS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                with store.open_input_file(path) as source:
                    file = TokenFile(source.read())
                ids = file.ids(0, file.n_ids)
                ends = np.cumsum(file.lengths)
                firsts = ends - file.lengths
                yield emit([file.doc_ids, firsts + start, file.lengths,
                            [zlib.crc32(ids[a:b]) for a, b in zip(firsts, ends)]], schema)

    before = Window.orderBy("part", "sequence").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    spread = files.sparkSession.sparkContext.defaultParallelism * 4
    return placed.repartition(spread).mapInArrow(read, DOCUMENTS).withColumnRenamed("first", "start")
