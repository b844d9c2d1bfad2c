"""Log-probabilities of whole documents from corpus counts and a recurrent model.

Word counts over the whole training part give a unigram score, and the
frequencies of the rare words that the recurrent model keeps in one class.
Counts of the most frequent words travel to every task in an array of fixed
size; the others are joined. The recurrent model learns from every text of the
training part: tasks train copies of it side by side, which are averaged
between rounds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from txrisk.llm.common import emit, fold_case, stored, text_bytes
from txrisk.llm.recurrent import RARE, WORDS, GatedModel, model_of

# Frequent words whose counts every task holds, 16 bytes each.
SHARED_WORDS = 200_000
# Shares of the training texts, after each of which the copies of the recurrent model are averaged.
ROUNDS = 4
# Words that a copy is trained on at a time, and parameters that are averaged in one row.
WORDS_PER_FIT = 1_000_000
PIECE = 8192
SMOOTHING = 0.1
# Words held by a task at a time.
WORDS_AT_ONCE = 3_000_000
CACHED_WORDS = 800_000
END = b"\n"  # no word holds white space, so this cannot be one
PARTS = ("doc_id long, held_out boolean, n_tokens long, n_shared long, shared_logs double, n_rare long, "
         "rare_logs double, model_log double, others array<long>")


def word_key(word: bytes) -> int:
    """A negative 63-bit hash that stands for a word."""
    return (xxh64_intdigest(word) >> 1) - (1 << 63)


class WordNumbers(dict):
    """The rank of each shared word, and the key of any other."""

    def __init__(self, keys: np.ndarray):
        super().__init__()
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]

    def __missing__(self, word: bytes) -> int:
        key = word_key(word)
        at = int(np.searchsorted(self.keys, key))
        self[word] = value = int(self.ranks[at]) if at < len(self.keys) and self.keys[at] == key else key
        return value

    def of(self, text: bytes) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        words = fold_case(text) + [END]
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, words as keys, with one end per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted():
            return pa.RecordBatch.from_pydict({
                "word": pa.array(map(word_key, counts), pa.int64()), "n": pa.array(counts.values(), pa.int64())})

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(fold_case(text.as_py()))
                counts[END] += 1
                if len(counts) > CACHED_WORDS:
                    yield counted()
                    counts = Counter()
        yield counted()

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def trained_copies(texts: DataFrame, keys: np.ndarray, model: GatedModel) -> DataFrame:
    """(piece, words, data): the parameters of a copy of the model for each partition, trained on its texts."""
    given = texts.sparkSession.sparkContext.broadcast((keys, model.flat()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_keys, flat = given.value
        numbers, copy = WordNumbers(known_keys), model_of(flat)
        held, size, trained = [], 0, 0
        for batch in batches:
            for text in batch.column(0):
                words = numbers.of(text.as_py())
                held.append(np.where(words < 0, RARE, words))
                size += len(words)
                if size >= WORDS_PER_FIT:
                    copy.train(held)
                    held, size, trained = [], 0, trained + size
        if held:
            copy.train(held)
        if trained + size:
            flat = copy.flat()
            pieces = [flat[at:at + PIECE].tobytes() for at in range(0, len(flat), PIECE)]
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array(range(len(pieces)), pa.int32()), "words": pa.array([trained + size] * len(pieces), pa.int64()),
                "data": pieces})

    return texts.mapInArrow(run, "piece int, words long, data binary")


def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(piece, data) with the mean of each piece, weighted by the words behind it."""
    sums: dict = {}
    for batch in batches:
        for piece, words, data in zip(*(column.to_pylist() for column in batch.columns)):
            total, count = sums.get(piece, (0.0, 0))
            sums[piece] = total + words * np.frombuffer(data, np.float32).astype(np.float64), count + words
    yield pa.RecordBatch.from_pydict({
        "piece": pa.array(sums, pa.int32()),
        "data": pa.array([(total / count).astype(np.float32).tobytes() for total, count in sums.values()], pa.binary())})


def trained_model(texts: DataFrame, keys: np.ndarray, counts: np.ndarray, total: int) -> GatedModel:
    """A model fitted to all texts (draw, text), each read in the round that its draw falls to."""
    model = GatedModel(counts[:WORDS], total - counts[:WORDS].sum())
    for number in range(ROUNDS):
        share = texts.where(F.pmod("draw", F.lit(ROUNDS)) == number).select("_text")
        pieces = trained_copies(share, keys[:WORDS], model).repartition("piece").mapInArrow(
            averaged, "piece int, data binary").collect()
        if pieces:
            model = model_of(np.concatenate([np.frombuffer(data, np.float32) for _, data in sorted(pieces)]))
    return model


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every document by a model of those that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those seen
    in training), train_tokens, base_score (smoothed unigram) and score (the
    recurrent model), both log10 of the whole text's probability. All unseen
    words count as one outcome. A null or empty text is just its end. Every
    input row gives one row; without training documents all words are unseen.
    """
    texts = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), text_bytes().alias("_text"))
    vocabulary = stored(count_words(texts.where("NOT held_out").select("_text")), "word-counts")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # Written first, so that tasks choose the top words and not the driver.
    shared = stored(vocabulary.orderBy(F.desc("n"), "word").limit(SHARED_WORDS), "top-words").toPandas().sort_values(
        ["n", "word"], ascending=[False, True])
    keys, counts = shared["word"].to_numpy(np.int64), shared["n"].to_numpy(np.int64)
    training = texts.where("NOT held_out").select(F.xxhash64("doc_id", "_text").alias("draw"), "_text")
    model = trained_model(training, keys, counts, total)
    given = docs.sparkSession.sparkContext.broadcast((keys, np.log10(counts + SMOOTHING), model))
    schema = to_arrow_schema(StructType.fromDDL(PARTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_keys, logs, trained = given.value
        numbers = WordNumbers(known_keys)

        def summed(row: tuple, model_log: float) -> tuple:
            doc_id, held, words = row
            seen = words[words >= 0]
            return (doc_id, held, len(words), len(seen), logs[seen].sum(), len(words) - int((seen < WORDS).sum()),
                    logs[seen[seen >= WORDS]].sum(), model_log, words[words < 0])

        def scored(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            modelled = trained.score([np.where((w < 0) | (w >= WORDS), RARE, w) for _, _, w in rows]) / np.log(10)
            for at in range(0, len(rows), 1000):
                yield emit([list(column) for column in zip(*map(summed, rows[at:at + 1000], modelled[at:at + 1000]))], schema)

        rows, size = [], 0
        for batch in batches:
            for doc_id, held, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                rows.append((doc_id, held, numbers.of(text.as_py())))
                size += len(rows[-1][2])
                if size > WORDS_AT_ONCE:
                    yield from scored(rows)
                    rows, size = [], 0
        if rows:
            yield from scored(rows)

    parts = stored(texts.mapInArrow(run, PARTS).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    others = parts.select("row", F.explode("others").alias("word")).join(vocabulary, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_joined"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("joined_logs"))
    # Smoothed totals: of all words, and of those in the rare class.
    rest = int(total - counts[:WORDS].sum()) + SMOOTHING * (distinct - len(counts[:WORDS]) + 1)
    joined = F.coalesce("joined_logs", F.lit(0.0))
    return parts.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_shared") + F.coalesce("n_joined", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("shared_logs") + joined - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1)))
         ).alias("base_score"),
        (F.col("model_log") + F.col("rare_logs") + joined - F.col("n_rare") * float(np.log10(rest))).alias("score"))
