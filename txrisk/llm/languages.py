"""The language of texts, by one character model per language.

Each model is an interpolated Kneser-Ney model over four characters, kept in
sorted arrays of hashes. A text is in the language whose model needs the fewest
bits per character. How sure that is, and when a text is unlike all that was
learned, is calibrated on labelled texts that the models did not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.common import ROWS_PER_BATCH, emit, stored

ORDER = 4
UNKNOWN = "und"
# Characters worked on at once; longer texts are read in turns.
SLICE = 1 << 19
# Sequences that all models together may hold; the rarest are left out beyond it.
MODEL_SEQUENCES = 4_000_000
# One labelled text in so many calibrates and is not counted.
CALIBRATION_FOLDS = 10
# Of a language's own texts, this share is accepted.
ACCEPTED = 0.999
# A score is exp(-power * log(likelihood ratio)); characters are no independent evidence.
POWERS = [2.0 ** -k for k in range(12)]


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point the low 16 bits of its lower-case letter, or 0 if it is no letter."""
    codes = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        if chr(point).isalpha():
            codes[point] = (ord(chr(point).lower()[0]) & 0xFFFF) or 1
    return codes


def letters_of(text: str) -> np.ndarray:
    """The letters of a text as codes; whatever lies between words is one 0."""
    codes = letter_codes()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    return codes[(codes > 0) | np.append(False, codes[:-1] > 0)]


def sequences(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, hash) of every character with the three before it, in slices.

    The hash holds the four codes side by side. Texts without letters have none.
    """
    padded = [np.concatenate([np.zeros(ORDER - 1, np.uint16), found, np.zeros(1, np.uint16)])
              if len(found := letters_of(text or "")) and found.any() else found[:0] for text in texts]
    codes, sizes = np.concatenate(padded), np.array([len(p) for p in padded])
    ends = np.cumsum(sizes)
    for first in range(ORDER - 1, len(codes), SLICE):
        part = codes[first - ORDER + 1:first + SLICE].astype(np.uint64)
        hashes = part[ORDER - 1:].copy()
        for back in range(1, ORDER):
            hashes |= part[ORDER - 1 - back:len(part) - back] << np.uint64(16 * back)
        place = np.arange(first, first + len(hashes))
        owner = np.searchsorted(ends, place, side="right")
        inside = place - (ends - sizes)[owner] >= ORDER - 1
        yield owner[inside], hashes[inside]


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language.

    Each level has the sorted hashes of its sequences with their log
    probability, and the sorted contexts with the log weight of the level below.
    Below the longest sequences, counts are numbers of different characters
    before a sequence.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = hashes.argsort()
        hashes, counts = hashes[order], counts[order]
        raw = []
        for size in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, context = np.unique(hashes >> np.uint64(16), return_inverse=True)
            total = np.bincount(context, counts)
            raw.append((hashes, (counts - discount) / total[context], contexts,
                        discount * np.bincount(context) / total, context))
            hashes, counts = np.unique(self.shorter(hashes, size), return_counts=True)
        self.levels: list[tuple[np.ndarray, ...]] = []
        shorter, below = np.zeros(1, np.uint64), np.array([2.0 ** -16])
        for size, (hashes, share, contexts, weight, context) in enumerate(reversed(raw), 1):
            chance = share + weight[context] * below[np.searchsorted(shorter, self.shorter(hashes, size))]
            self.levels.append((hashes, np.log(chance), contexts, np.log(weight)))
            shorter, below = hashes, chance

    @staticmethod
    def shorter(hashes: np.ndarray, size: int) -> np.ndarray:
        """Sequences of ``size`` characters without their first."""
        return hashes & np.uint64((1 << 16 * (size - 1)) - 1)

    def log_probability(self, hashes: np.ndarray, size: int = ORDER) -> np.ndarray:
        if not size:
            return np.full(len(hashes), -16 * np.log(2))
        known, logs, contexts, weights = self.levels[size - 1]
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        result, missing = logs[at], known[at] != hashes
        if missing.any():
            rest = hashes[missing]
            before = rest >> np.uint64(16)
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            result[missing] = np.where(contexts[at] == before, weights[at], 0) + self.log_probability(
                self.shorter(rest, size), size - 1)
        return result


def sequence_counts(docs: DataFrame) -> DataFrame:
    """(lang, sequence, n) over all texts; equal sequences are added up before any shuffle."""
    fields = "lang string, sequence long, n long"
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                texts: dict[str, list[str]] = {}
                for lang, text in zip(*(column.to_pylist() for column in batch.slice(at, ROWS_PER_BATCH).columns)):
                    texts.setdefault(lang, []).append(text)
                for lang, group in texts.items():
                    for _, hashes in sequences(group):
                        found, n = np.unique(hashes, return_counts=True)
                        yield emit([[lang] * len(found), found.view(np.int64), n], schema)

    return docs.select("lang", "text").mapInArrow(count, fields).groupBy("lang", "sequence").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Per language the sequences above the lowest count at which at most its part of ``limit`` are left."""
    languages = counts.select("lang").distinct().count()
    down = Window.partitionBy("lang").orderBy(F.desc("n"))
    lowest = counts.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("same")).withColumn(
        "through", F.sum("same").over(down)).where(F.col("through") <= limit // max(languages, 1)).groupBy(
        "lang").agg(F.min("n").alias("lowest"))
    return counts.join(lowest, "lang").where(F.col("n") >= F.col("lowest")).drop("lowest")


def cross_entropies(docs: DataFrame, models: dict[str, CharacterModel], keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``characters`` and the log loss per character under each model."""
    shared, fields = docs.sparkSession.sparkContext.broadcast(list(models.values())), StructType([
        *docs.select(F.struct(*keep).alias("kept")).schema.fields,
        *StructType.fromDDL("characters long, losses array<double>").fields])
    schema = to_arrow_schema(fields)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                characters, losses = np.zeros(part.num_rows), np.zeros((part.num_rows, len(known)))
                for owner, hashes in sequences(part.column(1).to_pylist()):
                    # Most sequences of some hundred texts repeat, so each is looked up once.
                    found, place = np.unique(hashes, return_inverse=True)
                    characters += np.bincount(owner, minlength=part.num_rows)
                    for i, model in enumerate(known):
                        losses[:, i] -= np.bincount(owner, model.log_probability(found)[place], part.num_rows)
                losses /= np.maximum(characters, 1)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(schema.field(0).type), pa.array(characters.astype(np.int64)),
                     pa.array(list(losses), schema.field(2).type)], schema=schema)

    return docs.select(F.struct(*keep).alias("kept"), "text").mapInArrow(score, fields).select(
        "kept.*", "characters", "losses")


class LanguageModels:
    """The models with what calibration found: the power of a score and the highest loss per language."""

    def __init__(self, models: dict[str, CharacterModel], power: float, highest: dict[str, float]):
        self.models, self.power, self.highest = models, power, highest


def chance(best: Column, power: float | Column) -> Column:
    """The share of the language with loss ``best`` among all, from losses and characters."""
    ratios = F.transform("losses", lambda loss: F.exp(-power * F.col("characters") * (loss - best)))
    return 1 / F.aggregate(ratios, F.lit(0.0), lambda a, b: a + b)


def learn_languages(docs: DataFrame, usable: Column, limit: int = MODEL_SEQUENCES) -> LanguageModels:
    """Models of every language that ``docs`` (text, lang) names in the rows that ``usable`` admits.

    Rows without text or lang are left out, and so are languages whose texts
    have no letters. The models hold at most ``limit`` sequences of four
    characters, so their size does not grow with the table.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    calibrates = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    counts = stored(sequence_counts(labelled.where(~calibrates)), "sequence-counts")
    kept = most_frequent(counts, limit).toPandas()
    models = {lang: CharacterModel(rows["sequence"].to_numpy().view(np.uint64), rows["n"].to_numpy())
              for lang, rows in sorted(kept.groupby("lang"), key=lambda group: group[0])}
    if not models:
        return LanguageModels({}, 1.0, {})
    names = F.array(*map(F.lit, models))
    held = cross_entropies(labelled.where(calibrates), models, ["lang"]).where("characters > 0").withColumn(
        "own", F.get("losses", F.array_position(names, F.col("lang")).cast("int") - 1)).where("own IS NOT NULL")
    held = stored(held, "calibration")
    fits = held.agg(*(F.avg(F.log(F.greatest(chance(F.col("own"), power), F.lit(1e-12)))).alias(str(i))
                      for i, power in enumerate(POWERS))).first()
    power = max(zip((fit if fit is not None else 0.0 for fit in fits), POWERS))[1]
    highest = held.groupBy("lang").agg(F.percentile_approx("own", ACCEPTED, 10_000)).collect()
    return LanguageModels(models, power, dict(map(tuple, highest)))


def detected_languages(docs: DataFrame, learned: LanguageModels, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred``, ``score`` and ``accepted``.

    score is the calibrated probability of the language, from 0 to 1. accepted
    is false for texts that are less like the language than nearly all its own
    were. Texts that are null or have no letter are ``und`` with score 0 and
    not accepted, and so is every text if no language was learned. Equal losses
    go to the first language by name.
    """
    if not learned.models:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("accepted"))
    names = F.array(*map(F.lit, learned.models))
    limits = F.array(*(F.lit(float(learned.highest.get(name, np.inf))) for name in learned.models))
    best = F.array_min("losses")
    number = F.array_position("losses", best).cast("int") - 1
    found = F.col("characters") > 0
    scored = cross_entropies(docs.select(F.struct(*keep).alias("row"), "text"), learned.models, ["row"])
    return scored.select(
        "row.*", F.when(found, F.get(names, number)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(found, chance(best, learned.power)).otherwise(0.0).alias("score"),
        (found & (best <= F.get(limits, number))).alias("accepted"))
