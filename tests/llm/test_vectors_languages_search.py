"""Vector codes, languages and ranked search against plain versions of their definitions."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txrisk.llm import lexical_search, vector_codes
from txrisk.llm.languages import detected_languages, learn_languages
from txrisk.llm.lexical_search import ranked_documents
from txrisk.llm.queries import document_languages, embedding_codes

NAN = float("nan")
ENDINGS = {"aa": ["tion", "ing", "the", "ed"], "bb": ["ung", "ß", "der", "keit"], "cc": ["日本", "語の", "です"]}


def codes_by_hand(vectors, parts, entries, rounds):
    """Codes, errors and codebooks when every distance is computed."""
    whole = np.array([[math.floor(4096 * x) for x in vector] for vector in vectors])
    whole = whole.reshape(len(whole), parts, -1)
    books = whole[:entries].swapaxes(0, 1).copy()
    for last in [*[False] * rounds, True]:
        distances = ((whole[:, :, None] - books) ** 2).sum(axis=-1)
        nearest = distances.argmin(axis=-1)
        if last:
            return nearest.tolist(), distances.min(axis=-1).sum(axis=1).tolist(), books
        for part in range(parts):
            for entry in set(nearest[:, part]):
                mine = whole[nearest[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)


def test_vector_codes_equal_all_distances(spark):
    rng = np.random.default_rng(3)
    good = [[float(x) for x in np.float32(rng.normal(size=8) * scale)] for scale in [0.1] * 120 + [3.0] * 40]
    good += [good[0]] * 5 + [[0.0] * 8]
    odd = [None, [], [None] + [1.0] * 7, [NAN] * 8, [math.inf] * 8, [1.0] * 7, [1.0] * 16]
    rows = [(i, v, 1, i % 3 or None) for i, v in enumerate(good)] + [(900 + i, v, 1, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, error int, codes int").repartition(5)
    coded, books = vector_codes.vector_codes(table, ["vec_id"], parts=4, entries=6, rounds=3)
    got = sorted(coded.collect())
    codes, errors, expected = codes_by_hand(good, 4, 6, 3)
    assert [tuple(row) for row in got] == [(i, c, e) for i, (c, e) in enumerate(zip(codes, errors))]
    assert (books == expected).all()


def test_pivots_save_exact_distances():
    rng = np.random.default_rng(1)
    entries = rng.integers(-4000, 4000, (16, 8))
    parts = entries[rng.integers(0, 16, 500)] + rng.integers(-200, 200, (500, 8))
    pivots = vector_codes.spread_out(entries)
    to_pivots = np.sqrt(vector_codes.squared(parts[:, None], pivots))
    code, distance, evaluated = vector_codes.nearest_entries(parts, to_pivots, entries, pivots)
    every = vector_codes.squared(parts[:, None], entries)
    assert (code == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert evaluated < 500 * 16 / 4


def test_vector_code_report(spark, tmp_path):
    rows = [(i, [float(i % 5), 0.5] * 8, [None, 1, 2][i % 3]) for i in range(40)]
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = embedding_codes(spark, str(tmp_path)).toPandas().sort_values("vec_id")
    codes, errors, books = codes_by_hand([row[1] for row in rows], 8, 16, 6)
    assert list(got.code) == ["".join(f"{c:02x}" for c in code) for code in codes]
    labels = Counter()
    for (_, _, label), error in zip(rows, errors):
        labels[label] += error
    assert list(got.label_error) == [labels[row[2]] for row in rows]
    assert set(got.codebooks_sha256) == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    empty = tmp_path / "empty"
    spark.createDataFrame([], schema).write.parquet(str(empty / "embeddings.parquet"))
    assert embedding_codes(spark, str(empty)).count() == 0


@pytest.fixture(scope="module")
def languages():
    """Made-up words in three languages, each with endings of its own."""
    rng = random.Random(4)
    return [(lang, " ".join("".join(rng.choices(ENDINGS[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(4, 60))))
            for lang in ENDINGS for _ in range(90)]


def test_languages_of_held_out_texts(spark, tmp_path, languages):
    odd = [("aa", None), ("aa", ""), (None, "12 !! 3"), (None, "  der keitung ß " * 40_000), ("zz", "12")]
    rows = [(i, text, lang, 0.5) for i, (lang, text) in enumerate(languages + odd)]
    rows += rows[:3] + [(None, "the tion ing the", "aa", 0.5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = document_languages(spark, str(tmp_path)).toPandas()
    assert len(got) == len(rows) and got.score.between(0, 1).all()
    named = {row.doc_id: row for row in got.itertuples()}
    held = [i for i in range(len(languages)) if named[i].held_out]
    assert 60 < len(held) < 120
    assert all(named[i].lang_pred == languages[i][0] for i in held)
    assert [named[len(languages) + i].lang_pred for i in range(5)] == ["und", "und", "und", "bb", "und"]


def test_unlike_texts_are_rejected_and_nothing_learned_is_unknown(spark, languages):
    docs = spark.createDataFrame(languages, "lang string, text string")
    learned = learn_languages(docs, F.lit(True))
    foreign = spark.createDataFrame([("Ωμέγα και άλφα " * 9,), ("the tioning edthe ing",)], "text string")
    assert [row.accepted for row in detected_languages(foreign, learned, ["text"]).orderBy("text").collect()] == [True, False]
    for model in learned.models.values():
        followers = np.arange(1 << 16, dtype=np.uint64) | model.levels[-1][0][5] >> np.uint64(16) << np.uint64(16)
        assert abs(np.exp(model.log_probability(followers)).sum() - 1) < 1e-6
    nothing = learn_languages(docs.where("false"), F.lit(True))
    assert {tuple(row) for row in detected_languages(foreign, nothing, []).collect()} == {("und", 0.0, False)}


def ranked_by_hand(docs, items, count):
    """The definition of the ranking over all documents."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, found) for doc_id, found in counted if found]
    total, words = len(counted), sum(sum(found.values()) for _, found in counted)
    holding = Counter(term for _, found in counted for term in found)
    for item_id, text in items:
        scores = []
        for doc_id, found in counted:
            length = 100 - 50 + 50 * sum(found.values()) * total // words
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[term] + 1)))
                                * (10**9 * found[term] // (1000 * found[term] + 20 * length))
                                for term in set(terms(text)) if term in found), doc_id))
        for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:count], 1):
            yield item_id, rank, doc_id, -score


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", 4)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 40)))) for i in range(300)]
    docs += [(400 + i, "w40 w41. W40") for i in range(70)] + [(600, None), (601, ""), (602, "-- !"), (603, "w50 " * 30_000)]
    items = [(i, ", ".join(rng.choices(words, k=rng.randint(1, 20)))) for i in range(6)]
    items += [(7, "W40!w41"), (8, "none of these"), (9, None), (10, "?")]
    got = ranked_documents(
        spark.createDataFrame([(*row, 1, 2) for row in docs], "doc_id long, text string, n int, terms int").repartition(4),
        spark.createDataFrame([(*row, 5) for row in items], "item_id long, text string, score int"), 20)
    assert sorted(map(tuple, got.collect())) == sorted(ranked_by_hand(docs, items, 20))


def test_best_documents_of_an_index(monkeypatch):
    monkeypatch.setattr(lexical_search, "SPLITS", 3)
    rng = np.random.default_rng(2)
    held = np.argwhere(rng.random((900, 12)) < np.linspace(0.02, 0.9, 12))
    impacts = rng.integers(1, 40, len(held)) ** 3
    index = lexical_search.ImpactIndex(held[:, 0], held[:, 1], impacts)
    for wanted in ([3], [0, 5, 11], list(range(12)), [40]):
        used = np.isin(held[:, 1], wanted)
        scores = np.bincount(held[used, 0], impacts[used], 900).astype(int)
        best = [d for d in np.lexsort((np.arange(900), -scores)) if scores[d]][:15]
        found, found_scores = index.best(np.array(wanted), 15, 0)
        assert list(found) == best and list(found_scores) == list(scores[best])


def test_blocks_are_bounded_and_whole(monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 10)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 6)
    sizes = [3, 3, 3, 3, 30, 0, 1, 1, 1, 1, 1, 1, 10]
    rows = pa.RecordBatch.from_pydict({"doc_id": list(range(13)), "terms": [list(range(n)) for n in sizes]})
    blocks = [block.column("doc_id").to_pylist() for block in lexical_search.blocks_of([rows.slice(0, 2), rows.slice(2)])]
    assert sum(blocks, []) == list(range(13))
    assert all(len(b) <= 6 and (len(b) == 1 or sum(sizes[i] for i in b) <= 10) for b in blocks)


def test_search_with_repeated_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "a"), (5, "b"), (5, "a"), (None, "c")], "item_id long, text string")
    found = ranked_documents(docs, items, 2).orderBy("item_id", "rank").collect()
    assert [tuple(row)[:3] for row in found] == [(None, 1, 2), (5, 1, None), (5, 2, 1)]
    assert ranked_documents(docs, items.where("false")).count() == 0
    assert ranked_documents(docs.where("false"), items).count() == 0
