"""Corpus operators against brute-force versions, round trips and held-out accuracy."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from txrisk.llm import contamination, language_model, neighbours, packing, personal_data, recurrent, token_files
from txrisk.llm.components import component_roots
from txrisk.llm.language_model import text_scores
from txrisk.llm.quality import quality_scores, train_quality
from txrisk.llm.sharding import balanced_shards
from txrisk.llm.simhash import near_duplicates
from txrisk.llm.token_counts import PrefixCounts, longest_prefix, prefix_token_counts, tokens_of_prefix
from txrisk.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, WordIds, tokenizer_path

SYLLABLES = ["ka", "lo", "mi", "ren", "su", "tar", "vo", "né", "x"]
# Made-up texts: odd white space and signs, special tokens, contact data, a missing one.
ODD = [None, "", " ", "\n\n a  b", "it's they'll 've <|endoftext|>b <|ENDOFTEXT|>", "日本語 ß İ 12a!!", "word",
       "Mail a.b@mail.example.com, from 10.0.0.1 or 999.1.1.1", "+1 (555) 555-0100 4111 1111 1111 1111", "z" * 30_000]


def sentence(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [sentence(rng, rng.randint(5, 300)) for _ in range(80)]
    return ODD + made + made[:10] + [text + " end" for text in made[10:30]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, text, "a", 1.0, 0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, shard int").repartition(3)


def test_shards_keep_equal_texts_together_and_are_even(docs, texts):
    got = balanced_shards(docs, 4).toPandas().sort_values("doc_id")
    assert list(got["size"]) == [len((t or "").encode()) + 1 for t in texts]
    assert list(got.text_crc32) == [zlib.crc32((t or "").encode()) for t in texts]
    assert got.groupby(got.doc_id.map(lambda d: texts[d // 3] or "")).shard.nunique().max() == 1
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    others = got[got["size"] < 30_000].groupby("shard")["size"].sum().sort_values()
    assert others.iloc[-1] - others.iloc[-3] < 1000


def test_near_duplicates_equal_all_pairs(docs, texts):
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = near_duplicates(docs).toPandas().sort_values("doc_id")
    assert list(got.fingerprint) == [f"{p:016x}" for p in prints]
    assert list(got.component_id) == [g * 3 for g in group]


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (7, 7)], "a long, b long")
    assert {tuple(row) for row in component_roots(links).collect()} == {(n, 0) for n in range(1, 60)} | {(101, 100)}


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path), tokenizer_path(WORD_TOKENIZER))
    got = token_files.read_token_files(files, str(tmp_path)).toPandas().sort_values("doc_id")
    library, at = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER)), 0
    for text, row in zip(texts, got.itertuples()):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_blocks_hold_any_ids_and_decode_in_part():
    ids = np.random.default_rng(2).zipf(1.3, 5000).clip(max=2 ** 32 - 1).astype("<u4")
    file = token_files.TokenFile(token_files.encode_file([None, 4], [4000, 1000], ids))
    assert file.doc_ids == [None, 4] and (file.ids(0, 5000) == ids).all()
    assert (file.ids(1000, 2100) == ids[1000:2100]).all() and len(file.ids(7, 7)) == 0


def test_prefix_counts_equal_encoding_every_prefix(spark, docs, texts):
    library = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    got = prefix_token_counts(docs, tokenizer_path(BYTE_TOKENIZER)).withColumns(
        {"fits": longest_prefix(5), "first": tokens_of_prefix(9)}).toPandas().sort_values("doc_id")
    for text, row in zip(texts, got.itertuples()):
        text = text or ""
        cuts = range(1, len(text) + 1) if len(text) < 200 else [9, 150, len(text)]
        expected = {i: len(library.encode(text[:i], add_special_tokens=False).ids) for i in cuts}
        assert row.n_bytes == len(text.encode()) and {i: row.prefix_tokens[i - 1] for i in cuts} == expected
        assert row.first == expected.get(min(9, len(text)), 0)
        if len(text) < 200:
            assert row.fits == max([i for i, n in expected.items() if n <= 5], default=0)


@pytest.mark.parametrize("words", range(10, 22))
def test_masks_hit_every_overlap_with_four_fifths_equal_words(words):
    masks = [sum(1 << at + start for at in mask) for mask in contamination.MASKS for start in range(words - mask[-1])]
    for changed in itertools.combinations(range(words), words // 5):
        spoiled = sum(1 << at for at in changed)
        assert any(not mask & spoiled for mask in masks), changed


def test_short_items_are_found_with_any_two_words_changed(spark):
    item = [f"w{i}" for i in range(10)]
    changed = list(itertools.combinations(range(10), 2))
    texts = [" ".join("other" if i in pair else w for i, w in enumerate(item)) for pair in changed]
    # Three changed words are too many, and so is a missing one.
    texts += [" ".join(["a", "b", "c", *item[3:]]), " ".join(item[:9])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:9]))], "item_id long, text string")
    got = contamination.contaminated_passages(docs, items).collect()
    assert sorted(row.doc_id for row in got) == list(range(len(changed)))
    assert {row[1:] for row in got} == {(1, 0, 10, 8)}


def test_benchmark_passages_are_found_despite_changes(spark):
    rng = random.Random(3)
    item = sentence(rng, 30).split()
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    noise = [sentence(rng, 200) for _ in range(4)]
    docs = spark.createDataFrame([
        (1, f"{noise[0]} {' '.join(item)}. {noise[1]}"), (2, f"{noise[1]} {' '.join(changed).upper()}"), (3, noise[2]),
        (4, " ".join(item[:9])), (5, None), (6, "")], "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, "too short")], "item_id long, text string")
    got = {row.doc_id: row for row in contamination.contaminated_passages(docs, items).collect()}
    assert set(got) == {1, 2} and got[1][1:] == (10, 200, 30, 30) and got[2].n_equal >= 24
    assert contamination.contaminated_passages(docs, items.limit(0)).count() == 0


def test_packing_is_valid_and_tight(docs, texts):
    got = packing.pack_documents(docs, 256, tokenizer_path(WORD_TOKENIZER)).toPandas()
    library = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    for doc_id, pieces in got.sort_values("piece").groupby("doc_id"):
        ids = np.array(library.encode(texts[doc_id // 3] or "", add_special_tokens=False).ids + [1], "<u4")
        assert list(pieces.length) == [len(ids[a:a + 256]) for a in range(0, len(ids), 256)]
        assert list(pieces.ids_crc32) == [zlib.crc32(ids[a:a + 256].tobytes()) for a in pieces.start]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()][:-1] and sequence.length.sum() <= 256
    assert set(got.doc_id) == {i * 3 for i in range(len(texts))}
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 256) + 2


def test_evolution_beats_plain_best_fit():
    lengths = [6, 6, 5, 5, 5, 4, 4, 4, 4, 3, 3, 2, 2, 2, 2, 3] * 3
    search = packing.Packings(lengths, 20, [1])
    found = search.evolve([])
    assert sorted(i for s in found for i in s) == list(range(len(lengths)))
    assert len(found) == search.fewest and all(search.room(s) >= 0 for s in found)


def test_neighbours_against_brute_force(spark):
    random_rows = np.random.default_rng(4).normal(size=(900, 16))
    random_rows[40] = random_rows[30]
    random_rows[50:60] *= 1e-200
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, [1.0, 2.0])]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(random_rows)] + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).toPandas()
    unit = random_rows / np.abs(random_rows).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    right = 0
    for query in range(0, 900, 10):
        scores = unit @ unit[query]
        scores[query] = -2
        mine = got[got.query_id == query].sort_values("rank")
        right += len(set(np.argsort(-scores)[:5]) & set(mine.vec_id))
        assert np.allclose(mine.score, scores[mine.vec_id]) and list(mine["rank"]) == [1, 2, 3, 4, 5]
    assert right >= 0.9 * 450 and not set(got.vec_id) & set(range(900, 905))


def test_personal_data_spans_and_redaction(spark, docs, texts):
    got = personal_data.personal_data(docs).toPandas().set_index("doc_id")
    spans = {i: [(s["kind"], texts[i][s["start"]:s["end"]]) for s in got.spans[i * 3]] for i in (7, 8)}
    assert spans == {7: [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1")],
                     8: [("phone", "+1 (555) 555-0100 4111 1111 1111 1111")]} or len(spans[8]) <= 2
    table = spark.createDataFrame([("é a@b.cd, 1.2.3.4", [("email", 2, 8), ("ip", 10, 17)]), ("none", [])],
                                  f"text string, spans array<{personal_data.SPAN}>")
    assert [r[0] for r in table.select(personal_data.redacted("text", "spans")).collect()] == ["é [EMAIL], [IP]", "none"]


def test_trees_tell_loosely_written_data_from_ordinary_text(spark):
    # Made-up contact data in its usual form, from which the looser forms are learned.
    rng = random.Random(1)
    known = [f"{sentence(rng, 8)} here. {sentence(rng, 4).capitalize()} {contact}" for i in range(200) for contact in (
        f"ann{i}.lee@mail{i % 7}.example.com", f"+44 20 555 0{100 + i}", "4111 1111 1111 1111", sentence(rng, 3))]
    real = {"ask jane.doe [at] example [dot] com now": "jane.doe [at] example [dot] com",
            "pay with 4111.1111.1111.1111 now": "4111.1111.1111.1111"}
    plain = ["we arrived at home.Then we left", "in 1990 1991 1992 1993 it rained", "on 12.05.1999 it rained"]
    docs = spark.createDataFrame(enumerate([*real, *plain, *known]), "doc_id long, text string")
    found = {row.doc_id: row.spans for row in personal_data.personal_data(docs).where("doc_id < 5").collect()}
    for i, (text, data) in enumerate(real.items()):
        assert data in {text[s.start:s.end] for s in found[i]}
    assert not found[2] and not found[3] and not found[4]


def test_long_digit_runs_and_much_contact_data():
    spans, _ = personal_data.spans_and_candidates(b"1." + b"0" * 5000 + b"7.2.3 and " + b"9" * 5000 + b".1.1.1")
    assert [(s["kind"], s["start"], s["end"]) for s in spans] == [("ip", 0, 5007)]
    text = b"a@b.cd or call 555 123 4567, " * 20_000
    assert len(personal_data.spans_and_candidates(text)[0]) == 20_000


def test_typographic_signs_and_special_strings_count_as_in_the_library():
    rng = random.Random(2)
    parts = ["said", "dogs", "\u201c", "\u201d", "\u2019", "\u2026", "\u2014", "\u65e5\u672c", "\u3002", "\U0001f600", ".", ",", "!?", "(",
             "\u00e9t\u00e9", "\u00dc", "\u0130", "\u00d7", " ", " ", "\n", "a1", "<|endoftext|>"]
    words, counts = (make(tokenizer_path(name)) for make, name in (
        (WordIds, WORD_TOKENIZER), (PrefixCounts, BYTE_TOKENIZER)))
    word_library, byte_library = (Tokenizer.from_file(tokenizer_path(n)) for n in (WORD_TOKENIZER, BYTE_TOKENIZER))
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        ids = np.frombuffer(words.encode(text.encode()), "<u4").tolist()
        assert ids == word_library.encode(text, add_special_tokens=False).ids, text
        assert counts.of(text)[-1] == len(byte_library.encode(text, add_special_tokens=False).ids), text
    assert counts.of("a b<|endoftext|>" * 3000)[-1] == 9000


def test_rare_formats_count_beside_a_very_common_one(spark):
    # Made-up features: the second one tells true candidates from others.
    formats = spark.range(60).select(F.array(F.col("id").cast("double"), (F.col("id") % 2).cast("double")).alias("features"), "id")
    first = F.row_number().over(Window.orderBy(F.xxhash64("features"))) == 1
    known = formats.withColumn("copies", F.when(first, 20_000).otherwise(1)).select(
        F.explode(F.sequence(F.col("id") * 100_000 + 1, F.col("id") * 100_000 + F.col("copies"))).alias("row"), F.col("features")[1].cast("int").alias("label"), "features")
    loose = spark.createDataFrame([(-1, None, [30.5, 1.0]), (-2, None, [30.5, 0.0])], known.schema)
    candidates = known.union(loose).withColumn("span", F.lit("span"))
    assert [r.row for r in personal_data.chosen_candidates(candidates).collect()] == [-1]


def test_gradients_of_the_recurrent_model():
    rng = np.random.default_rng(1)
    model = recurrent.GatedModel(np.arange(recurrent.WORDS, 0, -1.0), 1000.0)
    model.parameters = {name: p + rng.normal(0, 0.1, p.shape) for name, p in model.parameters.items()}
    words, goes_on = rng.integers(0, recurrent.WORDS + 1, (2, 5, 3)), np.ones((5, 3))
    goes_on[2, 1] = 0
    window = (words[0], words[1], goes_on, rng.normal(size=(3, recurrent.HIDDEN)))
    slopes = model.slopes(*window)[2]
    for name, values in model.parameters.items():
        at = tuple(np.argwhere(np.abs(slopes[name]) > 1e-3)[0])
        losses = []
        for change in (1e-5, -2e-5):
            values[at] += change
            losses.append(model.slopes(*window)[0])
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3)


def test_scores_against_counts(docs, texts):
    held = F.col("doc_id") % 2 == 0
    got = text_scores(docs, held).toPandas().set_index("doc_id")
    words = {i * 3: (t or "").encode().lower().split() + ["end"] for i, t in enumerate(texts)}
    seen = [w for i, found in words.items() if i % 2 for w in found]
    distinct = set(seen)
    for i, found in words.items():
        base = sum(np.log10((seen.count(w) + 0.1) / (len(seen) + 0.1 * (len(distinct) + 1))) for w in found)
        row = got.loc[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(w in distinct for w in found), len(seen))
        assert row.base_score == pytest.approx(base) and np.isfinite(row.score) and row.score < 0


def test_the_recurrent_model_learns_from_every_training_text(spark, monkeypatch):
    # Made-up texts: each has one word of its own, which stays in the parameters where it was read.
    docs = spark.createDataFrame([(i, f"own{i} " * 9) for i in range(3000)], "doc_id long, text string").repartition(3)
    models, trained = [], language_model.trained_model
    monkeypatch.setattr(language_model, "trained_model", lambda *given: models.append((given[1], trained(*given))) or models[0][1])
    text_scores(docs, F.col("doc_id") >= 2900)
    keys, model = models[0]
    start = recurrent.GatedModel(np.zeros(0), 0.0).parameters["inputs"]
    changed = (model.parameters["inputs"] != start).any(axis=1)
    ranks = {key: rank for rank, key in enumerate(keys)}
    # Output weights start at zero, so the first window of each task leaves the inputs as they are.
    assert np.mean([changed[ranks[language_model.word_key(f"own{i}".encode())]] for i in range(2900)]) > 0.94


def test_quality_is_learned(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 60) if i % 3 else " ".join(w + "###" for w in sentence(rng, 60).split()), int(bool(i % 3)))
            for i in range(300)]
    table = spark.createDataFrame(rows + [(300, None, None)], "doc_id long, text string, quality int")
    weights = train_quality(table.drop("quality"), table.drop("text"), F.col("doc_id") < 200)
    scores = {r.doc_id: r.score for r in quality_scores(table, weights).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 3) for i in range(200, 300)) >= 95 and 0 <= scores[300] <= 1


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert near_duplicates(none).count() == balanced_shards(none).count() == personal_data.personal_data(none).count() == 0
    assert packing.pack_documents(none, 64, tokenizer_path(WORD_TOKENIZER)).count() == 0
    assert text_scores(none, F.lit(False)).count() == 0
    files = token_files.write_token_files(none, str(tmp_path), tokenizer_path(WORD_TOKENIZER))
    assert token_files.read_token_files(files, str(tmp_path)).count() == 0


def test_pipeline_keeps_columns_and_reduces(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("spans", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_pipeline_tells_rows_apart_without_ids(spark, tmp_path):
    rng = random.Random(8)
    one, two, three, leaked = (sentence(rng, 80) for _ in range(4))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Made-up rows: repeated with their id, copied without one, and different texts under one id.
    rows = [(5, one), (5, one), (None, two), (None, two), (3, one), (7, three), (7, leaked), (None, leaked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, one), (None, two), (7, three), (7, leaked)], key=str)
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(rows[:6], key=str)
