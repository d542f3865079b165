"""Operators over whole corpora, against brute force or held-out rows.  All texts are made up for the test."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlane.llm import fingerprints, jobs, near_duplicates
from revlane.llm.language_id import fit_languages, identify_languages
from revlane.llm.mixing import mix_sources
from revlane.llm.near_duplicates import group_near_duplicates
from revlane.llm.texts import ship_package, spaced_words


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def brute_groups(rows):
    sets = {}
    for i, text in rows:
        words = spaced_words(text)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group, sets


def test_near_duplicates_match_brute_force(spark):
    random.seed(7)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(5))
    common = [word() for _ in range(40)]
    rows, texts = [], []
    for _ in range(30):  # texts of their own, half of them with a common passage
        texts.append([word() for _ in range(40)] + (common if random.random() < 0.5 else []))
    crowd = [word() for _ in range(80)]
    texts += [[word() if random.random() < 0.01 else w for w in crowd] for _ in range(60)]
    texts += [texts[0], texts[1][:-1], ["Short"], ["short"], []]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None)]
    want, sets = brute_groups(rows)
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a"), (1, "a")], "doc_id bigint, text string")
    assert sorted(str(r.component_id) for r in group_near_duplicates(odd).collect()) == ["1", "1", "None", "None"]
    assert group_near_duplicates(odd.limit(0)).count() == 0


def test_words_across_chunks_hash_like_others(spark, monkeypatch):
    random.seed(9)
    passage = " ".join("".join(random.choice("abcdefgh") for _ in range(random.randint(3, 9))) for _ in range(100)) + " "
    rows = [(1, passage * 2), (2, passage * (5 * near_duplicates.CHUNK // 2 // len(passage)))]
    want, sets = brute_groups(rows)
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {i: (want[i], len(sets[i])) for i in want} == {1: (1, 100), 2: (1, 100)}
    text = passage + "x" * 50 + " y"
    whole = near_duplicates.word_hashes(text).tolist()
    for chunk in (1, 7, 16):
        monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
        assert near_duplicates.word_hashes(text).tolist() == whole


def test_mix_meets_targets(spark):
    random.seed(1)
    rows = [(i, "w " * random.randint(0, 60), random.choice(["a", "b", "c", None])) for i in range(800)] + [(9000, None, "a")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("size", F.lit("clash"))
    mixed = mix_sources(df)
    got = mixed.groupBy("source").agg(F.first("target").alias("t"), F.first("source_size").alias("s"), F.sum(F.col("copies") * F.col("size")).alias("w")).collect()
    assert len(got) == 4 and all(abs(r.t - r.w) <= 31 and r.t <= 2 * r.s + 1e-6 for r in got)
    assert sum(r.t for r in got) == pytest.approx(1.5 * sum(r.s for r in got))
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(df.repartition(5)).collect(), key=str)
    assert mix_sources(df.limit(0)).count() == 0


def test_fingerprints(spark):
    random.seed(9)
    words = [str(random.random()) for _ in range(3000)]
    # Made-up texts that share none, half and all of their shingles.
    texts = ["", None, "a b c d e f g h", "a  b c d e f\tg h ", " ".join(words), " ".join(words[:1500]), " ".join(words[1500:])]
    found = fingerprints.fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[0].fingerprint == rows[1].fingerprint == "" and rows[0].n_distinct == 0
    assert rows[2].fingerprint == rows[3].fingerprint and rows[2].n_distinct == 4
    assert abs(rows[4].n_distinct / 2996 - 1) < 0.4
    pairs = found.alias("a").join(found.alias("b"), F.expr("a.doc_id <= b.doc_id"))
    a, b = F.col("a.sketch"), F.col("b.sketch")
    near = pairs.select("a.doc_id", F.col("b.doc_id").alias("other"), fingerprints.resemblance(a, b), fingerprints.containment(b, a))
    likeness = {(r[0], r[1]): (r[2], r[3]) for r in near.collect()}
    assert likeness[2, 3][0] == likeness[4, 4][0] == likeness[0, 1][0] == 1 and likeness[2, 4][0] == likeness[5, 6][0] == 0
    assert abs(likeness[4, 5][0] - 0.5) < 0.2 and likeness[4, 5][1] > 0.7
    parts = fingerprints.merge_parts(found.where("doc_id > 4").withColumn("whole", F.lit(1)), "whole", "sketch").first()
    # The whole text has only the four shingles across the border besides.
    assert len(set(parts.sketch) & set(rows[4].sketch)) > 60


def test_languages_and_toxicity_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = jobs.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = jobs.fit_toxicity(docs, labels.where("doc_id % 4 <> 0"))
    judged = jobs.score_toxicity(docs.select("doc_id", "text"), model).join(labels.where("doc_id % 4 = 0").withColumnRenamed("toxic", "truth"), "doc_id")
    counts = {(r.truth, r.toxic): r["count"] for r in judged.groupBy("truth", "toxic").count().collect()}
    assert counts[1, True] / (counts[1, True] + counts[1, False]) > 0.8  # some labels are noise
    assert counts.get((0, True), 0) / counts[0, False] < 0.01


@pytest.mark.parametrize("unknown", ["es", "fr"])
def test_texts_in_an_unlearned_language_are_rejected(spark, unknown):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).where("doc_id % 2 = 0")
    model = jobs.language_model(docs.where(F.col("lang") != unknown))
    judged = identify_languages(docs.select("doc_id", "lang", "text"), model)
    share = {r.foreign: r.rejected for r in judged.groupBy((F.col("lang") == unknown).alias("foreign")).agg(F.avg(F.col("rejected").cast("int")).alias("rejected")).collect()}
    assert share[True] > 0.9 and share[False] < 0.01
    short = docs.where(F.col("lang") != unknown).selectExpr("lang", "substring_index(text, ' ', 2) AS text")
    assert identify_languages(short, model).agg(F.avg(F.col("rejected").cast("int"))).first()[0] < 0.03


def test_every_labelled_text_moves_the_centroids(spark):
    # Made-up texts, with one centroid, that starts from about 20 of 400 texts.
    rows = [(i, "abc abd " * 5 + f"xy{chr(0x4E00 + i)}", "en") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(docs, sample=20, clusters=1)
    assert (model.centroids[0] > 0).sum() > 600  # each text has n-grams of its own


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_keeps_columns(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "copy"]
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()


def test_documents_that_share_an_id_are_judged_one_by_one(spark):
    random.seed(11)
    text = lambda: " ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(60))
    one, two, three = text(), text(), text()
    rows = [(5, one), (5, two), (7, three), (3, one + " end"), (7, three), (None, two), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("number", F.lit("clash"))
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(
        [(3, one + " end"), (5, two), (7, three), (None, None), (7, "")], key=str
    )


def test_mixing_replaces_an_earlier_copy_number(spark):
    docs = spark.createDataFrame([(i, "some words", "web", 9) for i in range(20)], "doc_id bigint, text string, source string, copy int")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "source", "copy"] and mixed.count() == 30
    assert {r.copy for r in mixed.collect()} == {1, 2}


def test_long_labelled_texts_reach_the_driver_as_features_only(spark):
    random.seed(12)
    # Made-up texts of about 1 MB each; a made-up word marks the toxic ones.
    words = [f"{random.getrandbits(40):x}" for _ in range(10_000)]
    rows = [(i, " ".join(random.choices(words, k=100_000)) + " gnarf" * (i % 2), "en") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(8)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, toxic int")
    model = jobs.fit_toxicity(docs, labels)
    assert b"gnarf " in model.features and len(model.features) < 20
    short = spark.createDataFrame([(1, "so gnarf"), (2, "so kind")], "doc_id bigint, text string")
    assert [r.toxic for r in jobs.score_toxicity(short, model).orderBy("doc_id").collect()] == [True, False]
