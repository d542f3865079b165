"""From raw documents to a training mix, in stages that each build on what the one before kept.

Every stage but the last returns rows with the columns of ``documents``.  Each result is
written to the session's shared folder and read back, so a lost executor costs at most the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlane.llm.decontaminate import find_passages
from revlane.llm.jobs import language_model
from revlane.llm.language_id import identify_languages
from revlane.llm.mixing import mix_sources
from revlane.llm.near_duplicates import group_near_duplicates
from revlane.llm.texts import read_corpus, written
from revlane.llm.toxicity import fit_toxicity, score_toxicity


def _judged(docs: DataFrame) -> DataFrame:
    """Each row as a whole beside its text, so that new columns cannot clash with its own."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents judged toxic, by a classifier trained on the labelled ones."""
    model = fit_toxicity(read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels"))
    return score_toxicity(_judged(docs), model).where("NOT toxic").select("row.*")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without letters, or far from every known language."""
    model = language_model(read_corpus(spark, sf_dir, "documents"))
    return identify_languages(_judged(docs), model).where("NOT rejected").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are numbered first, so that unlike documents that share an id are judged one by one.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    numbered = written(rows.withColumn("number", F.monotonically_increasing_id()))
    groups = group_near_duplicates(numbered.select("number", "row.text"), id="number")
    members = written(groups.select("number", "component_id").join(numbered.select("number", "row.doc_id"), "number"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))["number"]
    stays = members.groupBy("component_id").agg(first.alias("stays"), F.count("*").alias("size")).where("size > 1")
    dropped = members.join(stays, "component_id").where("number <> stays").select("number")
    return numbered.join(dropped, "number", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that consist of benchmark passages to a twentieth or more."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    found = find_passages(docs.select(others, "text"), read_corpus(spark, sf_dir, "benchmark")).where("NOT contaminated")
    return found.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights; ``copy`` counts from 1 (and replaces a column of that name)."""
    docs = docs.drop("copy")
    mixed = mix_sources(_judged(docs).select("row", "text", "row.doc_id", "row.source"))
    return mixed.where("copies > 0").select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
