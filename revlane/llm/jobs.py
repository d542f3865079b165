"""Corpus jobs: each applies one operator to a whole table of ``folder`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlane.llm.chat_format import format_conversations
from revlane.llm.decontaminate import find_passages
from revlane.llm.fingerprints import fingerprint_documents
from revlane.llm.html_text import extract_main_text
from revlane.llm.language_id import LanguageModel, fit_languages, identify_languages
from revlane.llm.licenses import scan_licenses
from revlane.llm.mixing import mix_sources
from revlane.llm.near_duplicates import group_near_duplicates
from revlane.llm.texts import read_corpus
from revlane.llm.token_counts import count_tokens
from revlane.llm.toxicity import fit_toxicity, score_toxicity
from revlane.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

#: Tokens that a training sample may hold.
TOKEN_BUDGET = 512

#: Sites whose pages are taken or left whatever their addresses say.
SITE_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and exact tokens of every document, and how much of it fits into a training sample.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``; by default
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, vocabulary, TOKEN_BUDGET)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_BUDGET).alias("over_limit"), "fit_chars")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered as training text."""
    return format_conversations(read_corpus(spark, folder, "conversations"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in which items' ones."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_corpus(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one to keep."""
    return group_near_duplicates(read_corpus(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each toxicity category for every document, and the overall judgement."""
    docs = read_corpus(spark, folder, "documents")
    model = fit_toxicity(docs, read_corpus(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_corpus(spark, folder, "pages").select("page_id", "url", "html"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, repeats counted."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def _held_out() -> F.Column:
    """One document in five, by id, is kept out of training to measure accuracy."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def language_model(docs: DataFrame) -> LanguageModel:
    return fit_languages(docs.where(~_held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_corpus(spark, folder, "documents")
    model = language_model(docs)
    return identify_languages(docs.select("doc_id", _held_out().alias("held_out"), "text"), model)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document."""
    return fingerprint_documents(read_corpus(spark, folder, "documents"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names, and the license notices it holds."""
    return scan_licenses(read_corpus(spark, folder, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take or leave each web page, by its address alone."""
    return judge_urls(read_corpus(spark, folder, "pages"), SITE_RULES)
