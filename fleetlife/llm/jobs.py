"""Corpus jobs: each applies one operator to whole tables of a folder.

Every function takes ``(spark, tables_dir)``; tables are ``{tables_dir}/{name}.parquet``.
The operators return texts, spans and pieces; the jobs reduce them to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import (
    decontaminate, html_text, language, line_dedup, lm_scoring, neighbours, ngram_join, packing,
    personal_data, phrases, toxicity, whitening,
)
from fleetlife.session import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def _remainder(buckets: int) -> Column:
    """Fold of a document, for holding out a part of them from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_documents(spark, tables_dir), tokenizer, end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of at least 10 characters stay only in the first document that holds them."""
    return line_dedup.dedup_lines(_documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = decontaminate.find_passages(
        _documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much of each basic kind."""
    found = personal_data.find_personal_data(_documents(spark, tables_dir))
    basic = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, basic),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def identify_document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language; a quarter of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    found = language.identify_language(docs.drop("lang"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity; a fifth of the labels is held out from learning."""
    docs = _documents(spark, tables_dir)
    held_out = _remainder(5) == 0
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return ngram_join.join_similar(_documents(spark, tables_dir))


def score_document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document; a seventh of them is held out from learning."""
    docs = _documents(spark, tables_dir).withColumn("learn", _remainder(7) != 2)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return lm_scoring.score_texts(docs, "learn", ranks).select(
        "doc_id", (~F.col("learn")).alias("held_out"), *lm_scoring.RESULTS)


def find_nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all of them."""
    rows = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where(F.col("vec_id") % 50 == 0))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first four principal components, scaled to variance 1."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.find_collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))
