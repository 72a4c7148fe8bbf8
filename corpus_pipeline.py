"""Turn raw documents into packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage
before kept.  Its result is written to the shared checkpoint folder before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import decontaminate, line_dedup, ngram_join, packing, toxicity
from fleetlife.session import cut_lineage, read_table


def _with_text(docs: DataFrame, text_col: str, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with the text from ``text_col`` and its length."""
    new = {"text": F.col(text_col), "n_chars": F.char_length(text_col).cast("long")}
    return docs.select([new[c].alias(c) if c in new else F.col(f"`{c}`") for c in like.columns])


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, judged by all labelled texts."""
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, score_col="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line of 10 or more characters in the first document that holds it; drop
    documents of which nothing is left."""
    found = line_dedup.dedup_lines(docs)
    left = found.where((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S"))
    return _with_text(left, "kept_text", docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares three quarters of its shingles.

    Rows that share an id stay or go together; rows without an id stay.
    """
    later = ngram_join.join_similar(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out; drop documents that mostly consist of them."""
    clean = decontaminate.remove_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return _with_text(clean, "text", docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=1)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line deduplication", drop_repeated_lines),
    ("similar documents", drop_similar_documents),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
