"""Prepare a document table for training a language model: from raw documents to token ids.

Each stage takes (spark, documents so far, root of the input tables) and returns the documents that it
keeps, with the columns that they came with; the last one returns their tokens. Rows are judged one by
one, so null and repeated ids are no trouble.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.llm.benchmark_overlap import find_benchmark_passages
from veracity.llm.byte_pair import encode_texts
from veracity.llm.near_copies import near_copies
from veracity.llm.quality import fit_quality, judge_quality
from veracity.llm.repeated_lines import drop_similar_lines
from veracity.session import run_dir


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``row`` with all columns, for operators that carry one column along, and ``text``."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judge_quality(_whole_rows(docs), model, id="row").where("kept").select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines out of the texts that nearly repeat an earlier line; a document without any other line goes."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), "text", F.col("doc_id").alias("order"))
    left = drop_similar_lines(rows, id="row", order="order").where("n_removed < n_lines or n_lines = 0").select("row.*", "text")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near copies."""
    rows = _whole_rows(docs).withColumn("key", F.xxhash64("row.doc_id", "text"))  # only equal rows share a key
    one = near_copies(rows, id="key").where("key = component_id").select("key")
    return rows.select("row", "key").join(one, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with ten or more words in a row from test items, or with half of their words or more from them.

    A short test item alone, which may be a common phrase, does not condemn a long document.
    """
    found = find_benchmark_passages(_whole_rows(docs), spark.read.parquet(f"{root}/benchmark.parquet"), id="row")
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span[1])
    leaked = F.exists("hit_spans", lambda span: span[1] >= 10) | ((hit > 0) & (2 * hit >= F.col("n_words")))
    return found.where(~leaked).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids, four bytes each, lowest first, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs, path).select("doc_id", "n_tokens", "ids", "decoded")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near-copy dedup", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
