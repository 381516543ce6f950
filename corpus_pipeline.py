"""The corpus pipeline: from raw documents to token ids, one stage after another.

Every stage is a function of (spark, docs, data_dir) that reads the documents
the stage before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank.llm import decontaminate, jaccard_join, jobs, line_dedup, piece_tokens, toxicity
from roomrank.session import read_table, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold."""
    model = jobs.toxicity_model(spark, data_dir)
    scored = toxicity.score_toxicity(docs, model, score_col="toxicity_score", keep_text=True)
    return scored.where(F.col("toxicity_score") < jobs.TOXIC_SCORE).select(*docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete lines that an earlier document has; documents that lose all their text go."""
    cut = line_dedup.delete_repeated_lines(docs, count_col="n_cut_lines")
    left = cut.where((F.col("n_cut_lines") == 0) | (F.length(F.trim("text")) > 0))
    size = F.when(F.col("n_cut_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", size).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id, and of its repeated rows one."""
    groups = jaccard_join.link_near_copies(docs)
    extra = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold test items."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, packed four bytes an id."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_tokens.encode_texts(docs.select("doc_id", "text"), model)
    return encoded.select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", delete_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one kept."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
