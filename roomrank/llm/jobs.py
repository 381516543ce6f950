"""Jobs of this package over the shared tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank.llm import (
    decontaminate, jaccard_join, language, line_dedup, nearest, page_text, periodic_runs, piece_tokens, repeated_passages, sharding, toxicity, whitening,
)
from roomrank.session import read_table

#: Texts with at least this toxicity score count as toxic.
TOXIC_SCORE = 0.3


def _fold(folds: int) -> Column:
    """A fixed fold of each document, for holding rows out."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_token_digests(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document; return lengths and digests of ids and decoded text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = piece_tokens.encode_texts(docs, model, decoded_col="text")
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.link_near_copies(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold test items."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_lines(docs)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Learn from labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(_fold(4) != 2)
    return toxicity.learn_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; one fold of four is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one fold of three is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = language.learn_languages(docs.where(_fold(3) != 1).select("text", "lang"))
    found = language.detect_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    found = page_text.extract_articles(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    table = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(table, table.where(F.col("vec_id") % 50 == 0))


def passages_in_several_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages.repeated_passages(read_table(spark, data_dir, "documents"), least=50)


def run_digests(docs: DataFrame) -> DataFrame:
    """Of every text the number of runs, the one with most periods, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.collapse_runs(docs)

    def better(best: Column, run: Column) -> Column:
        # Exponents are compared as fractions; runs come by start and period, so the first of equals stays.
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best["period"].isNull() | more, run).otherwise(best)

    none = F.struct(*[F.lit(None).cast("long").alias(c) for c in ("start", "length", "period")])
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.aggregate("runs", none, better)
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """The shard and the place in it of every document; ids decide, so a further shard moves only what fills it."""
    placed = sharding.place_documents(read_table(spark, data_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 widest components; deviations beyond 64 bits are null."""
    white = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
