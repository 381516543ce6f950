"""Jobs over sparse ``label idx:value`` text: parse, number, score, evaluate.

The text arrives as ``libsvm_lines (file, line_no, line)``. Good lines
become numbered sparse rows ``(rowid, file, line_no, label, features)``;
bad lines go to a quarantine table with a reason.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank.operators import linear as L
from roomrank.operators import sampling as SA
from roomrank.operators import sparse as SP
from roomrank.plans.common import averaged_linear_model
from roomrank.session import TableStore, default_store, read_table, scratch_path
from roomrank.sources import text as TX

log = logging.getLogger(__name__)


def sparse_rows(lines: DataFrame, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Good lines numbered 1..n by (file, line_no), and the quarantine."""
    good, bad = SP.parse_sparse_lines(lines)
    numbered = SA.assign_row_ids(good, [F.col("file").asc(), F.col("line_no").asc()], tiebreak=False)
    rows = numbered.select("rowid", "file", "line_no", "label", "features")
    if store is not None:
        bad = store.save(bad, "sparse_quarantine")
        rows = store.save(rows, "sparse_rows")
    return rows, bad


def libsvm_to_sparse_rows(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """Parse sparse lines into numbered rows; store rows and quarantine, export TSV."""
    store = default_store(spark)
    rows, bad = sparse_rows(read_table(spark, data_dir, "libsvm_lines"), store)
    TX.write_text(rows.select(SP.sparse_rows_tsv(rows).alias("value")), export_path or scratch_path(spark, "sparse-tsv"))
    log.info("quarantined sparse lines: %d", bad.count())
    return rows


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = sparse_rows(read_table(spark, data_dir, "libsvm_lines"))
    return rows


def parse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every non-blank line, in line order, parsed leniently."""
    lines = read_table(spark, data_dir, "libsvm_lines")
    text = F.trim(TX.strip_cr(F.col("line")))
    return lines.where(text != F.lit("")).select("file", "line_no", SP.parse_features(text).alias("features"))


def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed labels to 0/1; the rest of each line untouched."""
    return SP.recode_labels(read_table(spark, data_dir, "libsvm_lines"))


def add_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.add_bias(_rows(spark, data_dir).select("rowid", "label", "features"))


def explode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = SP.add_bias(_rows(spark, data_dir).select("rowid", "label", "features"))
    return SP.explode_features(rows, keep=("rowid", "label"))


def join_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long entries with the averaged model's weight (NULL for unknown features)."""
    long_rows = explode_features(spark, data_dir)
    model = averaged_linear_model(spark, data_dir)
    return L.join_model_weights(long_rows, model).select("rowid", "feature", "value", "weight")


def sigmoid_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and probability per sparse row; NULL margin when no entry has a weight."""
    scored = L.predict_rows(_rows(spark, data_dir), averaged_linear_model(spark, data_dir))
    return scored.select("rowid", "margin", F.col("prob").alias("probability"))


def predict_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.predict_rows(_rows(spark, data_dir), averaged_linear_model(spark, data_dir)).select("rowid", "prob", "label")


def join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """True label beside predicted class and probability, joined on rowid."""
    rows = _rows(spark, data_dir)
    predicted = L.predict_rows(rows, averaged_linear_model(spark, data_dir))
    return rows.select("rowid", F.col("label").alias("actual")).join(
        predicted.select("rowid", F.col("label").alias("predicted"), F.col("prob").alias("probability")), "rowid"
    )


def sparse_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, row-id, distinct row-id, positive and empty-row counts of the sparse table."""
    rows = _rows(spark, data_dir)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rowid").alias("rowids"),
        F.count_distinct("rowid").alias("distinct_rowids"),
        F.count_if(F.col("label") == F.lit(1)).alias("positives"),
        F.count_if(F.size("features") == F.lit(0)).alias("empty"),
    )


def holdout_complement(rows: DataFrame, taken: DataFrame, key: str = "rowid") -> DataFrame:
    """Rows whose key was not drawn: a left anti join with the taken keys."""
    return rows.join(taken.select(key).distinct(), key, "left_anti")


def read_sparse_rows_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``rowid<TAB>label<TAB>i:v,i:v`` lines back into typed sparse rows."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return SP.parse_sparse_rows_tsv(lines)

