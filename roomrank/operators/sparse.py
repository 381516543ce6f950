"""Sparse feature rows: encoding, parsing, the intercept entry and explosion.

A sparse row holds ``features ARRAY<STRUCT<feature INT, value DOUBLE>>``
with 1-based feature indices; NULL and zero values are left out, so a
missing entry means zero. The intercept is feature 0 with value 1 and is
added only when training or scoring, never written to files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomrank import schema as S
from roomrank.functions.columns import DOUBLE_PATTERN

ENTRY_TYPE = T.StructType(
    [T.StructField("feature", T.IntegerType(), True), T.StructField("value", T.DoubleType(), True)]
)
FEATURES_TYPE = T.ArrayType(ENTRY_TYPE, True)


def entry(feature: Column | int, value: Column) -> Column:
    f = F.lit(feature) if isinstance(feature, int) else feature
    return F.struct(f.cast("int").alias("feature"), value.cast("double").alias("value"))


def sparse_features(columns: Sequence[str]) -> Column:
    """The 1-based sparse array of the given columns, NULL and 0 left out."""
    entries = F.array(*[entry(i + 1, F.col(c)) for i, c in enumerate(columns)])
    kept = F.filter(entries, lambda e: e["value"].isNotNull() & (e["value"] != F.lit(0.0)))
    return kept.cast(FEATURES_TYPE)


def encode_sparse(
    df: DataFrame,
    columns: Sequence[str] = tuple(S.FEATURE_COLUMNS),
    label: str | None = S.LABEL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Dense columns to ``(keep..., label, features)``.

    The label is the named column as a double; with ``label=None`` every row
    gets label 1. A row with no kept entry gets an empty array.
    """
    label_col = F.col(label).cast("double") if label else F.lit(1.0)
    return df.select(*keep, label_col.alias("label"), sparse_features(columns).alias("features"))


def add_bias(df: DataFrame, col: str = "features") -> DataFrame:
    """Append the intercept entry (0, 1.0) to every sparse row."""
    bias = entry(S.INTERCEPT_FEATURE, F.lit(1.0))
    return df.withColumn(col, F.array_append(F.coalesce(F.col(col), F.array().cast(FEATURES_TYPE)), bias))


def explode_features(df: DataFrame, keep: Sequence[str] = ("rowid", "label"), col: str = "features") -> DataFrame:
    """One row per entry: ``(keep..., feature, value)``."""
    return df.select(*keep, F.inline(F.col(col)))


def split_entries(text: Column) -> Column:
    """Space-separated tokens of a sparse line after the label, in order."""
    tokens = F.split(F.trim(text), " +")
    return F.filter(F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))), lambda t: t != F.lit(""))


def parse_features(text: Column) -> Column:
    """All entries of a sparse line, in line order, parsed leniently."""

    def one(tok: Column) -> Column:
        colon = F.instr(tok, ":")
        idx_text = F.when(colon > 0, F.substring_index(tok, ":", 1)).otherwise(tok)
        val_text = F.when(colon > 0, F.substr(tok, colon + F.lit(1)))
        idx = F.when(idx_text.rlike(r"^[+-]?[0-9]+\z"), idx_text.try_cast("int"))
        return F.struct(idx.alias("feature"), F.when(val_text.rlike(DOUBLE_PATTERN), val_text.try_cast("double")).alias("value"))

    return F.transform(split_entries(text), one).cast(FEATURES_TYPE)


def label_code(token: Column) -> Column:
    """Sparse labels '1'/'+1' to 1 and '0'/'-1' to 0; anything else NULL."""
    return (
        F.when(token.isin("1", "+1"), F.lit(1))
        .when(token.isin("0", "-1"), F.lit(0))
        .otherwise(F.lit(None))
        .cast("int")
    )


def recode_labels(lines: DataFrame, keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Recode the label token of non-blank sparse lines; the rest stays as text."""
    text = F.ltrim(F.col("line"))
    label_tok = F.substring_index(text, " ", 1)
    rest = F.when(F.instr(text, " ") > 0, F.substr(text, F.instr(text, " ") + F.lit(1))).otherwise(F.lit(""))
    return lines.where(text != F.lit("")).select(*keep, label_code(label_tok).alias("label"), rest.alias("rest"))


def parse_sparse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split LIBSVM-style lines into good rows and quarantined lines.

    Blank lines are skipped. A line is bad when its label is not one of
    '1', '+1', '0', '-1', when an entry's index is not a whole number of 1 or
    more, its value not a finite number, or an index repeats. Good rows get
    ``(file, line_no, label, features)`` with entries sorted by index; bad
    lines ``(file, line_no, line, reason)``.
    """
    text = F.trim(F.regexp_replace(F.col("line"), r"\r\z", ""))
    tokens = F.split(text, " +")
    parsed = lines.where(text != F.lit("")).select(
        "file",
        "line_no",
        "line",
        label_code(F.element_at(tokens, 1)).alias("label"),
        parse_features(text).alias("features"),
    )
    bad_entry = F.exists(
        "features",
        lambda e: e["feature"].isNull()
        | (e["feature"] < F.lit(1))
        | e["value"].isNull()
        | F.isnan(e["value"])
        | (F.abs(e["value"]) == F.lit(float("inf"))),
    )
    repeated = F.size(F.array_distinct(F.transform("features", lambda e: e["feature"]))) != F.size("features")
    reason = (
        F.when(F.col("label").isNull(), F.lit("bad label"))
        .when(bad_entry, F.lit("bad entry"))
        .when(repeated, F.lit("repeated index"))
    )
    checked = parsed.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull()).select(
        "file",
        "line_no",
        "label",
        F.array_sort("features", lambda a, b: F.when(a["feature"] < b["feature"], -1).when(a["feature"] > b["feature"], 1).otherwise(0)).alias("features"),
    )
    bad = checked.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    return good, bad


def libsvm_text(df: DataFrame, label: str = "label", features: str = "features") -> Column:
    """``label idx:value ...`` text; labels and values as shortest decimals."""
    from roomrank.functions.columns import shortest_decimal

    entries = F.transform(
        features, lambda e: F.concat(e["feature"].cast("string"), F.lit(":"), shortest_decimal(e["value"]))
    )
    return F.concat_ws(" ", shortest_decimal(F.col(label)), F.array_join(entries, " "))


def sparse_rows_tsv(df: DataFrame) -> Column:
    """``rowid<TAB>label<TAB>idx:value,idx:value`` text of sparse rows."""
    from roomrank.functions.columns import shortest_decimal

    entries = F.transform(
        "features", lambda e: F.concat(e["feature"].cast("string"), F.lit(":"), shortest_decimal(e["value"]))
    )
    return F.concat_ws(
        "\t", F.col("rowid").cast("string"), shortest_decimal(F.col("label")), F.array_join(entries, ",")
    )


def parse_sparse_rows_tsv(lines: DataFrame, col: str = "value") -> DataFrame:
    """Tab-separated sparse rows back to ``(rowid BIGINT, label DOUBLE, features)``."""
    parts = F.split(F.col(col), "\t", -1)
    entries_text = F.element_at(parts, 3)
    entries = F.when(
        F.coalesce(entries_text, F.lit("")) == F.lit(""), F.array().cast(FEATURES_TYPE)
    ).otherwise(
        F.transform(
            F.split(entries_text, ","),
            lambda t: F.struct(
                F.substring_index(t, ":", 1).try_cast("int").alias("feature"),
                F.substr(t, F.instr(t, ":") + F.lit(1)).try_cast("double").alias("value"),
            ),
        )
    )
    return lines.select(
        F.element_at(parts, 1).try_cast("bigint").alias("rowid"),
        F.element_at(parts, 2).try_cast("double").alias("label"),
        entries.cast(FEATURES_TYPE).alias("features"),
    )
