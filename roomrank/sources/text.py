"""Delimited text drops: typed parsing with quarantine, export and round trips.

A text drop arrives as lines ``(file, line_no, line)``. ``read_lines``
produces that form from files, with per-file line numbers computed without
reading a file in one task; the parsers take it and split the lines into
typed good rows and quarantined bad lines with a reason, so one bad line
never fails a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from roomrank import schema as S
from roomrank.functions.columns import DOUBLE_PATTERN, shortest_decimal

INT_PATTERN = r"^[+-]?[0-9]+\z"


def read_lines(spark: SparkSession, path, file_col: str = "file", base: str | None = None) -> DataFrame:
    """Read text files as ``(file, line_no, line)`` with 1-based line numbers per file.

    ``path`` is a folder, a file or a list of them. When the folder is
    partitioned by ``file=<name>`` directories, the file name is that
    partition value; otherwise it is the file's path. Lines split on ``\\n``
    only, so a carriage return stays part of its line.

    A file may be split across tasks: within a split, lines come in order,
    so a line's number is its position in its split plus the line count of
    the file's earlier splits. The per-split counts form a small table (one
    row per split) whose running sums give the offsets.
    """
    reader = spark.read.option("lineSep", "\n")
    if base is not None:
        reader = reader.option("basePath", base)
    text = reader.text(path if isinstance(path, str) else list(path))
    name = F.col(file_col) if file_col in text.columns else F.col("_metadata.file_path")
    raw = text.select(
        F.col("value").alias("line"),
        name.cast("string").alias("_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    split_key = ["_name", "_path", "_start"]
    splits = raw.groupBy(*split_key).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    per_file = Window.partitionBy("_name").orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    return raw.join(_broadcast_if_small(offsets), split_key).select(
        F.col("_name").alias(file_col),
        (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("long").alias("line_no"),
        "line",
    )


def write_lines_by_file(lines: DataFrame, path: str, file_col: str = "file", mode: str = "overwrite") -> None:
    """Write ``(file, line_no, line)`` rows as one text file per source file, lines in order.

    The folder is partitioned by ``file=<name>``; all lines of one file go to
    one task, sorted by line number, so they are written in order.
    """
    (
        lines.repartition(F.col(file_col))
        .sortWithinPartitions(file_col, "line_no")
        .select(file_col, F.col("line").alias("value"))
        .write.mode(mode)
        .partitionBy(file_col)
        .option("lineSep", "\n")
        .text(path)
    )


def _broadcast_if_small(df: DataFrame, limit: int = 200_000) -> DataFrame:
    """Broadcast the per-split offsets (a path and four numbers a row, a few
    hundred bytes) when there are at most ``limit`` splits."""
    return F.broadcast(df) if df.count() <= limit else df


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


INT_TOKEN = r"[+-]?[0-9]+"
DOUBLE_TOKEN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _null_token_pattern(null_tokens: Sequence[str]) -> str:
    import re

    return "|".join(re.escape(t) for t in null_tokens)


def _field_pattern(dtype: T.DataType, null_tokens: Sequence[str], sep: str) -> str:
    import re

    nulls = _null_token_pattern(null_tokens)
    if isinstance(dtype, T.StringType):
        body = f"[^{re.escape(sep)}]*"
    elif isinstance(dtype, (T.IntegerType, T.LongType)):
        body = INT_TOKEN
    elif isinstance(dtype, T.DoubleType):
        body = DOUBLE_TOKEN
    else:
        raise TypeError(f"unsupported field type {dtype}")
    return f"(?:{body}|{nulls})" if nulls else f"(?:{body})"


def line_pattern(columns: Sequence[tuple[str, T.DataType]], null_tokens: Sequence[str], sep: str = ",") -> str:
    """One regex that accepts a line whose fields all have the right form."""
    import re

    return "^" + re.escape(sep).join(_field_pattern(t, null_tokens, sep) for _, t in columns) + r"\z"


def typed_field(text: Column, dtype: T.DataType, null_tokens: Sequence[str]) -> tuple[Column, Column]:
    """(value, ok) for one text field of the given type.

    A NULL token gives NULL and is fine. INT and BIGINT fields must be whole
    numbers in range; DOUBLE fields plain decimal numbers; neither may have
    surrounding spaces. Strings are taken as they are.
    """
    is_null = text.isin(*null_tokens) if null_tokens else F.lit(False)
    if isinstance(dtype, T.StringType):
        return F.when(~is_null, text), F.lit(True)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        name = "int" if isinstance(dtype, T.IntegerType) else "bigint"
        value = F.when(text.rlike(INT_PATTERN), text.try_cast(name))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))
    else:
        raise TypeError(f"unsupported field type {dtype}")
    return F.when(~is_null, value), is_null | value.isNotNull()


def _cast_name(dtype: T.DataType) -> str | None:
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, T.DoubleType):
        return "double"
    return None


def parse_delimited(
    lines: DataFrame,
    columns: Sequence[tuple[str, T.DataType]],
    null_tokens: Sequence[str],
    sep: str = ",",
    header: bool = True,
    keep: Sequence[str] = ("file", "line_no"),
) -> tuple[DataFrame, DataFrame]:
    """Split delimited lines into typed rows and quarantined lines.

    A trailing carriage return is removed and empty lines are skipped. With
    ``header`` a line equal to the column names joined by ``sep`` is skipped
    as well. A line must have exactly one field per column and every field
    must have its column's form (one regex over the whole line checks all of
    them) and fit its type's range; otherwise it goes to the quarantine
    ``(keep..., line, reason)``.
    """
    names = [c for c, _ in columns]
    text = strip_cr(F.col("line"))
    base = lines.select(*keep, F.col("line"), text.alias("_text")).where(F.col("_text") != F.lit(""))
    if header:
        base = base.where(F.col("_text") != F.lit(sep.join(names)))
    fields = F.split(F.col("_text"), sep_pattern(sep), -1)
    # Validated lines are converted by the built-in CSV reader: NULL tokens
    # are blanked first (a blank field reads as NULL), quoting is off, and a
    # number that does not fit its type marks the record as corrupt.
    nulls = [t for t in null_tokens if t != ""]
    normalised = F.col("_text")
    if nulls:
        import re

        esc = re.escape(sep)
        normalised = F.regexp_replace(
            normalised, f"(?<=^|{esc})(?:{_null_token_pattern(nulls)})(?={esc}|$)", ""
        )
    ddl = ", ".join(f"`{n}` {t.simpleString()}" for n, t in columns) + ", `_corrupt` string"
    options = {
        "sep": sep,
        "quote": "\u0000",
        "escape": "\u0000",
        "nullValue": "",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt",
    }
    staged = base.select(
        *keep,
        "line",
        F.size(fields).alias("_n"),
        F.col("_text").rlike(line_pattern(columns, null_tokens, sep)).alias("_form_ok"),
        F.from_csv(normalised, ddl, options).alias("_v"),
    )
    reason = (
        F.when(
            F.col("_n") != F.lit(len(columns)),
            F.concat(F.lit(f"expected {len(columns)} fields, got "), F.col("_n").cast("string")),
        )
        .when(~F.col("_form_ok"), F.lit("a field is not a value of its column's type"))
        .when(F.col("_v._corrupt").isNotNull(), F.lit("a number is out of its column's range"))
    )
    checked = staged.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull()).select(*keep, *[F.col(f"_v.{n}").alias(n) for n in names])
    bad = checked.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
    return good, bad


def sep_pattern(sep: str) -> str:
    """A regex that matches the separator literally."""
    import re

    return re.escape(sep)


def parse_impression_lines(lines: DataFrame, keep: Sequence[str] = ("file", "line_no")) -> tuple[DataFrame, DataFrame]:
    """The 54-column log drops: NULL tokens '', '\\N' and 'NULL'; headers skipped."""
    return parse_delimited(lines, S.IMPRESSION_COLUMNS, S.NULL_TOKENS, header=True, keep=keep)


FEATURE_FIELDS: list[tuple[str, T.DataType]] = [(c, S.IMPRESSION_TYPES[c]) for c in S.FEATURE_VIEW_COLUMNS]


def parse_feature_lines(lines: DataFrame, keep: Sequence[str] = ("file", "line_no")) -> tuple[DataFrame, DataFrame]:
    """The 19-column feature exports: no header (the first line is data), '\\N' is NULL."""
    return parse_delimited(lines, FEATURE_FIELDS, ("\\N",), header=False, keep=keep)


def sentinel_to_null(lines: DataFrame, token: str = "\\N", sep: str = ",") -> DataFrame:
    """One row per field ``(file, line_no, pos, field)``; the token becomes NULL."""
    text = strip_cr(F.col("line"))
    fields = F.split(text, sep_pattern(sep), -1)
    return (
        lines.where(text != F.lit(""))
        .select("file", "line_no", F.posexplode(fields).alias("_pos", "_field"))
        .select(
            "file",
            "line_no",
            (F.col("_pos") + F.lit(1)).cast("int").alias("pos"),
            F.when(F.col("_field") != F.lit(token), F.col("_field")).alias("field"),
        )
    )


def cast_feature_fields(lines: DataFrame, token: str = "\\N") -> DataFrame:
    """Feature lines with exactly 19 fields, each cast leniently: NULL when not a number.

    Unlike ``parse_feature_lines`` no row is dropped for a bad value.
    """
    text = strip_cr(F.col("line"))
    fields = F.split(text, ",", -1)
    base = lines.where(text != F.lit("")).select("file", "line_no", fields.alias("_f")).where(
        F.size("_f") == F.lit(len(FEATURE_FIELDS))
    )
    cols = []
    for i, (name, dtype) in enumerate(FEATURE_FIELDS):
        value, _ = typed_field(F.get(F.col("_f"), i), dtype, (token,))
        cols.append(value.alias(name))
    return base.select("file", "line_no", *cols)


def delimited_text(df: DataFrame, columns: Sequence[str] | None = None, sep: str = ",", null: str = "\\N") -> Column:
    """One text line per row: values joined by ``sep``, NULL as ``null``.

    Numbers are written as shortest decimals, whole numbers without a point.
    """
    cols = columns or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)

    def text(c: str) -> Column:
        t = types[c]
        if isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
            v = shortest_decimal(F.col(c))
        else:
            v = F.col(c).cast("string")
        return F.coalesce(v, F.lit(null))

    return F.concat_ws(sep, *[text(c) for c in cols])


def export_delimited(df: DataFrame, path: str, sep: str = ",", null: str = "\\N") -> None:
    """Overwrite ``path`` with the rows as delimited text part files (no header)."""
    df.select(delimited_text(df, sep=sep, null=null).alias("value")).write.mode("overwrite").option(
        "lineSep", "\n"
    ).text(path)


def write_text(lines: DataFrame, path: str, col: str = "value") -> None:
    """Overwrite ``path`` with one text line per row."""
    lines.select(F.col(col).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = False, null: str = "\\N") -> DataFrame:
    """Lay a declared schema over delimited files; values that do not parse become NULL."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("nullValue", null)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True, null: str | None = None) -> DataFrame:
    """Read delimited files with names from the header line and types guessed from the text."""
    reader = spark.read.option("header", str(header).lower()).option("inferSchema", "true")
    if null is not None:
        reader = reader.option("nullValue", null)
    return reader.csv(path)
