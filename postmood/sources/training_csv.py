"""The headerless seven-column training file.

Layout of one record: ``id,text,ratio_pos_words,ratio_neg_words,no_words,no_chars,label``.

Two ways in:

* :func:`parse_training_lines` validates raw lines (one record per line) field
  by field and splits them into valid rows and quarantined lines. It never
  guesses: a line either has exactly seven well-formed fields or is rejected.
* :func:`read_training_csv` reads a CSV folder written by
  :func:`write_training_csv` with the declared schema, failing on any
  malformed record. The pair round-trips every row exactly, including empty
  text, null ratios and text holding tabs, newlines or edge spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.functions.rows import rows_where

TRAINING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("ratio_pos_words", T.DoubleType()),
    T.StructField("ratio_neg_words", T.DoubleType()),
    T.StructField("no_words", T.IntegerType()),
    T.StructField("no_chars", T.IntegerType()),
    T.StructField("label", T.StringType()),
])
TRAINING_COLUMNS = [f.name for f in TRAINING_SCHEMA.fields]
LABELS = ("positive", "negative")

# One CSV field: double-quoted (commas are data, "" is a quote) or bare.
# Possessive quantifiers keep long fields from deep regex recursion.
_QUOTED = r'"(?:[^"]++|"")*+"'
_BARE = r'[^,"]*+'
_FIELD = f"(?:{_QUOTED}|{_BARE})"
_SEVEN_FIELDS = "^" + ",".join([_FIELD] * 7) + r"\z"
_EACH_FIELD = f"(?<=^|,){_FIELD}(?=,|\\z)"

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^(?:-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN)\z"

# What a number beyond the range of doubles is read as.
_INFINITE = (float("inf"), float("-inf"))


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def _whole_number(field: Column, type_name: str) -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast(type_name))


def _with_validation(lines: DataFrame) -> DataFrame:
    """Add the seven typed fields and a non-null ``_valid`` flag to each line.

    The work is staged in separate projections (shape check, field split,
    unquoting, typing, validity) so each regular expression runs once per
    line; one nested expression would repeat the split for every use of a
    field.
    """
    line = F.col("line")
    shaped = lines.select("line_no", "line", F.coalesce(line.rlike(_SEVEN_FIELDS), F.lit(False)).alias("_shaped"))
    split = shaped.select(
        "line_no", "line", "_shaped",
        F.when(F.col("_shaped"), F.regexp_extract_all(line, F.lit(_EACH_FIELD), 0)).alias("_fields"),
    )
    raw = split.select("line_no", "line", "_shaped", *[F.get("_fields", i).alias(f"_r{i}") for i in range(7)])
    fields = raw.select("line_no", "line", "_shaped", *[_unquote(F.col(f"_r{i}")).alias(f"_f{i}") for i in range(7)])
    f = [F.col(f"_f{i}") for i in range(7)]
    typed = fields.select(
        "line_no", "line", "_shaped",
        _whole_number(f[0], "bigint").alias("id"),
        f[1].alias("text"),
        f[2].rlike(_DECIMAL).alias("_pos_ok"),
        f[3].rlike(_DECIMAL).alias("_neg_ok"),
        f[2].try_cast("double").alias("_pos"),
        f[3].try_cast("double").alias("_neg"),
        _whole_number(f[4], "int").alias("no_words"),
        _whole_number(f[5], "int").alias("no_chars"),
        f[6].alias("label"),
    )

    def ratio(ok: str, value: str) -> Column:
        v = F.col(value)
        return F.when(F.col(ok) & ~F.isnan(v), v)

    valid = (
        F.col("_shaped")
        & F.col("id").isNotNull()
        & F.col("_pos_ok") & F.col("_pos").isNotNull() & ~F.col("_pos").isin(*_INFINITE)
        & F.col("_neg_ok") & F.col("_neg").isNotNull() & ~F.col("_neg").isin(*_INFINITE)
        & F.col("no_words").isNotNull()
        & F.col("no_chars").isNotNull()
        & F.col("label").isin(*LABELS)
    )
    return typed.select(
        "line_no", "line",
        "id", "text",
        ratio("_pos_ok", "_pos").alias("ratio_pos_words"),
        ratio("_neg_ok", "_neg").alias("ratio_neg_words"),
        "no_words", "no_chars", "label",
        F.coalesce(valid, F.lit(False)).alias("_valid"),
    )


def parse_training_lines(lines: DataFrame) -> DataFrame:
    """Valid records of ``lines`` (``line_no``, ``line``) as typed rows.

    A field may be double-quoted; inside quotes commas are data and ``""`` is
    one quote. ``id`` is a 64-bit integer, the ratios are decimal or exponent
    numbers or ``NaN`` (read as null), the counts are 32-bit integers and the
    label is exactly ``positive`` or ``negative``. Only text may hold spaces.
    """
    return rows_where(_with_validation(lines), "_valid", ["line_no", *TRAINING_COLUMNS])


def reject_training_lines(lines: DataFrame) -> DataFrame:
    """The lines :func:`parse_training_lines` drops, unchanged, for quarantine."""
    checked = _with_validation(lines).withColumn("_invalid", ~F.col("_valid"))
    return rows_where(checked, "_invalid", ["line_no", "line"])


def stage_training_lines(lines: DataFrame, path: str, columns: list[str] = TRAINING_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Validate ``lines`` once, write each line's fields or the rejected line to ``path`` and read both sides back.

    Returns (valid rows with ``line_no`` and ``columns``, rejected lines). Jobs that use the
    parsed rows several times (fit, evaluate, reload check) read this written
    table instead of parsing the file again, and its lineage ends at the
    write, so a lost executor recomputes nothing upstream.
    """
    # The raw line is kept for rejected lines only; beside its parsed fields it would store the text twice.
    rejected = F.when(~F.col("_valid"), F.col("line")).alias("line")
    _with_validation(lines).select("line_no", *columns, rejected, "_valid").write.parquet(path)
    staged = lines.sparkSession.read.parquet(path)
    rows = staged.filter(F.col("_valid")).select("line_no", *columns)
    rejects = staged.filter(~F.col("_valid")).select("line_no", "line")
    return rows, rejects


def with_ratios(rows: DataFrame) -> DataFrame:
    """Rows whose two ratios are present: the rows a model learns from."""
    return rows.filter(F.col("ratio_pos_words").isNotNull() & F.col("ratio_neg_words").isNotNull())


def training_rows(lines: DataFrame) -> DataFrame:
    """Valid rows whose ratios are not null: the rows a model learns from."""
    checked = _with_validation(lines).withColumn(
        "_model_row", F.col("_valid") & F.col("ratio_pos_words").isNotNull() & F.col("ratio_neg_words").isNotNull()
    )
    return rows_where(checked, "_model_row", ["line_no", *TRAINING_COLUMNS])


_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "lineSep": "\n",
}


def write_training_csv(rows: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 1_000_000) -> None:
    """Write rows in the seven-column headerless layout.

    Null ratios are written as ``NaN``, the trainer's marker for a missing
    ratio. Text is quoted whenever it holds a comma, quote or line break, and
    empty text is written as ``""``, so the file reads back exactly with
    :func:`read_training_csv`. That reader takes a bare ``\\N`` field as null,
    which scored text (letters and white space only) never is. ``mode`` is
    Spark's save mode; the default refuses to touch an existing folder. A text
    may hold line breaks, so one task reads a whole file; ``rows_per_file``
    bounds what it gets.
    """
    nan = F.lit(float("nan"))
    out = rows.select(
        F.col("id").cast("bigint"),
        F.col("text").cast("string"),
        F.coalesce(F.col("ratio_pos_words").cast("double"), nan).alias("ratio_pos_words"),
        F.coalesce(F.col("ratio_neg_words").cast("double"), nan).alias("ratio_neg_words"),
        F.col("no_words").cast("int"),
        F.col("no_chars").cast("int"),
        F.col("label").cast("string"),
    )
    out.write.mode(mode).options(**_CSV_OPTIONS).option("quoteAll", "false").option("maxRecordsPerFile", rows_per_file).csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a training CSV folder with the declared schema, failing on malformed records."""
    raw = (
        spark.read.schema(TRAINING_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("nullValue", "\\N")
        .csv(path)
    )
    nan_to_null = {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in ("ratio_pos_words", "ratio_neg_words")}
    return raw.withColumns(nan_to_null)
