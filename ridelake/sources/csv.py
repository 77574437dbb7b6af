"""CSV conversion and the two CSV readers of the pipeline.

* :func:`with_row_index` numbers rows in file order without a sort.
* :func:`trip_rows_as_text` turns every value into its CSV cell text.
* :func:`write_csv` writes a header and the rows, replacing the target.
* :func:`read_csv_strings` reads cells as text with blanks as '' (producer).
* :func:`read_csv_typed` reads cells with a schema, blanks missing (fare model).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.joins import bounded_broadcast

ROW_INDEX = "row_index"
# Marks a NULL cell when NULL and '' must stay apart in a CSV round trip.
NULL_MARK = "\\N"


def with_row_index(spark: SparkSession, path: str, fmt: str = "parquet", first: int | None = None) -> DataFrame:
    """Read a table and add ``row_index``: the 0-based position of each row in
    file order (rows within a file, files in name order).

    Each row's position within its file comes from the reader
    (``_metadata.row_index``); the per-file offsets are a running sum over
    one row per file, joined back by broadcast.  No sort of the rows is
    needed.  With ``first``, only that many rows are returned, and files that
    start after them are not read.
    """
    raw = spark.read.format(fmt).load(path)
    data_cols = raw.columns
    located = raw.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos")
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per file: a window over the whole small table is cheap.
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    if first is not None:
        last_file = offsets.where(F.col("_offset") < first).agg(F.max("_file")).first()[0]
        located = located.where(F.col("_file") <= F.lit(last_file))
    indexed = located.join(bounded_broadcast(offsets), "_file")
    indexed = indexed.select((F.col("_offset") + F.col("_pos")).cast("long").alias(ROW_INDEX), *data_cols)
    return indexed if first is None else indexed.where(F.col(ROW_INDEX) < first)


def mark_texts(df: DataFrame) -> DataFrame:
    """Texts that look like the NULL mark get one more backslash."""
    return _texts(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))


def unmark_texts(df: DataFrame) -> DataFrame:
    """Undo :func:`mark_texts`."""
    return _texts(df, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, 2, 1 << 30)).otherwise(c))


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f.name)) for f in df.schema if isinstance(f.dataType, T.StringType)})


def _plain_decimal(text):
    """Java's shortest digits of a double without an exponent: '1.0E-4' is
    '0.0001' and '1.0E7' is '10000000.0'.  Values that need more than 18
    integer or 20 fraction digits keep the exponent form."""
    widened = text.try_cast("decimal(38,20)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(widened, r"0+$", ""), r"\.$", ".0")
    exact = trimmed.try_cast("double") == text.try_cast("double")
    return F.when(text.contains("E") & exact, trimmed).otherwise(text)


def cell_text(column: str, dtype: T.DataType):
    """The CSV text of a value: integers as integer text, doubles as the
    shortest decimal that reads back to the same double (no exponent),
    timestamps as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it is
    not zero; NULL stays NULL."""
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _plain_decimal(c.cast("string"))
    return c.cast("string")


def rows_as_text(df: DataFrame) -> DataFrame:
    """Every column as its CSV cell text (NULL stays NULL)."""
    return df.select(*[cell_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, null_mark: str | None = None) -> None:
    """Write ``df`` as UTF-8 CSV with a header, replacing ``path``.

    Cells holding a comma, quote or line break are quoted and white space is
    kept.  NULL is an empty cell unless ``null_mark`` is given; an empty text
    is written as ``""``.
    """
    writer = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_mark is not None:
        writer = writer.option("nullValue", null_mark)
    writer.csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a CSV the way the message producer does: header names, every cell
    text, an empty cell as '' and never NULL, no type inference."""
    if columns is None:
        raw = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        raw = (
            spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return raw.fillna("")


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, null_mark: str | None = None) -> DataFrame:
    """Read a CSV with the given column types; an empty cell is missing."""
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("mode", "FAILFAST")
    )
    if null_mark is not None:
        reader = reader.option("nullValue", null_mark)
    return reader.csv(path)
