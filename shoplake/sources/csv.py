"""Seed files in CSV: read as text, then converted to the table's types.

Fields are read as strings with the header skipped (exactly one line) and then
cast, so a malformed number or date shows up as a checkable value instead of an
unreadable file.  Quoting follows the usual CSV rules (``"a ""b"", c"`` is
``a "b", c``).  An unquoted empty field is NULL and ``""`` an empty text.  ``multiLine`` stays
off unless asked for, because it stops a file from being split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.quality import SOURCE_DEFAULTS
from shoplake.plans.concurrency import run_together
from shoplake.schemas import ALL_TABLES, TableSpec

# Spark tells ``""`` from an empty field only if NULL has a marker; the source database's texts never hold this one.
NULL_MARKER = "\0"


def _reader(spark: SparkSession, columns: list[str], sep: str, null_value: str | None, multiline: bool, mode: str):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
        .option("multiLine", str(multiline).lower())
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader


def csv_load_positional(
    spark: SparkSession, path: str, spec: TableSpec, sep: str = ",", null_value: str = NULL_MARKER, multiline: bool = False
) -> DataFrame:
    """Bind fields to the table's columns in table order and cast them to its types.

    A line with the wrong number of fields fails the read.
    """
    raw = _reader(spark, spec.columns, sep, null_value, multiline, "FAILFAST").csv(path)
    return spec.conform(raw)


def csv_load_columns(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    file_columns: list[str],
    sep: str = ",",
    null_value: str = NULL_MARKER,
    multiline: bool = False,
) -> DataFrame:
    """Read a file whose fields are ``file_columns`` and return the table's columns, cast.

    Table columns the file lacks get the default that the source database declares, or NULL.
    """
    raw = _reader(spark, file_columns, sep, null_value, multiline, "FAILFAST").csv(path)
    defaults = SOURCE_DEFAULTS.get(spec.name, {})
    out = [
        (F.col(f.name) if f.name in file_columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in spec.schema.fields
    ]
    return raw.select(*out)


def _files_by_header(reader: Callable[[], DataFrameReader], spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path``, grouped by their header line; empty files are left out."""
    files = [row.path for row in spark.read.format("binaryFile").load(path).select("path").collect()]  # names only
    headers = run_together([lambda f=f: tuple(reader().csv(f).columns) for f in files])
    groups: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files, strict=True):
        if header:
            groups.setdefault(header, []).append(file)
    return groups


def csv_load_by_name(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    converters: dict[str, Callable[[Column], Column]] | None = None,
    sep: str = ",",
    null_value: str = NULL_MARKER,
    multiline: bool = False,
) -> DataFrame:
    """Bind fields by header name, ignore other columns, and convert each field.

    Each file is bound by its own header, so files may differ in the order and the set
    of their columns.  Columns that a file lacks get the default that the source
    database declares, or NULL.  ``converters`` maps a column to a function of the text
    column (for example ``parse_int``, ``blank_to_null`` or ``parse_true``); other columns
    are cast, where an empty text is NULL unless the column holds text.  ``multiline``
    allows line breaks inside quotes; lines then end in ``\\n`` alone, and a file goes to one
    task as a whole.
    """

    def reader() -> DataFrameReader:
        plain = spark.read.option("header", "true").option("sep", sep).option("escape", '"').option("nullValue", null_value)
        return plain.option("multiLine", "true").option("lineSep", "\n") if multiline else plain

    converters, defaults = converters or {}, SOURCE_DEFAULTS.get(spec.name, {})
    parts = []
    for header, files in _files_by_header(reader, spark, path).items():
        raw = reader().schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(files)
        out = []
        for f in spec.schema.fields:
            if f.name not in header:
                value = F.lit(defaults.get(f.name))
            elif f.name in converters:
                value = converters[f.name](F.col(f.name))
            else:
                value = F.col(f.name) if isinstance(f.dataType, T.StringType) else F.nullif(F.col(f.name), F.lit(""))
            out.append(value.cast(f.dataType).alias(f.name))
        parts.append(raw.select(*out))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], spec.schema)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with header lines that ``csv_load_by_name`` reads back unchanged (``multiline``).

    NULL becomes an empty field and an empty text ``""``; times keep their microseconds.
    The files are compressed with gzip: text with line breaks is read file by file anyway.
    """
    writer = df.write.mode("overwrite").option("header", "true").option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path, compression="gzip")


class CsvExports:
    """The source tables from a folder of CSV exports, one file or folder ``<table>.csv`` each: ``exports["shop_orders"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        return csv_load_by_name(self.spark, f"{self.folder}/{table}.csv", ALL_TABLES[table], multiline=True)
