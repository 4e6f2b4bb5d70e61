"""CSV scans and sinks that keep text exact.

Spark's CSV defaults lose information: the writer trims edge blanks, ``\\"`` escaping is not
RFC 4180, a supplied schema binds columns by position, and a quoted empty field reads back as
null. These helpers write RFC 4180 CSV (doubled quotes, quoted line breaks), keep blanks,
bind columns by header name, and tell null from empty text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from mercato.session import written

# Text the reader gives a quoted empty field ("") so it is not confused with a missing value.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

# Tokens pandas' CSV reader turns into missing values by default.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "FAILFAST",
    "emptyValue": _EMPTY_MARK,
}


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of CSV part files, each with a header row.

    Null is written as an empty field and empty text as ``""``, so a read with
    :func:`scan_csv_typed` tells them apart."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def _raw_text(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    df = reader.csv(path)
    return df.select([F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                      for c in df.columns])


def scan_csv(spark: SparkSession, path: str, multi_line: bool = True,
             na_tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Read CSV with a header row; text equal to a missing-value token (``NA``, ``null``, ...)
    and empty fields become null. Every column is text; :func:`infer_types` and
    :func:`as_inferred` type it by its values, :func:`scan_csv_typed` by a schema."""
    df = _raw_text(spark, path, multi_line)
    tokens = list(na_tokens)
    return df.select([F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)).alias(c)
                      for c in df.columns])


# Text that reads as a whole number or as any number, blanks around it aside.
_WHOLE = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"
_NUMERIC = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"


def infer_types(text: DataFrame) -> DataFrame:
    """``column_name``, ``rows``, ``missing`` and ``inferred_type`` of each text column, by all its values.

    A column is ``bigint`` if all values are whole numbers of 64 bits, else ``double`` if all are
    numbers (or missing), else ``string``. One pass reads the table, whatever its width."""
    def column(c: str) -> Column:
        v = F.col(f"`{c}`")
        whole = v.rlike(_WHOLE) & F.trim(v, F.lit(" \t")).try_cast("bigint").isNotNull()
        kind = F.when((F.count(v) > 0) & (F.count_if(v.isNotNull() & ~whole) == 0), "bigint") \
            .when(F.count_if(~v.rlike(_NUMERIC)) == 0, "double").otherwise("string")
        return F.struct(F.lit(c).alias("column_name"), F.count("*").alias("rows"), F.count_if(v.isNull()).alias("missing"),
                        kind.alias("inferred_type"))
    return text.agg(F.array(*[column(c) for c in text.columns]).alias("found")).select(F.inline("found"))


def as_inferred(text: DataFrame, types: DataFrame) -> DataFrame:
    """The text table with the types that :func:`infer_types` found, one row of ``types`` per column."""
    kind = {r.column_name: r.inferred_type for r in types.collect()}
    return text.select([(F.col(f"`{c}`") if kind[c] == "string" else F.trim(F.col(f"`{c}`"), F.lit(" \t")).cast(kind[c])).alias(c)
                        for c in text.columns])


def load_inferred(spark: SparkSession, paths: Mapping[str, str], multi_line: bool = True) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load delivered CSV files, given by table name, with the types that their values show.

    Returns the typed tables and a report: the rows of :func:`infer_types` with their ``table_name``."""
    tables, reports = {}, []
    for name, path in paths.items():
        text = scan_csv(spark, path, multi_line)
        types = written(infer_types(text), f"{name}-types")
        tables[name] = as_inferred(text, types)
        reports.append(types.select(F.lit(name).alias("table_name"), "*"))
    return tables, reduce(DataFrame.union, reports)


def _number(text: Column, kind: DataType) -> Column:
    """The text as ``kind``, null if it isn't one. Whole numbers may be written ``4.0``, as files
    have them whose column once held a missing value."""
    if not isinstance(kind, IntegralType):
        return text.try_cast(kind)
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast(kind))


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            cols.append(c.alias(field.name) if isinstance(field.dataType, StringType)
                        else _number(c, field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    declared = {f.name for f in schema.fields}
    return df.select(cols + [F.col(c) for c in df.columns if c not in declared])


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV binding columns **by header name** to ``schema``'s types.

    Codes stay text (``01310`` keeps its zero); unparsable values become null; undeclared
    columns pass through as text, and declared columns missing from the file are null.
    Only empty unquoted fields are null: ``""`` stays empty text and ``NA`` stays ``NA``."""
    return _typed(_raw_text(spark, path, multi_line), schema)


def scan_csv_keep_empty(spark: SparkSession, path: str, schema: StructType, text_cols: Iterable[str],
                        multi_line: bool = True, na_tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Typed read of files that don't tell null from empty text. The listed text columns hold every
    field as it stands, an empty one as ``''``. In all others, missing-value tokens are null."""
    kept, tokens = set(text_cols), list(na_tokens)
    text = _raw_text(spark, path, multi_line)
    return _typed(text.select([(F.coalesce(F.col(c), F.lit("")) if c in kept else F.when(~F.col(c).isin(tokens), F.col(c))).alias(c)
                               for c in text.columns]), schema)
