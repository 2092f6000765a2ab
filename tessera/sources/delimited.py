"""Delimited text: positional typed reads and headerless writes.

Reads take every field as text, split each line on the separator with no quoting, bind
fields by position (or by header name) and convert them leniently: a missing or unparseable field,
or one that means no value (such as ``NA``), becomes NULL and extra fields are dropped. The work is
built-in expressions over ``spark.read.text``, so it runs inside whole-stage code
generation and splits large files across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import (
    decimal_or_null,
    finite_number_or_null,
    int_or_null,
    iso_date_or_null,
    strip_blanks,
)


def _typed(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return field
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return int_or_null(field, dtype.simpleString())
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return finite_number_or_null(field).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return decimal_or_null(field, dtype.precision, dtype.scale)
    if isinstance(dtype, T.DateType):
        return iso_date_or_null(field)
    return field.try_cast(dtype)


def _schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, str):
        parsed = T._parse_datatype_string(schema)
        assert isinstance(parsed, T.StructType)
        return parsed
    return schema


def delimited_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str,
    sep: str = ",",
    header: bool = False,
    trim: bool = True,
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Reads delimited text into the columns of ``schema``.

    Without a header, fields bind by position. With ``header=True`` the first line of a
    file names the fields (all files are expected to share it) and columns bind by name,
    so a file whose columns are in another order than the schema still reads correctly;
    every line equal to the header, wherever it recurs, is skipped. Lines end at LF, with
    a CR before it removed. A field that is one of ``null_values`` but for blanks around it
    is NULL; with ``trim=False`` other text keeps its blanks.
    """
    st = _schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").text(paths)
    text = F.regexp_replace(F.col("value"), r"\r\z", "")
    parts = F.split(text, _regex_quote(sep), -1)
    if header:
        first = (
            raw.where(F.col("_metadata.file_block_start") == 0)
            .select(text.alias("line"))
            .limit(1)
            .collect()
        )
        names = [n.strip() for n in first[0].line.split(sep)] if first else []
        position = {n: i for i, n in enumerate(names)}
        fields = [
            F.get(parts, position[f.name]) if f.name in position else F.lit(None).cast("string")
            for f in st.fields
        ]
        if first:
            raw = raw.where(text != F.lit(first[0].line))
    else:
        fields = [F.get(parts, i) for i in range(len(st.fields))]
    cols = []
    for f, field in zip(st.fields, fields):
        v = strip_blanks(field) if trim else field
        if null_values:
            v = F.when(~strip_blanks(field).isin(*null_values), v)
        cols.append(_typed(v, f.dataType).alias(f.name))
    return raw.select(*cols)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def delimited_line(df: DataFrame, sep: str = "\t") -> Column:
    """One text line per row: fields as text joined by ``sep``; NULL is an empty field.

    A value holding the separator or a line break would change the row on reading back,
    so it fails the job instead.
    """
    fields = []
    for c in df.columns:
        text = F.col(f"`{c}`").cast("string")
        bad = text.contains(sep) | text.contains("\n") | text.contains("\r")
        fields.append(
            F.when(bad, F.raise_error(F.concat(F.lit(f"value of {c} holds the separator or a line break: "), text)))
            .otherwise(F.coalesce(text, F.lit("")))
        )
    return F.concat_ws(sep, *fields)


def delimited_sink(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Writes ``df`` as headerless delimited text at ``path``; fails if the path exists."""
    df.select(delimited_line(df, sep).alias("value")).write.mode("errorifexists").text(path)
