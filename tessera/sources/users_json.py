"""JSON user files: one user object per line, with irregular variants.

Each line should hold ``{"_id", "name", "gender", "age", "occupation", "movies": [...]}``
but the files also contain Python literals (single quotes, ``None``), blank and truncated
lines, non-object lines, alternative key names and ratings packed into a string. A file
in which no line yields a user is read whole as one JSON array of user objects.

Lines are parsed with Spark's ``try_parse_json`` into VARIANT values and everything after
that is built-in expressions. Only lines strict JSON rejects go through a small Arrow UDF
that tries Python's ``json`` and ``ast.literal_eval`` and hands back JSON text; every
other row passes through it as a NULL. A whole-file array is, by its nature, one value:
those files are parsed one per task.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.tokenize import UNICODE_SEPARATORS
from tessera import session

USER_COLUMNS = ["user_id", "name", "gender", "age", "occupation", "ratings"]
USER_SCHEMA = "user_id string, name string, gender string, age string, occupation string, ratings string"


@F.pandas_udf(T.StringType())
def python_literal_as_json(texts: pd.Series) -> pd.Series:
    """JSON text of a line that Python reads as a dict (JSON or a Python literal), else
    NULL. NULL input stays NULL."""

    def convert(text):
        if text is None:
            return None
        for parse in (json.loads, ast.literal_eval):
            try:
                value = parse(text)
            except Exception:
                continue
            if not isinstance(value, dict):
                return None
            try:
                return json.dumps(value, default=str)
            except Exception:
                return None
        return None

    return texts.map(convert)


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, f"^{UNICODE_SEPARATORS}|{UNICODE_SEPARATORS}$", "")


def with_user_json(lines: DataFrame) -> DataFrame:
    """``lines`` with ``json``, the line's JSON text when it parses (as JSON, or as a Python
    literal dict, which is put into JSON), NULL for blank or unreadable lines; and ``begins``,
    the first character of the line after blanks."""
    t = F.col("_stripped")
    strict = F.when(t.startswith("{") & t.endswith("}") & F.try_parse_json(t).isNotNull(), t)
    # Each step is a projection of its own, so that no later use computes it again.
    read = lines.withColumn("_stripped", _strip(F.col("line"))).withColumn("_strict", strict)
    literal = python_literal_as_json(F.when(F.col("_strict").isNull() & (t != ""), t))
    read = read.withColumns({"json": F.coalesce("_strict", literal), "begins": t.substr(1, 1)})
    return read.drop("_stripped", "_strict")


def _get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def _given(v: Column, path: str) -> Column:
    """The value at ``path``; NULL where it is absent or JSON's null."""
    value = _get(v, path, "variant")
    return F.when(~F.is_variant_null(value), value)


def _as_int(v: Column) -> Column:
    """Python's ``int(x)``: numbers truncate, integer text parses, other values fail."""
    return F.try_variant_get(v, "$", "bigint")


def _named_triple(e: Column) -> Column:
    """``movie:rating:timestamp`` from an entry's named values; NULL unless all are there."""
    movie = F.coalesce(_given(e, "$.movieid"), _given(e, "$.movieId"), _given(e, "$.id"))
    values = [_as_int(movie), _as_int(_get(e, "$.rating", "variant")), _as_int(_get(e, "$.timestamp", "variant"))]
    return F.when(values[0].isNotNull() & values[1].isNotNull() & values[2].isNotNull(), F.concat_ws(":", *values))


def _first_values(e: Column, text: Column) -> Column:
    """An entry's first three values as integers, in the order of its JSON ``text`` (VARIANT
    objects sort their keys); NULL if there are fewer or one is no integer."""
    by_key = _get(e, "$", "map<string,variant>")
    in_order = F.transform(F.map_keys(F.from_json(text, "map<string,string>")), lambda k: F.element_at(by_key, k))
    first = F.transform(F.slice(F.coalesce(in_order, _get(e, "$", "array<variant>")), 1, 3), _as_int)
    return F.when((F.size(first) >= 3) & F.forall(first, lambda x: x.isNotNull()), F.array_join(first, ":"))


def _ratings_of_text(src: Column) -> Column:
    """Triples from the runs of digits of a value that is no list; NULL with fewer than three."""
    digits = F.regexp_extract_all(
        F.coalesce(_get(src, "$", "string"), F.lit("")), F.lit(r"(\d+)"), 1
    )
    n = F.floor(F.size(digits) / 3).cast("int")
    return F.when(
        n >= 1,
        F.array_join(
            F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.array_join(F.slice(digits, i * 3 + 1, 3), ":")),
            "|",
        ),
    )


def user_rows(objects: DataFrame, *also: str) -> DataFrame:
    """The columns ``also`` and the six user columns of each object's JSON text ``json``; absent
    or null attributes give ``''``.

    Ratings are ``movie:rating:timestamp`` triples joined by ``|``, in input order. A list gives
    one triple per entry: the movie id from ``movieid``, else ``movieId``, else ``id``, with
    ``rating`` and ``timestamp``, each truncated to an integer; failing that the entry's first
    three values as integers; else the entry is dropped. Anything else is cut into runs of
    digits taken three at a time. Nothing gives ``''``.
    """
    v, src, entries, named = (F.col(c) for c in ("_object", "_src", "_entries", "_named"))

    def text(key: str) -> Column:
        return F.coalesce(_get(v, f"$.{key}", "string"), F.lit(""))

    # Each step is a projection of its own: a list is parsed once, not once for each entry.
    users = objects.select(*also, "json", F.try_parse_json("json").alias("_object")).select(
        *also,
        "json",
        _get(v, "$._id", "string").alias("user_id"),
        *(text(key).alias(key) for key in ("name", "gender", "age", "occupation")),
        _given(v, "$.movies").isNotNull().alias("_has_movies"),
        F.coalesce(_given(v, "$.movies"), _given(v, "$.ratings")).alias("_src"),
    )
    users = users.withColumn("_entries", _get(src, "$", "array<variant>")).withColumn("_named", F.transform(entries, _named_triple))
    top = F.from_json("json", "map<string,string>")
    src_text = F.when(F.col("_has_movies"), F.element_at(top, "movies")).otherwise(F.element_at(top, "ratings"))
    texts = F.coalesce(F.from_json(src_text, "array<string>"), F.array().cast("array<string>"))
    # Only lists with an entry that lacks a name need the order of its values.
    others = F.when(F.exists(named, lambda x: x.isNull()), F.zip_with(entries, texts, lambda e, t: F.when(_named_triple(e).isNull(), _first_values(e, t))))
    triples = F.when(others.isNull(), named).otherwise(F.zip_with(named, others, lambda x, y: F.coalesce(x, y)))
    from_list = F.array_join(F.filter(triples, lambda x: x.isNotNull()), "|")
    ratings = F.coalesce(F.when(entries.isNotNull(), from_list), _ratings_of_text(src), F.lit(""))
    return users.select(*also, *USER_COLUMNS[:-1], ratings.alias("ratings"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each line of ``(source_file, line_no, line)`` with its parse: the six user columns,
    NULL ``user_id`` when the line yields no user, and the character that it ``begins`` with."""
    return user_rows(with_user_json(lines), "source_file", "line_no", "begins")


def _array_docs(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(source_file, items)`` for the given files read whole as one JSON array whose
    every element is an object; other files give no row."""
    whole = (
        lines.join(files, "source_file", "left_semi")
        .groupBy("source_file")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
        .select(
            "source_file",
            F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("text"),
        )
        .select(
            "source_file",
            F.try_variant_get(F.try_parse_json("text"), "$", "array<variant>").alias("items"),
            F.from_json("text", "array<string>").alias("texts"),
        )
    )
    all_objects = F.forall("items", lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    return whole.where(F.col("items").isNotNull() & all_objects)


def json_users_ingest(lines: DataFrame, materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Converts user lines ``(source_file, line_no, line)`` into users and a per-file
    report.

    ``line_no`` only needs to order the lines of a file (a number, or any orderable key
    such as the one ``read_user_lines`` builds). Returns ``(users, report)``: users are
    ``(source_file, line_no, user_id, name, gender, age, occupation, ratings)``, with NULL
    ``line_no`` for users of a file read as an array;
    the report is ``(source_file, lines_read, written, skipped)``, with NULL
    ``lines_read`` and ``skipped`` for a file read as an array.

    Both outputs need every line parsed: with ``materialize`` the parsed lines are
    written once to the session's shared folder and read back (which also cuts the
    lineage) instead of being parsed again for each use.
    """
    parsed = parse_lines(lines)
    if materialize:
        parsed = session.materialize(parsed, "parsed_user_lines")
    per_file = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count("user_id").alias("written"),
    )
    # Only a file that begins with a bracket can be an array; no other is gathered.
    begins = parsed.where("begins != ''").groupBy("source_file").agg(F.min_by("begins", "line_no").alias("first"))
    empty_files = per_file.where(F.col("written") == 0).join(begins.where("first = '['"), "source_file", "left_semi").select("source_file")
    docs = _array_docs(lines, empty_files)
    from_lines = parsed.drop("begins").where(F.col("user_id").isNotNull())
    no_line = F.lit(None).cast(lines.schema["line_no"].dataType).alias("line_no")
    from_arrays = user_rows(docs.select("source_file", no_line, F.explode("texts").alias("json")), "source_file", "line_no")
    from_arrays = from_arrays.where(F.col("user_id").isNotNull())
    users = from_lines.unionByName(from_arrays)
    array_counts = docs.select(
        "source_file",
        F.size(F.filter("items", lambda x: F.try_variant_get(x, "$._id", "string").isNotNull()))
        .cast("bigint")
        .alias("array_written"),
    )
    report = per_file.join(array_counts, "source_file", "left").select(
        "source_file",
        F.when(F.col("array_written").isNull(), F.col("lines_read")).alias("lines_read"),
        F.coalesce(F.col("array_written"), F.col("written")).alias("written"),
        F.when(F.col("array_written").isNull(), F.col("lines_read") - F.col("written")).alias("skipped"),
    )
    return users, report


def read_user_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(source_file, line_no, line)`` for every line of the JSON user files at ``path``.

    Spark's text reader gives no line numbers, so ``line_no`` is an order key: the start
    offset of the read split holding the line and the line's position among the rows
    read by its task. It orders the lines of a file, which is all the conversion needs,
    without gathering a file in one place.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.struct(
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_no"),
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
    )
