"""Text jobs: the word-count job over text files, word counts through user functions,
merging partial counts, and distinct words per file.

The ``*_SQL`` constants state the results in DuckDB SQL over the ``text_lines`` table
``(file_name, line_no, line)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import mapreduce
from tessera.operators import text as ops
from tessera.session import materialize
from tessera.sources.delimited import delimited_sink
from tessera.sources.tables import read_table
from tessera.sources.text import text_scan

WORD_COUNT_SQL = r"""
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word"""

_UNICODE_WS = r"[\s\x0B\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

UNICODE_WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '{_UNICODE_WS}+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word"""

PARTIAL_COUNT_MERGE_SQL = f"""
WITH s AS (SELECT regexp_replace(line, '^{_UNICODE_WS}+|{_UNICODE_WS}+$', '', 'g') AS s
           FROM text_lines WHERE starts_with(file_name, 'counts/')),
p AS (SELECT substr(s, 1, instr(s, chr(9)) - 1) AS word,
             regexp_replace(substr(s, instr(s, chr(9)) + 1), '^{_UNICODE_WS}+|{_UNICODE_WS}+$', '', 'g') AS c
      FROM s WHERE instr(s, chr(9)) > 0)
SELECT word, SUM(CAST(c AS BIGINT)) AS n FROM p
WHERE regexp_full_match(c, '[+-]?[0-9]+') GROUP BY word"""

# Exact distinct tokens per file, which the approximate count must be close to.
EXACT_DISTINCT_WORDS_SQL = r"""
SELECT file_name, CAST(COUNT(DISTINCT word) AS DOUBLE) AS approx_distinct FROM (
  SELECT file_name, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY file_name
UNION ALL
SELECT file_name, 0.0 FROM text_lines GROUP BY file_name
HAVING COUNT(*) FILTER (WHERE regexp_matches(line, '[^ \t\n\r\f]')) = 0"""


def word_count_job(
    spark: SparkSession, input_path: str | Sequence[str], output_path: str
) -> DataFrame:
    """Counts the words of every text file at ``input_path`` and writes ``word<TAB>n``
    lines to ``output_path``, failing if that folder exists. Returns the written counts,
    read back from the output."""
    counts = ops.word_count(text_scan(spark, input_path))
    delimited_sink(counts, output_path, sep="\t")
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(output_path).select(
        F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("n")
    )


def python_streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count of every line of ``text_lines`` through Python map, combine and reduce
    functions; tokens split on any Unicode whitespace."""
    lines = read_table(spark, data_dir, "text_lines").select("line")
    pairs = mapreduce.python_map_reduce(
        lines,
        mapreduce.whitespace_mapper,
        mapreduce.sum_reducer,
        combiner=mapreduce.sum_reducer,
    )
    return pairs.select(F.col("key").alias("word"), F.col("value").alias("n"))


def partial_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per word from the earlier count output files (``counts/...``)."""
    lines = read_table(spark, data_dir, "text_lines").where(F.col("file_name").startswith("counts/"))
    return ops.sum_counts(lines)


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per text file."""
    return ops.distinct_words_approx(read_table(spark, data_dir, "text_lines"))


TEXT_SEARCH_INDEX_SQL = r"""
WITH t AS (SELECT file_name, line_no, lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+'))) AS term FROM text_lines),
f AS (SELECT term, COUNT(DISTINCT file_name) AS holding FROM t GROUP BY term)
SELECT term, file_name, COUNT(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos,
       COUNT(*) * ln((SELECT COUNT(DISTINCT file_name) FROM text_lines) / any_value(holding)) AS weight
FROM t JOIN f USING (term) GROUP BY term, file_name"""


def text_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the search index of the text files and returns it as stored."""
    return materialize(ops.search_index(read_table(spark, data_dir, "text_lines")), "search-index")
