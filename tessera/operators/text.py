"""Word counts and other jobs over lines of text.

Counting is ``explode`` of a token array followed by ``groupBy().count()``: Spark counts
each partition's words before the shuffle (the combiner of a classic word count), so a
very frequent word costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.tokenize import UNICODE_SEPARATORS, plain_words, unicode_words
from tessera.session import materialize

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def word_count(lines: DataFrame, column: str = "line", unicode_space: bool = False) -> DataFrame:
    """Occurrences of each token over all lines.

    Tokens are runs of characters other than space, tab, LF, CR and form feed, case and
    punctuation kept. With ``unicode_space`` any Unicode whitespace separates tokens,
    non-breaking space included.
    """
    split = unicode_words if unicode_space else plain_words
    words = lines.select(F.explode(split(F.col(column))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _strip_unicode_space(col: Column) -> Column:
    return F.regexp_replace(col, f"^{UNICODE_SEPARATORS}|{UNICODE_SEPARATORS}$", "")


def sum_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Merges partial word counts written as ``word<TAB>count`` lines.

    Each line is stripped of whitespace and split at its first tab; lines without a tab,
    or whose count is not an optionally signed integer, are dropped. Counts are summed
    per word (the text before the tab, exact).
    """
    stripped = _strip_unicode_space(F.col(column))
    parts = F.split(stripped, "\t", 2)
    count_text = _strip_unicode_space(F.get(parts, 1))
    pairs = lines.select(
        F.get(parts, 0).alias("word"),
        F.when(count_text.rlike(INTEGER_TEXT), count_text.try_cast("bigint")).alias("n"),
    ).where(F.col("n").isNotNull())
    return pairs.groupBy("word").agg(F.sum("n").alias("n"))


def distinct_words_approx(
    lines: DataFrame,
    by: str = "file_name",
    column: str = "line",
    lg_config_k: int = 16,
    exact_below: int = 4096,
) -> DataFrame:
    """Estimated number of distinct tokens (as ``word_count`` splits them) per ``by``.

    Each group keeps an HLL sketch with ``2**lg_config_k`` registers (relative standard
    error about 0.4% at the default), built partially in every task and merged per group,
    so no group's tokens are ever gathered in one place. Groups whose estimate is below
    ``exact_below`` are counted exactly in a second pass over their tokens only, so small
    groups get exact answers. A group with no tokens gives 0.

    The estimates both form the result and choose the groups to count exactly, so they
    are written once (one row per group) to the shared folder rather than computed twice;
    the text is scanned twice in all. Small groups are matched null-safely (a NULL group
    is a group too), and adaptive execution broadcasts their list only when its measured
    size allows.
    """
    tokens = lines.select(F.col(by), F.explode_outer(plain_words(F.col(column))).alias("word"))
    sketch = materialize(
        tokens.groupBy(by).agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).alias("estimate")),
        "word_sketches",
    )
    small = sketch.where(F.col("estimate") < exact_below).select(F.col(by).alias("_small"))
    words = tokens.where(F.col("word").isNotNull()).distinct()
    exact = (
        words.join(small, words[by].eqNullSafe(small["_small"]), "left_semi")
        .groupBy(by)
        .agg(F.count_distinct("word").alias("exact"))
    )
    joined = sketch.join(exact, sketch[by].eqNullSafe(exact[by]), "left").select(sketch[by], "estimate", "exact")
    return joined.select(
        by,
        F.when(F.col("estimate") < exact_below, F.coalesce(F.col("exact"), F.lit(0)))
        .otherwise(F.col("estimate"))
        .cast("double")
        .alias("approx_distinct"),
    )


#: A search term: letters, combining marks and decimal digits of any script.
TERM = r"([\p{L}\p{M}\p{Nd}]+)"


def search_index(lines: DataFrame) -> DataFrame:
    """``(term, file_name, n, line_nos, weight)``: where each lower-cased term stands.

    The weight is the number of occurrences times the logarithm of how rare files with the term
    are, so a term that every file holds weighs nothing. ``lines`` has ``file_name``,
    ``line_no`` and ``line``.
    """
    terms = lines.select("file_name", "line_no", F.explode(F.regexp_extract_all("line", F.lit(TERM))).alias("term"))
    by_line = terms.groupBy(F.lower("term").alias("term"), "file_name", "line_no").agg(F.count("*").alias("n"))
    places = by_line.groupBy("term", "file_name").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))
    files = lines.agg(F.count_distinct("file_name").alias("_files"))
    spread = by_line.select("term", "file_name").distinct().groupBy("term").agg(F.count("*").alias("_holding"))
    weight = F.col("n") * F.ln(F.col("_files") / F.col("_holding"))
    return places.join(spread, "term").crossJoin(F.broadcast(files)).select("term", "file_name", "n", "line_nos", weight.alias("weight"))
