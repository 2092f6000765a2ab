"""Sales reports over purchases read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import lenient_amount


def sales_by_town_and_product(purchases: DataFrame) -> DataFrame:
    """Number and total of purchases per town and product, with subtotals: product is null in a
    town's row, town in a product's, and both in the one over everything. A price that can't be
    read counts 0; totals are given to a millionth, beyond which the order of summing shows.
    All levels come from one aggregate."""
    sales = purchases.select(F.trim("town").alias("town"), F.trim("product").alias("product"), lenient_amount(F.col("price")).alias("amount"))
    return sales.cube("town", "product").agg(F.count(F.lit(1)).alias("n_purchases"), F.round(F.sum("amount"), 6).alias("total"))
