"""Jobs over the table ``purchases``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import purchases as ops
from tessera.plans.cells import amount_sql
from tessera.sources.tables import read_table

SALES_BY_TOWN_AND_PRODUCT_SQL = f"""
SELECT town, product, COUNT(*) AS n_purchases, SUM(amount) AS total
FROM (SELECT trim(town) AS town, trim(product) AS product, {amount_sql('price')} AS amount FROM purchases)
GROUP BY CUBE (town, product)"""


def sales_by_town_and_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and their total per town and product, with all subtotals."""
    return ops.sales_by_town_and_product(read_table(spark, data_dir, "purchases"))
