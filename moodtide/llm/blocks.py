"""Searching a stated set of queries against all rows, block by block.

Rows and queries are dealt into blocks of bounded size, and every pair of blocks
is one task's work.  Each block of rows gives its own best answers to a query;
the best of these are the answers over all rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.session import stored


def search_blocks(
    rows: DataFrame, queries: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], found: str,
    row_block: int, query_block: int, apart: tuple[str, ...] = (),
) -> DataFrame:
    """All of ``search(rows, queries)`` over pairs of blocks, as ``found``.

    Blocks hold about ``row_block`` rows and ``query_block`` queries.  Rows and
    queries that differ in a column of ``apart`` never meet.
    """
    rows, queries = stored(rows, "rows"), stored(queries, "queries")
    n_rows, n_queries = -(-rows.count() // row_block) or 1, -(-queries.count() // query_block) or 1
    dealt = F.pmod(F.xxhash64(*rows.columns), F.lit(n_rows)).cast("int")
    rows = rows.withColumns({"_rows": dealt, "_queries": F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1)))})
    dealt = F.pmod(F.xxhash64(*queries.columns), F.lit(n_queries)).cast("int")
    queries = queries.withColumns({"_queries": dealt, "_rows": F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1)))})
    keys = ["_rows", "_queries", *apart]
    return rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, found)


def best(found: DataFrame, query: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each query, with their ``rank`` from 1."""
    rank = F.row_number().over(Window.partitionBy(query).orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
