"""Join helpers that keep broadcasts bounded and split hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.session import materialize

# Largest side, in rows, that is ever broadcast. The driver holds each such side, and several at once where writers share a store.
BROADCAST_ROW_LIMIT = 250_000
# A key with at least this many rows on the large side is hot.
HOT_KEY_ROWS = 1_000_000
# At most this many hot keys are split off (the most frequent first); any further hot keys take the
# ordinary shuffle join, where adaptive execution still splits skewed partitions.
MAX_HOT_KEYS = 10_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark df for broadcast only after proving it has at most `limit` rows.

    Counting sends one number per partition. A frame that is costly to compute should
    be materialized first.
    """
    return F.broadcast(df) if df.count() <= limit else df


def lookup_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner",
                limit: int = BROADCAST_ROW_LIMIT, hot_rows: int = HOT_KEY_ROWS,
                max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """facts joined to a dimension with unique keys, safe when one key holds a large share of facts.

    A dimension of at most `limit` rows is broadcast. Otherwise the hot keys of
    `facts` (at least `hot_rows` rows each, at most `max_hot` of them) are found
    with a partially aggregated count; their facts join a broadcast of just
    their dimension rows, and all other facts take an ordinary shuffle join.
    `how` is inner, left, left_semi or left_anti; for the last two the dimension
    may repeat keys.
    """
    cond_cols = (F.col(fact_key), F.col(dim_key))
    if dim.count() <= limit:
        return facts.join(F.broadcast(dim), cond_cols[0] == cond_cols[1], how)
    counts = facts.where(F.col(fact_key).isNotNull()).groupBy(fact_key).agg(F.count(F.lit(1)).alias("_n"))
    hot = materialize(counts.where(F.col("_n") >= hot_rows).orderBy(F.desc("_n")).limit(max_hot)
                      .select(F.col(fact_key).alias("_hot")))
    if hot.isEmpty():
        return facts.join(dim, cond_cols[0] == cond_cols[1], how)
    hot_dim = dim.join(F.broadcast(hot), F.col(dim_key) == F.col("_hot"), "left_semi")
    if how in ("left_semi", "left_anti"):
        hot_dim = hot_dim.select(dim_key).distinct()  # at most max_hot rows, as broadcast needs
    hot_facts = facts.join(F.broadcast(hot), F.col(fact_key) == F.col("_hot"), "left_semi")
    cold_facts = facts.join(F.broadcast(hot), F.col(fact_key) == F.col("_hot"), "left_anti")
    return (hot_facts.join(F.broadcast(hot_dim), cond_cols[0] == cond_cols[1], how)
            .unionByName(cold_facts.join(dim, cond_cols[0] == cond_cols[1], how)))
