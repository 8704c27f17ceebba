"""Joins with facts about keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1_000
"""A key is hot when it holds more than one row in so many; there can't be more such keys than that."""


def with_facts(rows: DataFrame, facts: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per key and the rows it holds in ``count``.

    Both tables are read more than once: pass written ones.

    Rows of hot keys stay where they are and get their facts by broadcast; counting bounds
    what is sent. All others meet their facts in a shuffle. ``count`` is dropped. Rows with
    a null key have no facts.
    """
    least = rows.count() / HOT_KEYS
    hot = F.broadcast(facts.where(F.col(count) > least).drop(count))
    others = rows.join(hot.select(key), key, "left_anti").join(facts.where(F.col(count) <= least).drop(count), key, "left")
    return others.unionByName(rows.join(hot, key))
