"""Dated URL lists, applied to web captures as they stood at fetch time.

A list is a log of dated entries: from a day on, a pattern is on the list or off it. The
log becomes intervals in which each pattern is active, and an as-of join finds for every
capture the patterns that cover its URL and were active when it was fetched. A pattern is
a host, which covers its subdomains, or a host and the first part of a path. A top-level
domain alone is no pattern: it would cover much of the web.

Of entries for one pattern and day the one that takes it off the list wins. A page
that was fetched more than once is judged at each time by itself. Captures
without a fetch time, or whose URL has no host, match nothing and stay with an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def active_intervals(entries: DataFrame) -> DataFrame:
    """list, pattern, ``since`` and ``until`` (null: still active) from entries (list, pattern, day, listed)."""
    days = (entries.where("list IS NOT NULL AND pattern IS NOT NULL AND day IS NOT NULL AND listed IS NOT NULL")
            .groupBy("list", F.lower("pattern").alias("pattern"), "day").agg(F.bool_and("listed").alias("listed")))
    order = Window.partitionBy("list", "pattern").orderBy("day")
    changes = days.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    return (changes.withColumn("until", F.lead("day").over(order)).where("listed")
            .select("list", "pattern", F.col("day").alias("since"), "until"))


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host and the domains above it, and the host with the path's first part."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+(/[^/?#]+)", 1)
    parts = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))), lambda n: F.array_join(F.slice(parts, n, F.size(parts)), "."))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.when(path != "", F.array(F.concat(host, F.lower(path)))).otherwise(F.array().cast("array<string>")))))


def lists_at_fetch(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, url, fetched_at and ``lists``, the names of all lists that held the URL when it was fetched."""
    captures = captures.select("page_id", "url", "fetched_at")
    fetch = ["page_id", "url", "fetched_at"]
    asked = captures.select(*fetch, F.explode(url_patterns(F.col("url"))).alias("pattern"))
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = asked.join(active_intervals(entries), "pattern").where(active).groupBy(*fetch).agg(F.sort_array(F.collect_set("list")).alias("lists"))
    found = found.select(*[F.col(name).alias(f"found_{name}") for name in fetch], "lists")
    same = [F.col(name).eqNullSafe(F.col(f"found_{name}")) for name in fetch]
    return captures.join(found, same, "left").select(*fetch, F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
