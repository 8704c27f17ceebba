"""How far weather sources disagree, before one may stand in for another."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarfleet.operators.weather import FILL_VALUE
from solarfleet.schemas import MEASURES


def _deliveries(rows: DataFrame, source: str, stamps: list[str]) -> DataFrame:
    """Rows of one source in a common layout; ``_s`` orders its deliveries."""
    stamp = F.struct(F.col(stamps[0]).alias("at"), (F.col(stamps[1]) if len(stamps) > 1 else F.lit(0)).cast("long").alias("tie"))
    return rows.select("site_id", "ts", F.lit(source).alias("_source"), stamp.alias("_s"), *MEASURES)


def compare_weather_sources(landed: DataFrame, power: DataFrame, meteo: DataFrame) -> DataFrame:
    """Per site, pair of sources and measure: common readings, mean difference (b minus a) and root mean square.

    ``landed`` holds readings with ``loaded_at``, the others payload rows with ``received_at``
    and ``payload_id``, all with repeats and corrections. All three are reduced to their latest
    delivery per site and hour and put side by side in one shuffle. Landed readings tied on
    ``loaded_at`` keep the greatest value of each measure; a payload row wins whole. Fill
    values and NULLs are missing. Differences are then summed within each task.
    """
    rows = (_deliveries(landed, "landed", ["loaded_at"])
            .unionByName(_deliveries(power, "power", ["received_at", "payload_id"]))
            .unionByName(_deliveries(meteo, "meteo", ["received_at", "payload_id"])))

    def latest(source: str, *values: Column) -> Column:
        return F.max(F.when(F.col("_source") == source, F.struct("_s", *values)))

    whole = {s: latest(s, *map(F.col, MEASURES)).alias(s) for s in ("power", "meteo")}
    single = {m: latest("landed", F.col(m)).alias(f"landed_{m}") for m in MEASURES}
    hours = rows.groupBy("site_id", "ts").agg(*whole.values(), *single.values())

    def value(source: str, measure: str) -> Column:
        found = F.col(f"landed_{measure}.{measure}" if source == "landed" else f"{source}.{measure}")
        return F.when(found != FILL_VALUE, found)

    pairs = [F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b"), F.lit(m).alias("measure"),
                      (value(b, m) - value(a, m)).alias("difference"))
             for a, b in combinations(["landed", "power", "meteo"], 2) for m in MEASURES]
    shared = hours.filter(F.col("power").isNotNull() | F.col("meteo").isNotNull())
    differences = shared.select("site_id", F.inline(F.array(*pairs))).filter(F.col("difference").isNotNull())
    mean = F.avg("difference")
    return differences.groupBy("site_id", "source_a", "source_b", "measure").agg(
        F.count(F.lit(1)).alias("readings"), mean.alias("mean_difference"),
        F.greatest(F.sqrt(F.avg(F.col("difference") * F.col("difference"))), F.abs(mean)).alias("rmse"))
