"""Intermediate tables, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarfleet.session import new_run_folder


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet under the shared work folder and read them back.

    This computes them once for every later use, and lost executors can't lose them.
    """
    spark = rows.sparkSession
    folder = new_run_folder(spark, f"llm/{name}")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def keyed_texts(documents: DataFrame) -> DataFrame:
    """The texts with a ``doc_id`` that no two different rows share.

    Where an id is null or stands in several rows, they get a hash of id and text instead, so
    only exact repeats share one; ``own_id`` then holds the ids as they were.
    """
    texts = documents.select("doc_id", "text")
    repeated = written(documents.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL")
                       .select(F.col("doc_id").alias("again"), F.lit(True).alias("unclear")), "repeated_ids")
    if repeated.isEmpty():
        return texts.where("doc_id IS NOT NULL")  # says what holds, so that inner and left joins share one shuffle
    marked = texts.join(repeated, F.col("doc_id").eqNullSafe(F.col("again")), "left")
    return marked.select(F.when(F.col("unclear"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id")).alias("doc_id"),
                         F.col("doc_id").alias("own_id"), "text")


def own_id(texts: DataFrame) -> Column:
    """The id that a row of ``keyed_texts`` had."""
    return F.col("own_id" if "own_id" in texts.columns else "doc_id").alias("own_id")
