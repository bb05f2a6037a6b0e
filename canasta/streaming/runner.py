"""Streaming sources, keyed upserts and the run-until-caught-up driver.

Sources are Parquet folders where new files land (snapshot exports, capture
batches); the file source records what it consumed in the query checkpoint,
so a stopped query resumes exactly after the last committed batch.

Sinks are ``foreachBatch`` upserts into keyed Parquet tables. Each upsert
replaces rows by key with values computed from committed state or from the
stores themselves, so replaying a batch after a failure writes the same rows
again: exactly-once results on an at-least-once sink.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from canasta.sources.published import publish, read_published
from canasta.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` as it lands in ``source_dir``: ``<name>*.parquet``, each a file or a folder of part files.

    At least one must be there when the stream starts; otherwise Spark raises that the path is not found.
    """
    path = f"{source_dir}/{name}*.parquet"
    spark.read.schema(SCHEMAS[name]).parquet(path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything that had landed, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_table_or_empty(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    stored = read_published(spark, schema, path)
    return spark.createDataFrame([], schema) if stored is None else stored


def merge_by_key(spark: SparkSession, path: str, rows: DataFrame, schema: T.StructType, key: list[str],
                 partitions: list[str], touched: DataFrame | None = None) -> DataFrame:
    """Stored rows of the touched partitions, with ``rows`` replacing them by ``key``.

    ``touched`` lists the partition values to merge (by default those of ``rows``).
    """
    rows = rows.select(*[f.name for f in schema.fields])
    stored = read_published(spark, schema, path)
    if stored is None:
        return rows
    old = stored.select(*[f.name for f in schema.fields])
    touched = rows.select(*partitions).distinct() if touched is None else touched.select(*partitions).distinct()
    cond = reduce(lambda a, b: a & b, [old[c].eqNullSafe(touched[c]) for c in partitions])
    old = old.join(touched, cond, "left_semi")
    kcond = reduce(lambda a, b: a & b, [old[c].eqNullSafe(rows[c]) for c in key])
    return old.join(rows, kcond, "left_anti").unionByName(rows)


def upsert_by_key(spark: SparkSession, path: str, rows: DataFrame, schema: T.StructType, key: list[str],
                  partitions: list[str]) -> None:
    """Replace rows of ``path`` by ``key`` with ``rows``, rewriting only the touched partitions.

    ``rows`` holds at most one row per key. Old rows of the touched
    partitions whose key is not updated are kept.
    """
    publish(merge_by_key(spark, path, rows, schema, key, partitions), path, partitions)


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` with ``handler`` per micro-batch, caught up with ``availableNow``."""
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
