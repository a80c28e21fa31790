"""Continuous ingest of deposit CSV exports with Structured Streaming.

Export lines (``file_name, line_no, line``) arrive as files in a landing
folder, in any order: a file's data lines may arrive before or after its
header line. Three tables under the output folder hold what has arrived:

* ``headers``: the header line of every export file seen so far,
* ``waiting``: data lines that arrived before their file's header,
* ``lines``: typed lines, with the ``reason`` when one cannot be read.

Each micro-batch joins its data lines with the known headers, together with the
waiting lines of files whose header it brings, and types them with the column
expressions of the batch reader (:mod:`termbill.sources.csv_lines`), so the final
result equals a batch read of the same lines. The lines of one file are spread
over all tasks, and only headers are joined to them. A micro-batch that releases
waiting lines writes those that go on waiting anew, and notes that later ones need
not look at older waiting lines; so released lines are not read again.

A micro-batch writes its rows under its number and the attempt, then commits the
attempt. Readers see the last committed attempt of each micro-batch, so one that
runs again after a stop replaces its rows and never repeats or loses a line. An
output folder belongs to one checkpoint. Read the results with
:func:`read_ingested` and :func:`read_quarantined`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from termbill import schema
from termbill.sources import csv_lines, sinks
from termbill.sources.tables import bounded_broadcast

_ATTEMPT = [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]
_TYPED = [
    *schema.CSV_DEPOSITS.fields[:2],
    T.StructField("line", T.StringType()),
    *schema.CSV_DEPOSITS.fields[2:],
    T.StructField("reason", T.StringType()),
]
_TABLES = {
    "headers": T.StructType([*schema.CSV_LINES.fields, *_ATTEMPT]),
    "waiting": T.StructType([*schema.CSV_LINES.fields, *_ATTEMPT]),
    "lines": T.StructType([*_TYPED, *_ATTEMPT]),
    # Lines that still wait were all written by micro-batches from ``waiting_from`` on.
    "commits": T.StructType([*_ATTEMPT, T.StructField("waiting_from", T.LongType())]),
}


def _read(spark: SparkSession, output: str, table: str) -> DataFrame:
    return spark.read.schema(_TABLES[table]).parquet(f"{output}/{table}")


def _append(rows: DataFrame, output: str, table: str, batch: int, attempt: str) -> None:
    marked = rows.withColumns({"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt)})
    marked.write.mode("append").partitionBy("batch", "attempt").parquet(f"{output}/{table}")


def _committed(spark: SparkSession, output: str, table: str, before: int | None = None, since: int = 0) -> DataFrame:
    """The rows of every micro-batch's last committed attempt, of those numbered
    from ``since`` on and, when it is given, under ``before``."""
    numbered = F.col("batch") >= since
    if before is not None:
        numbered &= F.col("batch") < before
    commits = _read(spark, output, "commits").where(numbered)
    last = commits.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return _read(spark, output, table).where(numbered).join(F.broadcast(last), ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def ingest_batch(lines: DataFrame, batch: int, output: str) -> None:
    """Add one micro-batch of export lines to the tables under ``output``."""
    spark, attempt = lines.sparkSession, sinks.new_run_id()
    known = _committed(spark, output, "headers", before=batch)
    arrived = lines.where(F.col("line_no") == 1).dropDuplicates(["file_name"])
    _append(arrived.join(known, "file_name", "left_anti"), output, "headers", batch, attempt)
    fresh = _read(spark, output, "headers").where((F.col("batch") == batch) & (F.col("attempt") == attempt))
    fresh = fresh.drop("batch", "attempt")

    headers = bounded_broadcast(csv_lines.file_headers(known.union(fresh)), csv_lines.MAX_BROADCAST_FILES)
    data = csv_lines.data_lines(lines).select(*schema.CSV_LINES.fieldNames())
    waiting_from = _read(spark, output, "commits").where(F.col("batch") < batch).agg(F.max("waiting_from")).first()[0] or 0
    if not fresh.isEmpty():
        waited = _committed(spark, output, "waiting", before=batch, since=waiting_from)
        data = data.union(waited.join(known, "file_name", "left_anti"))
        waiting_from = batch
    _append(data.join(headers, "file_name", "left_anti"), output, "waiting", batch, attempt)
    typed = csv_lines.type_values(csv_lines.bind_fields(data.join(headers, "file_name")))
    _append(typed, output, "lines", batch, attempt)

    done = spark.createDataFrame([(batch, attempt, waiting_from)], _TABLES["commits"])
    done.coalesce(1).write.mode("append").parquet(f"{output}/commits")


def start_extract_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start ingesting the Parquet line files of ``landing`` into ``output``.

    ``output`` and ``checkpoint`` must be folders the cluster shares; rerunning
    with the same two resumes where the stream stopped.
    """
    for table, columns in _TABLES.items():
        spark.createDataFrame([], columns).write.mode("append").parquet(f"{output}/{table}")
    reader = spark.readStream.schema(schema.CSV_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(landing)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda lines, batch: ingest_batch(lines, batch, output))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The typed deposits the stream has committed so far."""
    return csv_lines.ingested(_committed(spark, output, "lines"))


def read_quarantined(spark: SparkSession, output: str) -> DataFrame:
    """The unreadable lines the stream has committed so far, with the reason."""
    return csv_lines.quarantined(_committed(spark, output, "lines"))
