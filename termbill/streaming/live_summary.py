"""The partner-month summary, kept current while deposit records arrive.

Each micro-batch is taken in like an extract (:mod:`termbill.plans.restatement`): its
deposits are billed from the earliest row seen so far, and the figures of every
partner-month that changes are corrected and published. A row counts however late it
comes. A micro-batch that runs again after a stop finds its rows taken in already and
changes nothing, so none is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termbill import schema
from termbill.plans import restatement


def start_live_summary(
    spark: SparkSession,
    landing: str,
    card: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start taking the Parquet deposit records of ``landing`` into ``output``.

    ``output`` and ``checkpoint`` must be folders the cluster shares; rerunning with
    the same two resumes where the stream stopped. Read the result with
    :func:`termbill.plans.restatement.current_summary`.
    """
    reader = spark.readStream.schema(schema.DEPOSIT_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(landing)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, _: restatement.take_extract(rows.sparkSession, rows, card, output) and None)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
