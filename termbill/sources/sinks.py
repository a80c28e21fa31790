"""Publish billing reports as datasets, one folder per report and run.

A run writes every report under ``<root>/runs/<run_id>/<report>`` and then
appends one commit record per report to ``<root>/_commits``. Readers resolve
a report through the latest committed run, so a rerun replaces what readers
see without deleting or overwriting the files of an earlier run, and a run
that fails half way is never visible. Removing old runs is left to the
operator's retention policy.

The output root is read from the session setting ``spark.termbill.output.dir``;
when it is unset, a folder under the cluster's shared ``spark.checkpoint.dir``
is used.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_SETTING = "spark.termbill.output.dir"

_COMMITS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("report", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables: the
    ``spark.checkpoint.dir`` setting, else the context's checkpoint folder. A
    session within one process that names none gets a folder of its own."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        folder = tempfile.mkdtemp(prefix="termbill-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as stored once in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """The shared folder, after making ``fallback`` the context's checkpoint
    folder when the session names none (local sessions and tests)."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def output_root(spark: SparkSession) -> str:
    """Where reports are published."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    return root.rstrip("/") if root else f"{shared_dir(spark)}/termbill-output"


def new_run_id() -> str:
    """A run id that sorts in start order."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_path(root: str, run_id: str, report: str) -> str:
    return f"{root}/runs/{run_id}/{report}"


def write_report(
    df: DataFrame, root: str, run_id: str, report: str, partition_by: list[str] | None = None
) -> str:
    """Write one report of a run; fails rather than touch an existing folder."""
    path = run_path(root, run_id, report)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_run_report(spark: SparkSession, root: str, run_id: str, report: str, schema=None) -> DataFrame:
    """Read back one report of a given run."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(run_path(root, run_id, report))


def commit_reports(spark: SparkSession, root: str, run_id: str, counts: dict[str, int]) -> None:
    """Make a run's reports the current ones."""
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    rows = [(run_id, name, int(n), now) for name, n in counts.items()]
    spark.createDataFrame(rows, _COMMITS).coalesce(1).write.mode("append").json(f"{root}/_commits")


def current_run(spark: SparkSession, root: str, report: str) -> str | None:
    """The latest committed run that published ``report``, if any."""
    try:
        commits = spark.read.schema(_COMMITS).json(f"{root}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no run has been committed yet
    row = commits.where(F.col("report") == report).agg(F.max("run_id").alias("run_id")).first()
    return row["run_id"] if row else None


def committed_runs(spark: SparkSession, root: str, report: str) -> list[str]:
    """All committed runs that published ``report``, the earliest first."""
    if current_run(spark, root, report) is None:
        return []
    commits = spark.read.schema(_COMMITS).json(f"{root}/_commits").where(F.col("report") == report)
    return [r["run_id"] for r in commits.select("run_id").distinct().orderBy("run_id").collect()]


def read_published(spark: SparkSession, root: str, report: str, schema=None) -> DataFrame:
    """The current version of a published report."""
    run_id = current_run(spark, root, report)
    if run_id is None:
        raise FileNotFoundError(f"report {report!r} has not been published under {root}")
    return read_run_report(spark, root, run_id, report, schema)


def write_reports(
    spark: SparkSession,
    reports: dict[str, DataFrame],
    root: str,
    run_id: str,
    partition_by: dict[str, list[str]] | None = None,
) -> dict[str, int]:
    """Write each report of a run and count its rows as they are written; readers see
    none of them before :func:`commit_reports`."""
    partition_by = partition_by or {}
    counts = {}
    for name, df in reports.items():
        written = Observation()
        counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
        write_report(counted, root, run_id, name, partition_by.get(name))
        counts[name] = written.get["rows"]
    return counts


def publish_reports(
    spark: SparkSession,
    reports: dict[str, DataFrame],
    root: str,
    run_id: str,
    partition_by: dict[str, list[str]] | None = None,
) -> dict[str, int]:
    """Write all reports of a run, then commit them together.

    Returns the number of rows written for every report.
    """
    counts = write_reports(spark, reports, root, run_id, partition_by)
    commit_reports(spark, root, run_id, counts)
    return counts


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """``report, row_count`` for the reports of a run."""
    schema = T.StructType(
        [T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())]
    )
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], schema)
