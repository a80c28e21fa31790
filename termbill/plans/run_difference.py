"""Find the rows that differ between two published runs of a report.

Each run stores a report's rows in ranges of hashed first keys (deposits, say), with one
checksum for each range and part (a year, say). A checksum combines the hashes of its rows,
so their order and files don't matter. Two runs are compared by their checksums first, and
only the ranges that differ are read from either run: after a small correction, most of the
report isn't. There, a checksum for each first key tells which of them have changed, so
that rows that are the same in both runs are never shuffled. Two different sets of rows
pass for equal once in some 10^19 cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termbill.sources import sinks
from termbill.sources.tables import bounded_broadcast

#: Ranges of first keys in a report.
RANGES = 256
MAX_BROADCAST_RANGES = 1_000_000
#: Up to so many changed first keys are looked up by a broadcast of their hashes.
MAX_BROADCAST_KEYS = 4_000_000

_KEY_RANGE = T.StructField("key_range", T.IntegerType())


def key_range(key: str) -> Column:
    """The range that rows with this first key are stored in."""
    return F.pmod(F.xxhash64(key), F.lit(RANGES)).cast("int")


def in_ranges(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt out and sorted by the ranges of their ``key``. A report made from them
    row by row is stored in that order, so that most of its files can be skipped for a few
    ranges."""
    return rows.repartition(key_range(key)).sortWithinPartitions(key_range(key))


def _checksum(columns: list[str]) -> Column:
    # Hashes leave out nulls, so which columns are null is hashed too.
    return F.bit_xor(F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]))


def write_comparable(report: DataFrame, keys: list[str], part: str, root: str, run_id: str, name: str) -> None:
    """Publish ``report`` with its checksums; ``part`` is one of its columns.

    Rows are written as they lie; put what they are made from :func:`in_ranges` before."""
    spark = report.sparkSession
    ranged = report.withColumn("key_range", key_range(keys[0]))
    path = sinks.write_report(ranged, root, run_id, name)
    stored = spark.read.schema(ranged.schema).parquet(path)
    sums = stored.groupBy(part, "key_range").agg(F.count("*").alias("row_count"), _checksum(report.columns).alias("checksum"))
    sinks.write_report(sums, root, run_id, f"{name}_checksums")
    checksums = spark.read.schema(sums.schema).parquet(sinks.run_path(root, run_id, f"{name}_checksums"))
    total = checksums.agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0]
    sinks.commit_reports(spark, root, run_id, {name: total, f"{name}_checksums": checksums.count()})


def differing_ranges(spark: SparkSession, part: str, root: str, name: str, earlier: str, later: str) -> DataFrame:
    """``part`` and ``key_range`` of the ranges whose rows aren't the same in both runs."""
    sums = [sinks.read_run_report(spark, root, run, f"{name}_checksums") for run in (earlier, later)]
    # A range that is the same in both runs is there twice.
    same = sums[0].union(sums[1]).groupBy(*sums[0].columns).count()
    return same.where("count = 1").select(part, "key_range").distinct()


def changed_rows(
    spark: SparkSession, columns: T.StructType, keys: list[str], part: str, root: str, name: str, earlier: str, later: str
) -> DataFrame:
    """The keys whose rows differ, with the row ``before`` and ``after`` (null if there is
    none). ``columns`` are the report's. Keys, which may be null, are unique in a run."""
    differing = sinks.checkpointed(differing_ranges(spark, part, root, name, earlier, later))
    ranges = bounded_broadcast(differing, MAX_BROADCAST_RANGES)
    numbers = [r["key_range"] for r in differing.select("key_range").distinct().collect()]

    def rows(run: str) -> DataFrame:
        stored = sinks.read_run_report(spark, root, run, name, T.StructType([*columns.fields, _KEY_RANGE]))
        found = stored.where(F.col("key_range").isin(numbers)).join(ranges, [part, "key_range"], "left_semi")
        return found.select(*columns.names, F.xxhash64(keys[0]).alias("_key"))

    # Rows that are the same in both runs cancel each other out.
    sums = rows(earlier).union(rows(later)).groupBy("_key").agg(_checksum(columns.names).alias("checksum"))
    changed = bounded_broadcast(sinks.checkpointed(sums.where("checksum <> 0").select("_key")), MAX_BROADCAST_KEYS)

    def side(run: str, name: str) -> DataFrame:
        return rows(run).join(changed, "_key", "left_semi").select(*keys, F.struct(*columns.names).alias(name))

    both = side(earlier, "before").unionByName(side(later, "after"), allowMissingColumns=True)
    sides = [F.first(name, ignorenulls=True).alias(name) for name in ("before", "after")]
    return both.groupBy(*keys).agg(*sides).where(~F.col("before").eqNullSafe(F.col("after")))
