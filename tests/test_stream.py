"""The continuous ingest gives the batch result whatever the arrival order."""

import pytest

from termbill import schema
from termbill.sources import csv_lines
from termbill.streaming import extract_stream
from tests import cases

ROWS = [("edge.csv", i + 1, t) for i, t in enumerate(cases.EDGE_LINES)]


def arrive(spark, folder, rows, wave):
    """Land some lines, and run the stream until it has read them."""
    spark.createDataFrame(rows, schema.CSV_LINES).coalesce(2).write.parquet(f"{folder}/landing/wave_{wave}")
    extract_stream.start_extract_stream(
        spark, f"{folder}/landing/wave_*", f"{folder}/out", f"{folder}/ck", max_files_per_trigger=1, available_now=True
    ).awaitTermination()


def expected(spark, rows):
    typed = csv_lines.typed_lines(spark.createDataFrame(rows, schema.CSV_LINES))
    return sorted(map(tuple, csv_lines.ingested(typed).collect()))


def ingested(spark, folder):
    return sorted(map(tuple, extract_stream.read_ingested(spark, f"{folder}/out").collect()))


def test_lines_before_header_and_resume(spark, scratch):
    arrive(spark, scratch, [r for r in ROWS if r[1] > 10], 0)
    # the header has not arrived yet: nothing can be bound
    assert ingested(spark, scratch) == []
    arrive(spark, scratch, [r for r in ROWS if r[1] <= 10], 1)
    got = ingested(spark, scratch)
    # every data line of the edge-case file is a readable deposit
    assert got == expected(spark, ROWS) and len(got) == len(cases.EDGE_LINES) - 1


def test_a_batch_that_runs_again_replaces_its_rows(spark, scratch, monkeypatch):
    arrive(spark, scratch, [r for r in ROWS if r[1] > 10], 0)
    rest = [r for r in ROWS if r[1] <= 10]
    last_wave = spark.createDataFrame(rest, schema.CSV_LINES)
    next_batch = 1 + extract_stream._read(spark, f"{scratch}/out", "commits").agg({"batch": "max"}).first()[0]
    append = extract_stream._append

    def fail_late(rows, output, table, batch, attempt):
        append(rows, output, table, batch, attempt)
        if table == "lines":
            raise OSError("lost the store")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(extract_stream, "_append", fail_late)
        extract_stream.ingest_batch(last_wave, next_batch, f"{scratch}/out")
    assert ingested(spark, scratch) == []
    for _ in range(2):  # once after the failure, and once more as if its commit was not noted
        extract_stream.ingest_batch(last_wave, next_batch, f"{scratch}/out")
        assert ingested(spark, scratch) == expected(spark, ROWS)


def test_released_lines_are_not_read_again(spark, scratch):
    other = [("other.csv", n, t.replace("span", "other")) for _, n, t in ROWS[:4]]
    third = [("third.csv", n, t.replace("span", "third")) for _, n, t in ROWS[:3]]
    arrive(spark, scratch, [*ROWS[1:], *other[1:], *third[1:]], 0)
    for wave, first in enumerate([ROWS[0], other[0]], 1):
        arrive(spark, scratch, [first], wave)
    assert ingested(spark, scratch) == expected(spark, [*ROWS, *other])
    since = extract_stream._read(spark, f"{scratch}/out", "commits").agg({"waiting_from": "max"}).first()[0]
    still = extract_stream._committed(spark, f"{scratch}/out", "waiting", since=since)
    assert sorted(map(tuple, still.select("file_name", "line_no", "line").collect())) == third[1:]
    arrive(spark, scratch, [third[0]], 3)
    assert ingested(spark, scratch) == expected(spark, [*ROWS, *other, *third])
