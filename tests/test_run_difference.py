"""Differences between two published runs against comparing all rows."""

from termbill.plans import queries, run_difference
from termbill.plans.run import BillingRun
from termbill.sources import sinks, tables

KEYS = ["id", "year"]


def test_only_differing_ranges_are_read(spark, scratch):
    old = spark.range(20_000).selectExpr("if(id = 0, null, id) id", "cast(2020 + id % 4 as int) year", "id * 2 a", "cast(null as bigint) b")
    new = old.where("id is null or id <> 7").selectExpr(
        "id", "year", "case when id is null then 5 when id <> 11 then a end a", "if(id = 11, a, b) b"
    ).union(spark.sql("select 30000L, 2031, 1L, 1L"))
    runs = []
    for rows in (old, new, old.limit(0)):
        runs.append(sinks.new_run_id())
        run_difference.write_comparable(rows.repartition(3), KEYS, "year", scratch, runs[-1], "figures")
    where = (old.schema, KEYS, "year", scratch, "figures")
    assert run_difference.differing_ranges(spark, *where[2:], *runs[:2]).count() == 4
    found = {r["id"]: (r["before"] and r["before"]["a"], r["after"] and r["after"]["a"]) for r in run_difference.changed_rows(spark, *where, *runs[:2]).collect()}
    assert found == {None: (0, 5), 7: (14, None), 11: (22, None), 30_000: (None, 1)}
    assert run_difference.changed_rows(spark, *where, runs[0], runs[0]).count() == 0
    assert run_difference.changed_rows(spark, *where, runs[2], runs[0]).count() == 20_000


def test_billing_lines_of_two_runs(spark, data_dir):
    folder = f"{data_dir}/odd"
    raw, card = tables.read_deposit_records(spark, folder), tables.read_rate_cards(spark, folder)
    before, after = (
        {(r["transaction_id"], r["month_label"]): r for r in BillingRun(extract, card).detail.collect()}
        for extract in (raw.where("exported_at < timestamp_ntz '2025-06-01 00:00:00'"), raw)
    )
    want = set()
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            change = "added" if old is None else "removed" if new is None else "changed"
            want.add((*key, (new or old)["partner"], change, old and old["billing_amount"], new and new["billing_amount"]))
    found = queries.billing_run_difference(spark, folder, "2025-06-01 00:00:00").collect()
    assert want and len(found) == len(want) and set(map(tuple, found)) == want


def test_lines_are_stored_without_a_shuffle(spark, data_dir, monkeypatch):
    plans, write = {}, sinks.write_report

    def noted(df, root, run_id, name, *rest):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, root, run_id, name, *rest)

    monkeypatch.setattr(sinks, "write_report", noted)
    queries.billing_run_difference(spark, f"{data_dir}/odd")
    split, below = plans["billed_lines"].split("Generate explode", 1)
    assert "epartition" not in split and "ebalance" not in split and "RepartitionByExpression" in below
