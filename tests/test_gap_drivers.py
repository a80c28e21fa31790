"""Gap drivers bill the deposits no more often than needed."""

from termbill.plans import queries


def test_the_gaps_are_worked_out_once(spark, data_dir):
    drivers = queries.reconciliation_gap_drivers(spark, f"{data_dir}/odd")
    plan = drivers._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1
