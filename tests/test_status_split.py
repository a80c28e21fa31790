"""Partner views derived from the summary: the status split adds up, slices match exactly."""

from pyspark.sql import functions as F

from termbill.plans import queries
from tests.helpers import rows


def test_status_parts_add_up_to_the_summary(spark, data_dir):
    folder = f"{data_dir}/odd"
    parts = (
        queries.partner_month_status_split(spark, folder)
        .groupBy("partner", "month_label")
        .agg(
            F.sum("fd_count").alias("fd_count"),
            F.sum("total_active_days").alias("total_active_days"),
            F.sum("total_billing").alias("total_billing"),
            F.count(F.lit(1)).alias("n_parts"),
        )
    )
    summary = queries.partner_month_summary(spark, folder)
    counted = ["partner", "month_label", "fd_count", "total_active_days"]
    assert rows(parts.select(*counted)) == rows(summary.select(*counted))
    # each part and the month's total are rounded on their own, each by at
    # most half a cent
    joined = parts.alias("p").join(summary.alias("s"), ["partner", "month_label"])
    gap = F.abs(F.col("p.total_billing") - F.col("s.total_billing"))
    bound = (F.col("n_parts") + 1) * F.lit(0.005)
    assert joined.count() == summary.count()
    assert joined.where(gap > bound).count() == 0


def test_partner_slice_matches_names_exactly(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    summary = queries.partner_month_summary(spark, folder)
    name = summary.agg(F.min("partner")).first()[0]
    sliced = queries.partner_slice(spark, folder, name)
    assert "partner" not in sliced.columns
    assert rows(sliced) == rows(summary.where(F.col("partner") == name).drop("partner"))
    assert queries.partner_slice(spark, folder, name.upper() + " ").count() == 0
