"""Accrual billing of term deposits placed through lending partners, on Spark.

The library turns a deposit extract (typed rows or raw CSV export lines), a
partner rate card and the partners' own monthly statements into monthly
partner fees accrued on an Actual/365 basis, plus the reports a billing team
reviews: partner-month summaries, pivots, a per-deposit working sheet, an
audit of the load and a reconciliation against partner statements.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["schema"]
