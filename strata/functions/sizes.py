"""How large Spark expects a result to be."""

from __future__ import annotations

from pyspark.sql import DataFrame


def expected_bytes(df: DataFrame) -> int:
    """Catalyst's estimate of ``df``'s size, which for stored tables follows that of their files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
