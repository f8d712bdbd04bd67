"""Console preview of a batch or report."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 20, truncate: bool | int = True) -> None:
    """Print the first ``n`` rows; a look at the data, never part of a job's result."""
    df.show(n, truncate)
