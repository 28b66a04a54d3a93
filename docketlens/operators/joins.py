"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables above this many rows are joined with a shuffle instead.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_bounded(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark a dimension for broadcast only when its size is proven small.

    The check reads at most ``max_rows + 1`` rows of the dimension.  Beyond
    the bound the DataFrame is returned unmarked, so the join falls back to a
    shuffle join (and adaptive execution may still choose a broadcast from
    runtime statistics).
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def prefix_columns(df: DataFrame, prefix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename every column except ``keep`` to ``prefix + name``."""
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(prefix + c) for c in df.columns])
