"""Aggregate expressions for mergeable, bounded-size sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, hll_sketch_agg, lit

# 2^14 registers: 16 kB at most, for a standard error of 0.8%.
HLL_PRECISION = 14


def hll_sketch(column: Column | str) -> Column:
    """Build a HyperLogLog sketch for distinct count estimation, mergeable with `hll_union_agg`."""
    return hll_sketch_agg(column, HLL_PRECISION)


def approx_top_k(column: str, k: int, max_tracked: int) -> Column:
    """Return up to `k` structs of `item` and estimated `count`, using about `max_tracked` counters.

    Counts are exact until distinct values outnumber the counters. After that, the error is below
    `3 / max_tracked` of the row count. Values too rare to distinguish from that error are omitted.
    """
    return call_function("approx_top_k", col(column), lit(k), lit(max_tracked))
