"""Approximate distinct counts using HyperLogLog sketches, which can be merged across periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

# 2^14 registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14


def build_distinct_sketch(values: Column | str) -> Column:
    """Aggregate a group's values into an HLL sketch. Merge sketches with ``hll_union_agg``."""
    return hll_sketch_agg(values, _REGISTER_BITS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the distinct count, independent of input order and duplicates."""
    # A sketch's running estimate depends on input order. Unioning the sketch with itself forces
    # the estimate to be computed from the registers alone.
    return hll_sketch_estimate(hll_union(sketch, sketch))
