import random
from statistics import median

from pyspark.sql import functions as F

from eventlens.operators.percentiles import HIGH_MIDDLE, LOW_MIDDLE, NEAREST_95, count_values, value_range, values_at


def test_ranks_equal_those_of_sorted_groups(spark):
    draw = random.Random(3)
    groups = {"one": [5], "ties": [7] * 40 + [8], "mixed": [draw.randrange(-10**6, 10**12) for _ in range(999)],
              "close": [3_600_000_000 + draw.randrange(10_000) for _ in range(500)], "small": [-2, -1, 0, 0, 1, 3]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]] + [("none", None)], "g string, v long")
    found = values_at(count_values(rows, ["g"], "v"), ["g"], {"low": LOW_MIDDLE, "high": HIGH_MIDDLE, "p95": NEAREST_95}).collect()
    assert {r.g: ((r.low + r.high) / 2, r.p95) for r in found} == {g: (median(v), sorted(v)[-(-95 * len(v) // 100) - 1]) for g, v in groups.items()}


def test_larger_values_never_have_a_smaller_range(spark):
    values = sorted({s * (2**e + d) for e in range(62) for d in (-1, 0, 1, 977) for s in (1, -1)})
    ranges = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v long").coalesce(1).select(value_range(F.col("v"))).collect()]
    assert ranges == sorted(ranges)
