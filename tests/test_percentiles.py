import math
import random
from decimal import ROUND_HALF_UP, Decimal

from ledgerlake.operators.percentiles import exact_percentiles


def _brute(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    pos = Decimal(str(p)) * (len(xs) - 1)
    lo = int(math.floor(pos))
    hi = min(lo + 1, len(xs) - 1)
    exact = Decimal(xs[lo]) + (pos - lo) * (Decimal(xs[hi]) - Decimal(xs[lo]))
    return (exact.quantize(Decimal("1"), rounding=ROUND_HALF_UP) / 100).quantize(Decimal("0.01"))


def test_exact_percentiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    groups = {}
    for g in range(40):
        size = rng.choice([1, 2, 3, 5, 20, 200])
        vals = [rng.choice([None, 0, rng.randint(1, 10**rng.randint(1, 9))]) for _ in range(size)]
        if g % 7 == 0:
            vals = [1234] * size
        groups[g] = vals
    groups[99] = [rng.randint(0, 5000) for _ in range(5000)]
    groups[98] = [None, None]
    for g, vals in groups.items():
        rows += [(g, v) for v in vals]
    df = spark.createDataFrame(rows, "g int, x long").repartition(5)
    ps = {"p50": 0.5, "p85": 0.85, "p90": 0.9, "p99": 0.99, "p0": 0.0, "p100": 1.0, "p33": 0.333}
    got = {r.g: r for r in exact_percentiles(df, ["g"], "x", ps).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        for name, p in ps.items():
            assert got[g][name] == _brute(vals, p), (g, name)
