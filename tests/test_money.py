"""Exact money arithmetic: the rounding chain and means rounded half away from zero."""

from decimal import ROUND_HALF_UP, Decimal

from strata.functions.money import amounts, exact_sum, half_up_mean


def test_amount_chain_uses_rounded_gross(spark):
    df = spark.createDataFrame([(1, 10.05, 0.1), (3, 0.35, 0.005), (2, None, 0.1), (1, 5.0, None), (-2, 4.5, 0.1)],
                               "quantity int, unit_price double, discount_pct double")
    g, d, n = amounts("quantity", "unit_price", "discount_pct")
    rows = df.select(g.cast("double"), d.cast("double"), n.cast("double")).collect()
    assert tuple(rows[0]) == (10.05, 1.01, 9.04)
    assert tuple(rows[1]) == (1.05, 0.01, 1.04)
    assert tuple(rows[2]) == (None, None, None)
    assert tuple(rows[3]) == (5.0, None, None)
    assert tuple(rows[4]) == (-9.0, -0.9, -8.1)


def _expected_mean(values, places):
    vals = [Decimal(str(v)) for v in values if v is not None]
    if not vals:
        return None
    return float((sum(vals) / len(vals)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_half_up_mean_matches_decimal_rounding(spark):
    groups = {
        1: [0.01, 0.02],            # 0.015 -> 0.02 (a tie)
        2: [1.00, 1.01, 1.01],      # 1.00666.. -> 1.01
        3: [-0.01, -0.02],          # -0.015 -> -0.02, away from zero
        4: [None, None],            # no value -> NULL
        5: [2.5, None, 2.5, 2.51],  # NULLs ignored
    }
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(half_up_mean("x", 2, 2).alias("m")).collect()}
    for k, vs in groups.items():
        assert got[k] == _expected_mean(vs, 2), (k, got[k])


def test_mean_with_fewer_output_places(spark):
    df = spark.createDataFrame([(0.1235,), (0.1235,)], "x double")
    assert df.agg(half_up_mean("x", 4, 3).alias("m")).first().m == 0.124


def test_exact_sum_has_no_float_drift(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(0.2,)] * 10, "x double")
    assert df.agg(exact_sum("x", 2).alias("s")).first().s == 3.0
