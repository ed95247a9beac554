"""The history of sales, extended load by load."""

import os
import tempfile

from pyspark.sql import functions as F

from strata.operators import history
from strata.operators.compare import same_bag
from strata.sources.tables import read_table


def test_loads_in_any_split_give_the_history_of_a_full_rebuild(spark, odd):
    sales = read_table(spark, odd, "raw_sales")
    root = tempfile.mkdtemp(prefix="strata-history-")
    for load in (0, 1, 1, 2):
        part = sales.filter(F.pmod(F.xxhash64(*sales.columns), F.lit(3)) == load)
        stored = history.extend_history(part, root, load)
    assert same_bag(stored, history.sale_versions(sales))


def test_a_late_correction_splits_a_span_and_a_resent_sale_opens_none(spark):
    def row(hour, quantity):
        return f"(7L, 1, 1, {quantity}, 2.5D, 0D, timestamp'2024-01-31 10:00:00Z', 'a@example.com', timestamp'2024-01-31 {hour}:00:00Z')"

    names = "sale_id, store_id, item_id, quantity, unit_price, discount_pct, sale_ts, customer_email, loaded_at"
    landed = [spark.sql(f"select * from values {rows} as t({names})") for rows in (f"{row(11, 1)}, {row(13, 1)}", row(12, 2))]
    root = tempfile.mkdtemp(prefix="strata-history-")
    assert [r.quantity for r in history.extend_history(landed[0], root, 0).collect()] == [1]
    versions = history.extend_history(landed[1], root, 1).orderBy("version").collect()
    assert [(r.version, r.quantity) for r in versions] == [(1, 1), (2, 2), (3, 1)]
    assert [r.valid_to for r in versions] == [versions[1].valid_from, versions[2].valid_from, None]


def test_a_load_of_one_sale_touches_one_part(spark, sf01, tmp_path):
    sales = read_table(spark, sf01, "raw_sales").checkpoint()
    one = sales.filter("sale_id is not null").orderBy("sale_id").limit(1)
    corrected = one.withColumn("quantity", F.lit(77)).withColumn("loaded_at", F.timestamp_add("DAY", F.lit(400), "loaded_at")).checkpoint()
    history.extend_history(sales, str(tmp_path), 0, ids_per_part=2000)
    assert len(os.listdir(tmp_path / "versions" / "load=0")) > 5
    for _ in range(2):
        extended = history.extend_history(corrected, str(tmp_path), 1, ids_per_part=2000)
        for kept in ("landed", "versions"):
            assert len([name for name in os.listdir(tmp_path / kept / "load=1") if name.startswith("part=")]) == 1
        assert same_bag(extended, history.sale_versions(sales.unionByName(corrected)))
    assert history.extend_history(sales.limit(0), f"{tmp_path}/none", 0).count() == 0
