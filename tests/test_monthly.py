"""One month delivered anew: the lakehouse ends as a full rebuild, and only changed months are written."""

import os

import pytest
from pyspark.sql import functions as F

from strata.operators.compare import same_bag
from strata.plans import monthly
from strata.sources.tables import read_table

MONTH = "2025-06"


def _sold(df, month):
    return monthly.month_of(monthly.utc_date("sale_ts")) == month


def _months(root, dataset, load):
    path = f"{root}/{dataset}/load={load}"
    return {name[6:] for name in os.listdir(path) if name.startswith("month=")} if os.path.exists(path) else set()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_a_reload_equals_a_rebuild(spark, data_root, tmp_path, which):
    sales, stores = (read_table(spark, f"{data_root}/{which}", name) for name in ("raw_sales", "shops"))
    known = sales.filter(~_sold(sales, MONTH) | (F.col("loaded_at") < F.lit("2025-07-01T00:00:00Z").cast("timestamp")))
    before = monthly.build_lakehouse(known, stores, f"{tmp_path}/lake")
    after = monthly.reload_month(sales.filter(_sold(sales, MONTH)), before.root, MONTH, 1)
    rebuilt = monthly.build_lakehouse(sales, stores, f"{tmp_path}/rebuilt")
    for dataset in monthly.LAYOUTS:
        assert same_bag(after.read(dataset), rebuilt.read(dataset)), dataset
    assert _months(before.root, "bronze/sales", 1) == {MONTH}
    assert MONTH in _months(before.root, "silver/sales", 1) and len(_months(before.root, "silver/sales", 1)) < 4
    again = monthly.reload_month(sales.filter(_sold(sales, MONTH)), before.root, MONTH, 2)
    assert again.months == after.months and not os.path.exists(f"{before.root}/silver/sales/load=2")


def _sale(sale_id, day, quantity, landed):
    return (f"({sale_id}, 1, 1, {quantity}, 2.5D, 0D, timestamp'{day} 10:00:00Z', 'a@example.com', timestamp'{landed} 11:00:00Z')")


def _sales(spark, *rows):
    names = "sale_id, store_id, item_id, quantity, unit_price, discount_pct, sale_ts, customer_email, loaded_at"
    return spark.sql(f"select cast(sale_id as bigint) as sale_id, * except (sale_id) from values {', '.join(rows)} as t({names})")


def test_copies_in_other_months_are_settled_anew_and_a_stopped_load_runs_again(spark, sf001, tmp_path, monkeypatch):
    stores = read_table(spark, sf001, "shops")
    # Sale 1 lies in two months with the least row in June; rows without an id count as one sale.
    may = [_sale(1, "2025-05-31", 5, "2025-05-31"), _sale("null", "2025-05-02", 9, "2025-05-02"), _sale(3, "2025-04-01", 1, "2025-04-01")]
    june = [_sale(1, "2025-06-01", 2, "2025-06-01"), _sale("null", "2025-06-02", 4, "2025-06-02")]
    lake = monthly.build_lakehouse(_sales(spark, *may, *june), stores, str(tmp_path))
    assert sorted(r.quantity for r in lake.read("silver/sales").collect()) == [1, 2, 4]
    nothing = _sales(spark, *june).limit(0)

    def stop(_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(monthly.MonthlyLakehouse, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            monthly.reload_month(nothing, str(tmp_path), MONTH, 1)
    assert sorted(r.quantity for r in monthly.MonthlyLakehouse(spark, str(tmp_path), 0).read("silver/sales").collect()) == [1, 2, 4]
    after = monthly.reload_month(nothing, str(tmp_path), MONTH, 1)
    assert sorted(r.quantity for r in after.read("silver/sales").collect()) == [1, 5, 9]
    assert set(after.months["bronze/sales"]) == set(after.months["silver/sales"]) == {"2025-04", "2025-05"}
    assert after.months["silver/sales"]["2025-04"] == 0
    changes = {str(r.sale_date): (r.orders_before, r.orders) for r in monthly.daily_changes(lake, after).collect()}
    assert changes == {"2025-04-01": (1, 1), "2025-05-31": (None, 1), "2025-05-02": (None, 1), "2025-06-01": (1, None), "2025-06-02": (1, None)}
    with pytest.raises(ValueError, match="other months"):
        monthly.reload_month(_sales(spark, *may), str(tmp_path), MONTH, 2)
