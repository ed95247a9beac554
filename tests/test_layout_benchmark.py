"""The three physical layouts hold the same sales."""

import pytest

from strata.plans import evaluate
from strata.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_layouts_agree(spark, request, which):
    base = request.getfixturevalue(which)
    sales = read_table(spark, base, "raw_sales")
    expected = (sales.count(), *sales.filter("store_id = 1").selectExpr("count(*)", "sum(quantity)").first())
    report = evaluate.data_layout_benchmark(spark, base).collect()
    assert {r.layout for r in report} == {"plain", "sorted", "partitioned"}
    assert all((r.rows, r.store_rows, r.store_units) == expected and r.files > 0 and r.write_s > 0 for r in report)
