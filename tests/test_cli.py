"""The command-line job resolver and SQL over temporary views."""

import pytest
from pyspark.sql import SparkSession

from strata.__main__ import session
from strata.sources.storage import sql_over


def test_sql_over_views(spark):
    df = spark.range(10).selectExpr("id % 3 AS k")
    rows = sql_over(spark, "SELECT k, count(*) AS n FROM t GROUP BY k ORDER BY k", t=df).collect()
    assert [(r.k, r.n) for r in rows] == [(0, 4), (1, 3), (2, 3)]


def test_master_is_set_only_when_given(monkeypatch):
    asked = []
    monkeypatch.setattr(type(SparkSession.builder), "getOrCreate", lambda self: asked.append(dict(self._options)))
    monkeypatch.setattr(type(SparkSession.builder), "_options", {}, raising=False)
    session(None)
    session("local[2]")
    assert "spark.master" not in asked[0] and asked[1]["spark.master"] == "local[2]"
