"""Source divergences against SQL that counts every occurrence."""

import duckdb
import pytest

from strata.llm import divergence


def expected(path: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("name,stripe_bytes", [("sf0.01", 128 << 20), ("odd", 50_000)])
def test_matches_sql(spark, data_root, monkeypatch, name, stripe_bytes):
    monkeypatch.setattr(divergence, "STRIPE_BYTES", stripe_bytes)
    got = divergence.document_sources(spark, f"{data_root}/{name}")
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(f"{data_root}/{name}/documents.parquet")


def test_odd_rows(spark, tmp_path):
    # Made-up texts: words in mixed case and scripts, none at all, one of 300,000 letters, and a language with a single source.
    texts = [None, "", "Äpfel ÄPFEL apple_pie APPLE", "1 2 3 !", "x" * 300_000, "Я я word İ", "a\x00b c" * 50]
    rows = [(i, texts[i % 7], ["en", "de", None, ""][i % 4], ["a", None, "b", "ß", "c"][i % 5], i, i, "x") for i in range(900)]
    rows += [(7, "only here", "fr", "a", 0, 0, "x")] * 31 + [(8, "rare", "xx", "a", 0, 0, "x"), (8, "rare", "xx", "b", 0, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, counts int, term string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = divergence.document_sources(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == expected(f"{tmp_path}/documents.parquet/*.parquet")
    assert {r.value for r in got.where("lang = 'xx'").collect()} == {0}
    assert divergence.source_divergences(docs.limit(0)).collect() == []
