"""Shards are contiguous, gapless and of nearly equal size."""

import zlib

from strata.llm.sharding import balanced_shards


def test_shards_of_odd_rows(spark):
    texts = [None, "", "é" * 50_000, *["same text"] * 300, *[f"text {i} " * (i % 17) for i in range(500)]]
    rows = [(i - 5, t, 0) for i, t in enumerate(texts)] + [(3, "repeated id", 0), (3, "repeated id", 0), (None, "no id", 0)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int"), shards=7).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in got) == sorted(
        (i is None, i or 0, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    total, order = sum(r.size for r in got), sorted(got, key=lambda r: (r.shard, r.slot))
    ids = [float("inf") if r.doc_id is None else r.doc_id for r in order]
    assert ids == sorted(ids)
    for shard in range(7):
        slots = [r.slot for r in order if r.shard == shard]
        assert slots == list(range(len(slots)))
    before = 0
    for r in order:
        assert r.shard == before * 7 // total
        before += r.size


def test_empty_table(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string"), shards=3).collect() == []
