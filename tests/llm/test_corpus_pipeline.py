"""The corpus stages judge every row by itself, whatever its id."""

from collections import Counter

import corpus_pipeline
from strata.llm.mixing import mix_sources, take_mix
from tests.llm.test_language import SAMPLES

SCHEMA = "doc_id long, text string, lang string, source string"


def texts(n: int, lang: str = "en", start: int = 0) -> list[str]:
    """Made-up texts for the test, too different from each other to be near-duplicates."""
    return [" ".join(f"{word}{'abcdefghij'[(i * 7 + k) % 10]}{i}" if k % 2 else word for k, word in enumerate(SAMPLES[lang].split())) for i in range(start, start + n)]


def test_languages_of_rows_without_or_with_a_shared_id(spark):
    rows = [(i * 4 + k, " ".join(text.split()[i % 5:]), lang, "a") for i in range(20) for k, (lang, text) in enumerate(SAMPLES.items())]
    odd = [(None, "12 34 !?", None, "a"), (None, None, None, "a"), (None, SAMPLES["de"], None, "a"), (0, "12 34", None, "a")]
    got = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows + odd, SCHEMA), "")
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "lang", "source").collect()) == Counter(rows + odd[2:3])
    assert got.select(corpus_pipeline.ROW).distinct().count() == len(rows) + 1


def test_languages_without_any_label(spark):
    rows = [(1, SAMPLES["en"], None, "a"), (None, SAMPLES["de"], None, "a"), (2, "12 34", None, "a"), (3, None, None, "a"), (4, "", None, "a")]
    got = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in got.collect()} == {1, None}


def test_one_row_stays_of_near_duplicates(spark):
    a, b, c, d = texts(4)
    rows = [(7, a, "en", "a")] * 50 + [(None, a, "en", "a"), (9, a, "en", "a")] + [(None, b, "en", "a")] * 50 + [(7, c, "en", "a"), (None, d, "en", "a")]
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(7, a), (None, b), (7, c), (None, d)])


def test_benchmark_items_in_rows_without_or_with_a_shared_id(spark, tmp_path):
    item, *clean = texts(4)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item} it is", "en", "a"), (None, clean[0], "en", "a"), (5, item, "en", "a"), (5, clean[1], "en", "a"), (6, clean[2], "en", "a")]
    got = corpus_pipeline.remove_benchmark_items(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(None, clean[0]), (5, clean[1]), (6, clean[2])])


def test_sources_meet_their_targets_without_ids(spark):
    # Three sources that weigh 5, 2 and 1: of 800 equally long texts, 500, 200 and 100 are due.
    sizes = {"a": 400, "b": 200, "c": 200}
    rows = [(None if i % 3 else 1, text, "en", source) for k, (source, n) in enumerate(sizes.items()) for i, text in enumerate(texts(n, start=1000 * k))]
    got = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    taken = Counter(r.source for r in got)
    assert all(abs(taken[source] - due) <= 1 for source, due in {"a": 500, "b": 200, "c": 100}.items())
    # The selection is spread over rows with and without an id.
    assert 15 < sum(r.doc_id == 1 for r in got if r.source == "c") < 55


def test_mix_takes_what_its_plan_says_and_shuffles_no_text(spark, tmp_path):
    rows = [(i, text, "en", "abc"[i % 3] if i % 7 else None) for i, text in enumerate(texts(600))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    planned = mix_sources(docs, (5, 2, 1), draw_by=("doc_id", "text"))
    taken = take_mix(docs, (5, 2, 1), row_col="doc_id", draw_by=("doc_id", "text"))
    assert Counter(r.doc_id for r in taken.collect()) == Counter({r.doc_id: r.copies for r in planned.collect() if r.copies})
    plan = taken._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_shards_hold_the_whole_documents_in_a_row(spark):
    rows = [(i % 50 or None, text, "en", "a") for i, text in enumerate(texts(400))] + [(1, None, None, None), (1, "", "en", "a"), (1, "", "en", "a")]
    got = corpus_pipeline.place_in_shards(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(rows)
    sizes = Counter()
    for r in got:
        sizes[r.shard] += len((r.text or "").encode()) + 8
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) < 2 * max(len((r[1] or "").encode()) + 8 for r in rows)
    for shard in sizes:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_every_stage_keeps_clashing_columns_and_takes_an_empty_table(spark, tmp_path):
    # Made-up columns with names that stages might use for themselves.
    clashing = "_row long, _copy long, _copies long, _doc string, doc string, size int, copies int, score double, shard int, _key int, component_id string"
    extra = (7, 1, 2, "d", "e", 3, 4, 0.5, 6, 8, "c")
    rows = [(i * 4 + k, " ".join(text.split()[i % 5:]) + f" {i}", lang, "ab"[i % 2], *extra) for i in range(20) for k, (lang, text) in enumerate(SAMPLES.items())]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {clashing}")
    spark.createDataFrame([(1, "an item that no text holds at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/empty")
    empty = spark.read.parquet(f"{tmp_path}/empty")
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs, empty = (stage(spark, d, str(tmp_path)) for d in (docs, empty))
        for kind, d in (("full", docs), ("none", empty)):
            d.write.parquet(f"{tmp_path}/{at}-{kind}")
        docs, empty = (spark.read.parquet(f"{tmp_path}/{at}-{kind}") for kind in ("full", "none"))
        assert empty.count() == 0, name
        assert {tuple(r)[4:15] for r in docs.collect()} == {extra}, name


def test_a_whole_run(spark, data_root):
    got = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert {"doc_id", "text", "lang", "source", "shard", "slot"} <= set(got.columns)
    assert got.count() == got.select("shard", "slot").distinct().count() > 0
