"""Languages are told apart on documents kept from training, and odd texts have a defined result."""

import pytest

from strata.llm.language import document_languages, identify_languages, train_languages

# Made-up sentences for the test, in four languages.
SAMPLES = {
    "en": "the house by the river was sold to a young family with three children and a dog",
    "de": "das haus am fluss wurde an eine junge familie mit drei kindern und einem hund verkauft",
    "es": "la casa junto al rio fue vendida a una familia joven con tres hijos y un perro",
    "fr": "la maison au bord de la riviere a ete vendue a une jeune famille avec trois enfants",
}


def test_held_out_documents(spark, sf01):
    got = document_languages(spark, sf01).where("held_out").join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = got.collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_odd_rows(spark):
    rows = [(i * 4 + k, " ".join(text.split()[i % 5:]), lang, "x") for i in range(20) for k, (lang, text) in enumerate(SAMPLES.items())]
    odd = [(900, None, "en", "x"), (901, "", "en", "x"), (902, "12 34 !?", None, "x"), (None, SAMPLES["de"], None, "x"), (903, SAMPLES["fr"] * 5000, None, "x")]
    docs = spark.createDataFrame(rows + odd + [rows[0]], "doc_id long, text string, lang string, score string")
    got = identify_languages(docs, train_languages(docs)).collect()
    found = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert len(got) == len(rows) + len(odd) + 1
    assert all(found[i][0] == lang for i, _, lang, _ in rows)
    assert [found[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert (found[None][0], found[903][0]) == ("de", "fr")
    assert all(0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize("labels", [[], ["en"]])
def test_few_or_no_labels(spark, labels):
    docs = spark.createDataFrame([(1, SAMPLES["en"], *(labels or [None]))], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(docs, train_languages(docs)).collect()] == (labels or ["und"])
    assert identify_languages(docs.limit(0), train_languages(docs.limit(0))).collect() == []
