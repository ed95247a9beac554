"""Benchmark items in documents against a comparison of every window with every item."""

import random
from collections import Counter

from strata.llm.decontaminate import find_items


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def best_similarity(text: str, item: str) -> float:
    words, sought = text.lower().split(), item.lower().split()
    if len(sought) < 5:
        return float(any(words[i:i + len(sought)] == sought for i in range(len(words))))
    best = 0.0
    for start in range(-len(sought) // 4, len(words)):
        a, b = shingles(words[max(0, start):max(0, start + len(sought))]), shingles(sought)
        if a:
            best = max(best, (a & b).total() / (a | b).total())
    return best


def test_matches_a_comparison_of_all_windows(spark):
    rng = random.Random(11)
    vocabulary = ["the", "of", "and"] * 40 + [f"word{i}" for i in range(300)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [" ".join(some(n)) for n in (12, 25, 40, 59, 120)] + ["a few words", "the the the the the the the the", None, ""]
    texts = [None, "", "a few words", "a few words more", "the " * 500, " ".join(some(20_000))]
    for item in items[:5] * 14:
        words = item.split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        if rng.random() < 0.4:
            words.insert(rng.randrange(len(words)), "inserted")
        texts.append("\n".join([" ".join(some(rng.randint(0, 60))), " ".join(words).upper(), " ".join(some(rng.randint(0, 60)))]))
    texts += [items[1], " ".join(items[2].split()[3:]), " ".join(items[3].split()[:-9]), items[0] + " " + items[1]]
    docs = [(i, t, 0.5) for i, t in enumerate(texts)] + [(6, texts[6], 0.5), (None, items[1], 0.5)]
    got = find_items(
        spark.createDataFrame(docs, "doc_id long, text string, similarity double"),
        spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, words int"),
    ).collect()
    expected = {(d, i): s for d, t in enumerate(texts) for i, x in enumerate(items) if t and x and (s := best_similarity(t, x)) >= 0.8}
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == {k: round(s, 9) for k, s in expected.items()}
    assert len(got) == len(expected) > 20


def test_short_items_inside_longer_texts(spark):
    texts = ["Who wrote\nthis book then", "who wrote that", "wrote", "who", None, "this who wrote this who wrote this", "then"]
    items = ["who wrote this", "wrote", "who wrote", "this  WHO", "who wrote that and then left", "wrote", None, ""]
    got = find_items(
        spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0]), (None, texts[0])], "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    ).collect()
    assert sorted(tuple(r) for r in got) == [
        (d, i, 1.0) for d, found in enumerate([(0, 1, 2, 5), (1, 2, 5), (1, 5), (), (), (0, 1, 2, 3, 5), ()]) for i in found
    ]


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "one two three four five six")], f"{key} long, text string") for key in ("doc_id", "item_id"))
    assert find_items(docs.limit(0), items).collect() == []
    assert find_items(docs, items.limit(0)).collect() == []
