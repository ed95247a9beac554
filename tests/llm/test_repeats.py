"""Repeated passages against a search of every string."""

import random

import numpy as np
import pytest

from strata.llm import repeats
from strata.llm.repeats import anchors, deep_shallow_sort, remove_repeats


def plain_removal(docs: dict[int, bytes], least: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc, text in sorted(docs.items()):
        covered = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - least + 1):
            string = text[at:at + least]
            if string in seen:
                covered[at:at + least] = True
            seen.add(string)
        kept = bytes(b for b, c in zip(text, covered) if not c)
        out[doc] = len(text), int(covered.sum()), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), kept
    return out


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 3])
def test_matches_a_search_of_every_string(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rng = random.Random(3)
    some = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passages = [some(n) for n in (99, 100, 101, 130, 400, 1500)]
    texts = [None, "", "short", "a" * 99, "a" * 700, "ab " * 900, "ab " * 40, some(20_000)]
    for _ in range(70):
        texts.append("".join(x for _ in range(rng.randint(1, 4)) for x in (some(rng.randint(0, 200)), rng.choice(passages))))
        if rng.random() < 0.4:
            text = list(rng.choice(texts[8:]))
            text[rng.randrange(len(text))] = "X"
            texts.append("".join(text))
        if rng.random() < 0.3:
            texts.append(rng.choice(texts))
    docs = [(i * 2 - 30, t, 1) for i, t in enumerate(texts)]
    expected = plain_removal({i: (t or "").encode() for i, t, _ in docs}, 100)
    rng.shuffle(docs)
    odd = [docs[0], (None, passages[5] * 2, 1)]
    got = remove_repeats(spark.createDataFrame(docs + odd, "doc_id long, text string, place int")).collect()
    assert len(got) == len(docs) + 2
    for r in got:
        size = len((passages[5] * 2).encode())
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (expected[r.doc_id] if r.doc_id is not None else (size, 0, 0, (passages[5] * 2).encode()))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sorted_order_and_shared_lengths():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 3, (600, 80)).astype(np.uint8)
    rows[200:400] = rows[:200]
    rows[300:500, :60] = rows[0, :60]
    rows[:, 9] = 255
    order, shared = deep_shallow_sort(rows)
    texts = [rows[i].tobytes() for i in order]
    assert texts == sorted(texts)
    for k in range(1, len(texts)):
        assert shared[k] == next((i for i in range(80) if texts[k][i] != texts[k - 1][i]), 80)


def test_every_string_has_an_anchor_that_depends_on_it_alone():
    text = np.random.default_rng(2).integers(97, 100, 3000).astype(np.uint8).tobytes()
    _, place, first, last = anchors(text, 100)
    assert first[0] == 0 and last[-1] == 2900 and (first[1:] == last[:-1] + 1).all()
    for at in range(0, 2900, 97):
        own = place[np.searchsorted(last, at)] - at
        assert anchors(text[at:at + 100], 100)[1].tolist() == [own]
