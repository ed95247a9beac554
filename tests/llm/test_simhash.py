"""Near-duplicate groups against a comparison of all pairs."""

import random

import xxhash

from strata.llm.common import Workspace
from strata.llm.components import linked_components
from strata.llm.simhash import fingerprint, near_duplicates


def plain_fingerprint(text: str | None, words: int = 3) -> int:
    tokens = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        tokens = tokens.replace(space, " ")
    tokens = [t for t in tokens.split(" ") if t]
    shingles = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Ünï x", "ÄB", "İ"]
    texts = [None, "", "  \n", "One", "one", "two words", "Two\tWORDS\v", "a b c", "x " * 30_000]
    for _ in range(60):
        text = [rng.choice(words) for _ in range(rng.randint(1, 300))]
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    rows = [(i * 3 - 20, t, "extra") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += [rows[0], (None, texts[20], "no id")]
    marks = {i: plain_fingerprint(t) for i, t, _ in rows if i is not None}
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            low = min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2)
            changed |= low != group[i]
            group[i] = low
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id == group[60 - 20]
        else:
            assert (row.fingerprint, row.component_id) == (f"{marks[row.doc_id]:016x}", group[row.doc_id])
    assert any(group[i] != i and marks[i] != marks[group[i]] for i in marks)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_text_without_words_has_fingerprint_zero():
    assert fingerprint(b" \n", 3) == 0


def test_components_of_chains_stars_and_copies(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (7, 7)]
    got = linked_components(Workspace(spark, "test"), spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
    assert len(got) == 83
