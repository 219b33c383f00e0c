"""Groups of similar documents against a comparison of all pairs; the texts are made up for the tests."""

import random

import pytest

from salesmart.llm import chosen_path

BLANKS = dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")


def expected(docs):
    """doc_id: (n_shingles, component_id, kept) by comparing every pair."""
    sets = {}
    for doc_id, text in docs:
        folded = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = [w for w in folded.translate(BLANKS).split(" ") if w]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc_id: doc_id for doc_id in sets}
    top = lambda x: x if root[x] == x else top(root[x])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and top(a) != top(b):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {d: (len(s), top(d), top(d) == d) for d, s in sets.items()}


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n\t", "One two", "one  TWO", "one two three", "Ä b c d e f", "ä b c d e f", "the same " * 4000]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([30, 200, 900]))
        for _ in range(draw.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 60))):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    return list(enumerate(texts + texts[20:25], 7))


@pytest.mark.parametrize("block, crowded", [(256, 2048), (3, 4)])
def test_groups_equal_a_comparison_of_all_pairs(spark, docs, monkeypatch, block, crowded):
    monkeypatch.setattr(chosen_path, "BLOCK", block)
    monkeypatch.setattr(chosen_path, "CROWDED", crowded)
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, key string, node int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in chosen_path.similar_documents(rows).collect()}
    assert found == expected(docs)


def test_a_large_group_is_not_copied_for_the_few_documents_beside_it(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "BLOCK", 10)
    members = [(1, b"%d" % i, b"%d" % i if i < 10 else b"usual", 500, 10, i < 10) for i in range(500)]
    nodes = spark.createDataFrame(members, "node long, key binary, label binary, n long, others long, other boolean")
    dealt = chosen_path.dealt_across(nodes).collect()
    assert sorted(r.key for r in dealt) == sorted(m[1] for m in members)
    assert all(r.held == r.other for r in dealt)


def test_missing_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e f g"), (4, "a b c d e f g"), (None, "other words"), (4, "a b c d e f g")]
    found = chosen_path.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.component_id or 0, r.kept) for r in found) == [(0, False), (4, False), (4, True), (4, True)]
    assert chosen_path.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
