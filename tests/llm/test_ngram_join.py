import random

from songlake.llm import ngram_join
from tests.llm.helpers import documents


def slow_groups(rows, size, percent):
    """Set size and smallest id reachable per id, comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        grams = [tuple(words[j : j + size]) for j in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[i] = set(grams)
    low, changed = {i: i for i in sets}, True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b) and low[j] < low[i]:
                    low[i], changed = low[j], True
    return {i: (len(s), low[i]) for i, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    common = [f"license{i}" for i in range(60)]  # a passage that half of the documents share
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three four", "É a b c d", "é a b c d"]
    for group in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 200]))] + common * (group % 2)
        texts += [edited(rng, base, rng.choice([0, 0, 1, 2, 3, 5])) for _ in range(8)]
        texts += [" ".join(base[: len(base) * part // 100]) for part in (80, 84, 85, 86, 90)]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    got = ngram_join.similar_groups(documents(spark, rows).repartition(5), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == slow_groups(rows, 4, 85)


def test_a_chain_of_edits_is_one_group_though_its_ends_differ(spark):
    words, texts = [f"w{i}" for i in range(100)], []
    for step in range(30):
        texts.append(" ".join(words))
        words[(step * 17) % 100] = f"x{step}"
    got = ngram_join.similar_groups(documents(spark, list(enumerate(texts))), 4, 85).collect()
    assert {r.component_id for r in got} == {0}


def test_odd_rows(spark):
    rows = [(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, "only here"), (2, None)]
    docs = documents(spark, rows).selectExpr("*", "'mine' AS row", "1 AS component_id", "2 AS part")
    got = ngram_join.similar_groups(docs, 4, 85).collect()
    assert sorted(tuple(r) for r in got if r.doc_id) == [(2, 0, 2), (4, 2, 4), (4, 2, 4)]
    assert sorted((r.n_shingles, r.component_id) for r in got if not r.doc_id) == [(1, None), (2, 4)]
    assert ngram_join.similar_groups(docs.limit(0), 4, 85).count() == 0
