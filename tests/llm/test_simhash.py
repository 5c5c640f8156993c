import random

import numpy as np
import xxhash

from songlake.llm import simhash
from songlake.llm.components import connected_components
from tests.llm.helpers import documents


def slow_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(prints, distance):
    """Smallest id reachable per id, comparing all pairs."""
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, p in prints.items():
            for j, q in prints.items():
                if (p ^ q).bit_count() <= distance and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_every_close_pair_meets_at_a_home_anchor():
    rng = random.Random(3)
    for distance in (1, 2):
        for _ in range(150):
            x = rng.getrandbits(64)
            y = x
            for b in rng.sample(range(64), distance):
                y ^= 1 << b
            pair = np.array([x, y], np.uint64).view(np.int64)
            a, b = simhash.anchors_of(pair, distance)
            assert a[0] in b and b[0] in a
            assert len(set(a.tolist())) == len(a)


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    words = ["alpha", "beta", "gamma", "delta", "eps"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 3, 4, 40]))) for _ in range(60)]
    long = " ".join(f"w{i}" for i in range(400))
    texts += [None, "", " \n\t", "Alpha  BETA\ngamma", "alpha beta gamma", long, long + " end", long.upper(), "É é", "é É"]
    rows = [(i + 5, t) for i, t in enumerate(texts)]
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = {i: slow_fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fp % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == slow_groups(prints, 2)


def test_one_row_of_each_group_stays_and_odd_rows_are_defined(spark):
    rows = [(3, "a b c d"), (1, "a b c d"), (1, "a b c d"), (7, "x y z w"), (None, "a b c d"), (None, None)]
    docs = documents(spark, rows).withColumn("fp", simhash.F.lit("own")).withColumn("anchor", simhash.F.lit(1))
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id or 0) for r in kept.collect())
    assert ids == [0, 0, 1, 1, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark, workdir):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 101 + i) for i in range(30)] + [(200, 200)]
    links = spark.createDataFrame(chain + star, "x long, y long")
    roots = {r.node: r.root for r in connected_components(links, workdir + "/c").collect()}
    assert roots == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(31)}
