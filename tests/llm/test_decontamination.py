import random

from songlake.llm import decontamination as D
from tests.llm.helpers import documents


def slow_leaks(text, items):
    """Items with a window of similarity 0.8, comparing every window."""
    words, found = D.word_hashes(text or ""), {}
    for number, item in items:
        own = D.word_hashes(item or "")
        if not len(own) or not len(words):
            continue
        size, k = min(len(own), len(words)), min(len(own), D.SHINGLE)
        best = max((D.weighted_similarity(D.shingle_hashes(words[i : i + size], k), D.shingle_hashes(own, k))
                    for i in range(len(words) - size + 1) if size >= k), default=0)
        if best >= 0.8:
            found[number] = best
    return found


def test_leaks_equal_brute_force(spark):
    rng = random.Random(6)
    text = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(40)}" for _ in range(n)]
    items = [(i, " ".join(text(rng.randint(12, 50)))) for i in range(25)]
    items += [(30, "one two three"), (31, None), (32, "!!"), (33, items[0][1]), (None, "only an item without an id has this text here")]
    rows = []
    for i in range(120):
        words = text(rng.randint(0, 150))
        if i % 2:
            part = rng.choice(items[:25])[1].split()
            for _ in range(rng.randrange(4)):
                part[rng.choice([0, 1, -1, -2])] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = part
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "ONE, two... three!"), (203, items[3][1][: len(items[3][1]) * 9 // 10]), (204, (items[2][1] + " ") * 200)]
    docs = documents(spark, rows).withColumn("item_id", D.F.lit("own"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {}
    for r in D.find_leaks(docs, bench).collect():
        found.setdefault(r.doc_id, {})[r.item_id] = r.similarity
    want = {i: w for i, t in rows if (w := slow_leaks(t, items))}
    assert found == want and len(want) > 30
    clean = D.without_leaks(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, _ in rows} - set(want)
    assert D.find_leaks(docs, bench.limit(0)).count() == 0 and D.without_leaks(docs.limit(0), bench).count() == 0
