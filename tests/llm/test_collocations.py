import random
import re
from collections import Counter, defaultdict

from songlake.llm import collocations
from tests.llm.helpers import documents


def slow_phrases(rows, limit, least, covered):
    """All phrases counted, scored and ranked without bounds."""
    counts, out = defaultdict(Counter), set()
    for _, text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        found = []
        for p, a in count.items():
            longer = (n for q, n in count.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if len(p) > 1 and a >= least and not any(n >= least and 100 * n >= covered * a for n in longer):
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        total = sum(n for p, n in count.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:limit], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


def test_phrases_equal_a_full_count(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(14)] + ["É", "naïve", "A\x1fb"]
    fixed = ["New York City", "in order to go", "a b", "same same same"]
    rows = []
    for i in range(90):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.choice([0, 3, 60]))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for p in parts)
        rows.append((i, text, rng.choice(["en", "en", "fr", None])))
    rows += [(None, None, "en"), (None, "new york city " * 40, "de"), (5, "one", "xx")]
    docs = documents(spark, [(*r, "web") for r in rows]).selectExpr("*", "1 AS code", "'x' AS phrase").repartition(4)
    for limit in (1, 7, 2000):  # small limits need the floor to fall step by step
        got = collocations.top_phrases(docs, limit, least=5)
        assert {tuple(r) for r in got.collect()} == slow_phrases(rows, limit, 5, 80)


def test_rare_phrases_and_an_empty_table_give_no_rows(spark):
    docs = documents(spark, [(1, "a b c"), (2, None)])
    assert collocations.top_phrases(docs).count() == 0
    assert collocations.top_phrases(docs.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, parts = 9_000_000_000_000_007, 18_000_000_000_000_015
    row = spark.sql(f"SELECT {a}L AS a, {parts}L AS parts").select(collocations._score("a", "parts").alias("s")).first()
    assert row.s == 2_000_000 * a // parts
