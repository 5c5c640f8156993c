import random
import re
from collections import Counter

from songlake.llm import quality_rules
from tests.llm.helpers import documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def slow_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["a", "bé", "the", "#x", "日本", "<b>", " ", "\x1c", "z\x00"]
    rows = [(i, "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "\n", "\t", "\r\n", "\x0b"]) for _ in range(rng.randrange(60)))) for i in range(120)]
    block = " ".join(f"w{i}" for i in range(9))
    rows += [(200, None), (201, ""), (202, " \n "), (203, block + " x " + block), (204, "same " * 40), (205, "one two\n" * 9 + "\n\n"), (206, "w " * 20000 + "end")]
    docs = documents(spark, rows).withColumn("kept", quality_rules.F.lit("own")).withColumn("row", quality_rules.F.lit(1))
    found = {r.doc_id: r for r in quality_rules.judge(docs, ["doc_id"]).select("row.doc_id", "verdict.*").collect()}
    for i, text in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow_counts(text), i
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_symbols_and_lists_are_rejected_and_prose_is_kept(spark):
    rng = random.Random(9)
    common, rare = "the of and to in that for it is was with be".split(), [f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"]

    def prose(n):
        return " ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(n)).capitalize() + "."

    rows = [(i, prose(rng.randint(60, 300))) for i in range(80)]
    rows += [(100, " ".join(w + "$%&#" for w in prose(200).split())), (101, " ".join(str(rng.random()) for _ in range(100))), (102, prose(25))]
    docs = documents(spark, [*rows, rows[0]])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([0, *range(80), 102])
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
    assert quality_rules.keep_good(docs.withColumn("lang", quality_rules.F.lit(None).cast("string"))).count() == 84


def test_distance_is_zero_for_equal_and_one_for_disjoint(spark):
    F = quality_rules.F
    p, q = F.lit([0.5, 0.5, 0.0]), F.lit([0.0, 0.0, 1.0])
    row = spark.range(1).select(quality_rules.distance(p, p).alias("same"), quality_rules.distance(p, q).alias("apart")).first()
    assert row.same == 0 and abs(row.apart - 1) < 1e-9


def test_every_one_of_300_languages_has_a_reference(spark):
    """Made-up languages, each with its own share of capitals, digits and letters beyond a-z."""
    rng = random.Random(5)
    rows = []
    for lang in range(300):
        kinds = rng.choices(["abc", "ABC", "àéî", "ÀÉÎ", "123", "日本語"], k=2)
        words = ["".join(rng.choice(rng.choice(kinds)) for _ in range(5)) for _ in range(80)]
        rows.append((lang, " ".join(words), f"l{lang:03}", "web"))
    found = quality_rules.judge(documents(spark, rows), ["doc_id"]).select("row.doc_id", "verdict.*").collect()
    assert len(found) == 300 and all(r.kept and r.character_distance < 1e-6 for r in found)


def test_common_words_count_with_capitals_and_marks(spark):
    F, words = quality_rules.F, quality_rules.COMMON_WORDS
    counts = spark.range(1).select(quality_rules.common_word_counts(F.split(F.lit('The of, "AND." other the-end'), " "))).first()[0]
    assert {w: n for w, n in zip([*words, None], counts) if n} == {"the": 1, "of": 1, "and": 1, None: 2}
