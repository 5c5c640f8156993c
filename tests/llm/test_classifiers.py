import random

import pytest

from songlake.llm import language_id, quality_model, toxicity
from tests.llm.helpers import documents

SYLLABLES = {"en": "the ing er on wh ea sh ou", "de": "sch ein ung ver ü ß keit ich", "es": "ción ado ñ que ll os rr ó"}
ODD = [(9001, None), (9002, ""), (9003, "123 ½ ² ① ... !!"), (9004, "x"), (9005, "the " * 30000), (None, "the one")]


def word(rng, lang="en"):
    return "".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randint(1, 3)))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: toxic ones have invented insults, bad ones are full of symbols or runs of one word."""
    rng, rows, labels = random.Random(4), [], []
    for i in range(600):
        lang = rng.choice(["en", "de", "es"])
        words = [word(rng, lang) for _ in range(rng.randint(40, 200))]
        toxic, good = i % 3 == 0, i % 4 != 0
        if toxic:
            for _ in range(5):
                words.insert(rng.randrange(len(words)), rng.choice(["blorghead", "snarvling", "gritwump"]))
        if not good:
            words = [w + "###" for w in words] if i % 8 else [w for w in words for _ in range(6)]
        rows.append((i, " ".join(words), lang, "web"))
        labels.append((i, int(good), int(toxic)))
    docs = documents(spark, rows + ODD).withColumn("lang", language_id.F.expr("if(doc_id > 9000, null, lang)"))
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_language_of_texts_that_were_not_learned(labelled):
    docs, _ = labelled
    model = language_id.train(docs.where("doc_id < 400"), per_language=60, landmarks=40)
    found = {r.doc_id: r for r in language_id.identify(docs.withColumn("score", language_id.F.lit("own")), model).collect()}
    held = [r for i, r in found.items() if i is not None and 400 <= i < 600]
    assert sum(r.lang == r.lang_pred for r in held) > 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {found[i].lang_pred for i in (9001, 9002, 9003)} == {"und"}
    assert language_id.identify(docs, language_id.train(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality_model, "quality")])
def test_scores_of_texts_that_were_not_learned(labelled, module, label):
    docs, labels = labelled
    model = module.train(docs, labels.where("doc_id < 400"))
    scored = module.score(docs, model)
    held = scored.where("doc_id between 400 and 599").join(labels, "doc_id").select(label, "score").collect()
    assert sum((r.score > 0.5) == bool(r[label]) for r in held) > 0.97 * len(held)
    odd = scored.where("doc_id > 9000 or doc_id is null").collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert module.score(docs.limit(3), module.train(docs, labels.limit(0))).count() == 3
    assert module.score(docs.limit(0), model).count() == 0


def test_quality_score_reads_the_middle_of_a_text_without_spaces():
    odds = quality_model.np.zeros(quality_model.SLOTS)
    odds[quality_model.zlib.crc32("差".encode()) % quality_model.SLOTS] = 1e7
    score = quality_model.QualityModel(odds, 0.0).scorer()
    for length in (100, 30_000):
        text = "好" * length + "差" + "好" * length
        assert score(text) > 0.99 and score(text.replace("差", "好")) == 0.5
        slots, shares = quality_model.bag(text)
        assert shares[slots == quality_model.zlib.crc32("差".encode()) % quality_model.SLOTS] > 0


def test_toxicity_reads_long_runs_of_letters_to_the_end():
    gains = toxicity.WindowGains(toxicity.WORD_START + b"ordinary", toxicity.WORD_START + b"blorgheadsnarvling")
    run = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=500))
    assert gains.counts(run)[2] == 0 and gains.counts(run + "blorgheadsnarvling")[2] > 0


def test_every_one_of_300_languages_is_learned(spark):
    """Made-up languages of a few words each."""
    rng, rows = random.Random(6), []
    for lang in range(300):
        words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(12)]
        rows += [(len(rows) + i, " ".join(rng.choices(words, k=30)), f"l{lang:03}", "web") for i in range(5)]
    docs = documents(spark, rows)
    model = language_id.train(docs.where("doc_id % 5 > 0"))
    found = language_id.identify(docs.where("doc_id % 5 = 0"), model).collect()
    assert len(model.languages) == 300 and sum(r.lang == r.lang_pred for r in found) > 290
