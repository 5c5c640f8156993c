"""Suggested catalogue songs against a comparison of every played pair with every catalogue pair."""

import random
from collections import Counter

from songlake.operators.quality import title_match_suggestions


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(rng, text: str, edits: int) -> str:
    for _ in range(edits):
        at, kind = rng.randrange(len(text) + 1), rng.randrange(3)
        text = text[:at] + rng.choice(["", "x", "é", "𝄞"] if kind else [""]) + text[at + (kind != 1) :]
    return text


def nearest(plays, songs, within):
    titles, out = {t for t, _ in songs}, set()
    for (song, artist), n in Counter(plays).items():
        if song is None or artist is None or song in titles:
            continue
        found = {}
        for title, name in set(songs):
            if title is not None and name is not None:
                parts = ((song, title), (artist, name))
                found[title, name] = sum(distance(a.strip().lower(), b.strip().lower()) for a, b in parts)
        least = min(found.values(), default=within + 1)
        out |= {(song, artist, *pair, d, n) for pair, d in found.items() if d == least <= within}
    return out


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    # Made-up titles and artist names, with typing errors.
    rng = random.Random(4)
    songs = [("".join(rng.choice("abé ") for _ in range(rng.choice([0, 1, 3, 9, 25]))), rng.choice(["", "Abba", "Zoé", "The Band"])) for _ in range(80)]
    songs += [("Yellow", "Coldplay"), ("yellow ", "Coldplay"), ("Yellow", "Coldplay"), (None, "Abba"), ("Alone", None)]
    plays = [(misspelt(rng, t, rng.choice([0, 1, 2, 3])), misspelt(rng, a, rng.choice([0, 0, 1, 2]))) for t, a in songs if t is not None and a is not None]
    plays += [("Yelow", "Coldplay"), ("Yelow", "Coldplay"), (" YELLOW", "coldplay"), (None, "Abba"), ("Alone", "Abba"), ("Yello", None)]
    log = spark.createDataFrame([(*p, "NextSong") for p in plays] + [("Yelow", "Coldplay", "Home")], "song string, artist string, page string")
    records = spark.createDataFrame(songs, "title string, artist_name string")
    for within in (0, 1, 2, 3):
        got = title_match_suggestions(log, records, within).collect()
        want = nearest(plays, songs, within)
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert title_match_suggestions(log, records.limit(0)).count() == 0
