import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from songlake.llm import packing
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = [
    "Hello, World! It's a test... isn't it?\nSecond line.", None, "", "   ", "a b c\x1cd\x85e", "naıve Ünï été",
    "ΟΔΟΣ Σ. İstanbul", "x<|endoftext|>y <|startoftext|>", "###word*** $$$ 12 3a4", "tab\tand\r\nreturn", "日本語。テスト！", "don't WE'RE i'd", "Straße,ß.",
    "no sentence end " * 3000, "Short one. " * 2500, "word",
]


def test_word_by_word_ids_equal_those_of_the_whole_text(path):
    mine, whole = packing.WordTokenizer(path), Tokenizer.from_file(path)
    for text in filter(None, TEXTS):
        assert mine.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text[:40]


def test_pieces_cover_each_token_once_with_little_padding(spark, path):
    rng = random.Random(5)
    rows = list(enumerate(TEXTS + [" ".join(rng.choice(["one", "two.", "three", "Four!"]) for _ in range(rng.randrange(900))) for _ in range(150)]))
    got = packing.pack_documents(documents(spark, rows).repartition(3), path).collect()
    whole = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in rows:
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in pieces] == np.cumsum([0] + [p.length for p in pieces[:-1]]).tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    used = padded = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        size = sum(p.length for p in pieces)
        assert [p.offset for p in pieces] == np.cumsum([0] + [p.length for p in pieces[:-1]]).tolist()
        assert size <= 4096
        used, padded = used + size, padded + (size if size & (size - 1) == 0 else 4096)
    assert padded < 1.01 * used


def test_cuts_are_the_cheapest():
    def cost(start, end, toll):
        return 20 - (end - start) + toll

    def best(places, tolls):
        low = {0: 0}
        for j, (p, t) in enumerate(zip(places, tolls)):
            last = p == places[-1]
            low[p] = min(low[q] + (rest(p - q) if last else cost(q, p, t)) for q in [0, *places[:j]] if p - q <= 20)
        return low[places[-1]]

    def rest(size):
        return size % 7

    rng = random.Random(2)
    for _ in range(200):
        places = np.cumsum([rng.randint(1, 20) for _ in range(rng.randint(1, 15))])
        tolls = np.array([rng.choice([0, 3, 6]) for _ in places])
        cuts = packing.choose_cuts(places, tolls, 20, rest)
        toll = dict(zip(places.tolist(), tolls.tolist()))
        starts = [0, *cuts[:-1]]
        paid = sum(cost(a, b, toll[b]) for a, b in zip(starts[:-1], cuts)) + rest(cuts[-1] - starts[-1])
        assert paid == best(places.tolist(), tolls.tolist())


def test_empty_table_and_repeated_rows(spark, path):
    docs = documents(spark, [(1, "same text."), (1, "same text."), (None, "x")])
    assert packing.pack_documents(docs.limit(0), path).count() == 0
    assert packing.pack_documents(docs, path).count() >= 3
