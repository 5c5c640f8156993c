"""Packs tokenized documents into training sequences, cut at document or sentence ends.

Each task packs the documents of its partition in stored order, so no text or
token moves between machines. A run of documents is one stream of tokens in
which the ends of documents and sentences are places to cut. Dynamic
programming chooses the cuts: a sequence costs its padding, plus a penalty if
it ends inside a document. As the cost of a sequence is the sum of a term of
its start and one of its end, the best start for each end is the least value
in a sliding window, kept by a monotone queue in constant time per place.

A sequence is padded to the full length unless its length is a power of two.
The last tokens of a partition are therefore cut into powers of two where
that costs less than padding them.

Defined results for odd rows: a null or empty text is a document of the end
token alone; a sentence far longer than others may also be cut inside, at
twice the penalty; repeated rows and ids are packed like any other; an empty table gives no
rows.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from functools import cache
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SENTENCE_MARKS = ".!?…。！？"
# Documents are packed together until they have this many tokens, or one more document.
RUN_TOKENS = 1 << 19
WORDS_KEPT = 1_000_000
# Longer words are tokenized anew each time, so that those remembered take some hundred bytes each at most.
LONGEST_KEPT = 32
# A stem and the marks around it that the tokenizer always splits from it.
SIMPLE = re.compile(r"([.,;:#*$%&|!?]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:#*$%&|!?]*)")
SIMPLE_CHARACTER = re.compile(r"[.,;:#*$%&|!?A-Za-zÀ-ÖØ-öø-ÿ]")

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer(dict):
    """Token ids of whole texts, remembering each short word's ids as bytes.

    It is for tokenizers that drop white space and never join what it
    separates: the ids of a text are then those of its words in turn. Letters
    and marks are split as the tokenizer splits them, so that a stem's ids are
    found once and not again with every mark that can follow it.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {c: split(chr(c))[0][0] for c in range(33, 256) if SIMPLE_CHARACTER.fullmatch(chr(c))}
        words = {w: i for w, i in self.tokenizer.get_vocab().items() if w.endswith("</w>")}
        self.sentence_ends = np.array(
            sorted(i for w, i in words.items() if w[:-4] and not w[:-4].strip(SENTENCE_MARKS)), np.uint32
        )

    def _part(self, text: str) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            found = self.tokenizer.model.tokenize(text.translate(self.spelling)) if text else []
            ids = array("I", [t.id for t in found]).tobytes()
            if len(text) <= LONGEST_KEPT:
                self.parts[text] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if simple := SIMPLE.fullmatch(word):
            before, stem, after = simple.groups()
            ids = self._part(before) + self._part(stem.lower()) + self._part(after)
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        if len(self) + len(self.parts) > WORDS_KEPT:
            self.clear()
            self.parts.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), np.uint32)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int, rest_cost: Callable[[int], int]) -> list[int]:
    """Ends of the sequences that cover tokens 0 to ``places[-1]`` at the least cost.

    ``places`` are ascending token positions at most ``length`` apart, and a
    cut at one costs its penalty. A sequence costs its padding to ``length``,
    but the last one costs ``rest_cost`` of its length.
    """
    at, toll = [0, *places.tolist()], [0, *penalties.tolist()]
    end = len(at) - 1
    value, back = [0] * len(at), [0] * len(at)  # value: least cost up to a place, plus its position
    queue = deque([0])
    for j in range(1, end):
        while at[j] - at[queue[0]] > length:
            queue.popleft()
        back[j] = i = queue[0]
        value[j] = v = value[i] + length + toll[j]
        while queue and value[queue[-1]] > v:
            queue.pop()
        queue.append(j)
    last = takewhile(lambda i: at[end] - at[i] <= length, range(end - 1, -1, -1))
    j = min(last, key=lambda i: value[i] - at[i] + rest_cost(at[end] - at[i]))
    cuts = [at[end]]
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def powers_of_two(size: int) -> list[int]:
    """The sizes, largest first, of the parts that a rest is cut into to need no padding."""
    return [1 << b for b in reversed(range(size.bit_length())) if size >> b & 1]


class Packer:
    """Packs one partition's documents, a run at a time; ``add`` and ``finish`` return pieces."""

    def __init__(self, tokenizer: WordTokenizer, length: int, end_id: int, cut_penalty: int, first_sequence: int):
        self.tokenizer, self.length, self.end_id, self.cut_penalty = tokenizer, length, end_id, cut_penalty
        self.sequence = first_sequence
        self.waiting: list[tuple] = []  # doc_id, start, ids from there on, tokens of the whole document
        self.tokens = 0

    def add(self, doc_id: int | None, text: str | None) -> list[tuple]:
        ids = np.append(self.tokenizer.ids(text or ""), np.uint32(self.end_id))
        self.waiting.append((doc_id, 0, ids, len(ids)))
        self.tokens += len(ids)
        return self._pack(last=False) if self.tokens >= RUN_TOKENS else []

    def finish(self) -> list[tuple]:
        return self._pack(last=True) if self.waiting else []

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        ids = np.concatenate([ids for _, _, ids, _ in self.waiting])
        ends = np.cumsum([len(ids) for _, _, ids, _ in self.waiting])
        sentences = np.flatnonzero(np.isin(ids, self.tokenizer.sentence_ends)) + 1
        places = np.union1d(sentences, ends)
        gaps, step = np.diff(places, prepend=0), self.length // 64
        long = np.flatnonzero(gaps > 4 * step)
        inside = [np.arange(places[i] - gaps[i] + step, places[i], step) for i in long]
        inner = np.concatenate([*inside, np.empty(0, np.int64)])
        tolls = np.where(np.isin(places, ends), 0, self.cut_penalty)
        places, tolls = np.append(places, inner), np.append(tolls, np.full(len(inner), 2 * self.cut_penalty))
        order = np.argsort(places)
        return places[order], tolls[order]

    def _pack(self, last: bool) -> list[tuple]:
        places, penalties = self._places()
        split_cost = lambda size: self.cut_penalty * (len(powers_of_two(size)) - 1)
        # What is left of a run goes on with the next; the last rest is padded or split, whichever costs less.
        cost = (lambda size: min(self.length - size, split_cost(size))) if last else (lambda size: 0)
        cuts = choose_cuts(places, penalties, self.length, cost)
        start = cuts[-2] if len(cuts) > 1 else 0
        rest = cuts.pop() - start
        if last:
            cuts += [start + rest] if self.length - rest <= split_cost(rest) else (start + np.cumsum(powers_of_two(rest))).tolist()
        return self._cut(cuts)

    def _cut(self, cuts: list[int]) -> list[tuple]:
        """Takes the tokens up to the last cut from the waiting documents, as pieces of sequences."""
        pieces, k, begin, at, docs = [], 0, 0, 0, iter(self.waiting)
        rest: list[tuple] = []
        for doc_id, start, ids, whole in docs:
            done = 0
            while done < len(ids) and k < len(cuts):
                size = min(len(ids) - done, cuts[k] - at)
                part = ids[done : done + size].astype("<u4").tobytes()
                pieces.append((doc_id, start + done, size, part, whole, self.sequence, at - begin))
                done, at = done + size, at + size
                if at == cuts[k]:
                    k, begin, self.sequence = k + 1, at, self.sequence + 1
            if done < len(ids):
                rest.append((doc_id, start + done, ids[done:], whole))
        self.waiting, self.tokens = rest, sum(len(ids) for _, _, ids, _ in rest)
        return pieces


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, cut_penalty: int = 16
) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` counts the document's tokens before the piece, ``ids`` holds its
    token ids as little-endian unsigned 32-bit integers, ``doc_tokens`` counts
    the whole document's tokens with the end token ``end_id``, and ``offset``
    is the piece's place in sequence ``sequence_id``. ``cut_penalty`` is what
    cutting a document costs, in tokens of padding. ``tokenizer_path`` names a
    tokenizer file on every machine, of a kind that drops white space.
    """
    if length & (length - 1) or length < 64:
        raise ValueError("length must be a power of two, 64 at least")
    columns = [c.split()[0] for c in PIECES.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(word_tokenizer(tokenizer_path), length, end_id, cut_penalty, TaskContext.get().partitionId() << 40)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.binary() if c == "ids" else pa.int64() for c in columns]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=columns)

        for b in batches:
            for doc_id, text in zip(b.column(0), b.column(1)):
                if pieces := packer.add(doc_id.as_py(), text.as_py()):
                    yield batch(pieces)
        if pieces := packer.finish():
            yield batch(pieces)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
