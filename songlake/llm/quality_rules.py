"""Quality rules: short and repetitive texts, and texts unlike any language of the corpus.

For every text two histograms are taken: characters by class, and words by
how common they are. References are the mean histograms per language of the
whole corpus. A text whose Jensen-Shannon distance to the nearest reference
exceeds a limit is rejected, be it symbols, tables, lists of names or noise;
texts too short for a stable histogram are exempt.

Everything is a DataFrame expression over the row's own text. Nothing is
shuffled but one row of sums per language and task. Every language of the
corpus has a reference, however many there are and however few texts they have.

Words are runs of characters other than ASCII white space. Defined results
for odd rows: a null text has no words, so it fails the base rule; without a
document of a known language there is no reference and no distance to exceed.
Repeated rows are judged alike, and extra columns, whatever their names, are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlake.sources.lake import scratch_root

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Character classes, counted in this order; a character belongs to the first that has it.
CHARACTER_CLASSES = ["[a-z ]+", r"\p{Ll}+", r"\p{Lu}+", r"[.,;:!?'\"()-]+", r"\p{L}+", r"\p{N}+"]
# The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in that for it is was with be der die und den von das mit zu ist ein "
    "la le et les des en un une que est pour dans el los de del se las por con y no"
).split()
# Marks that may stand around a common word.
WORD_MARKS = ".,;:!?'\"()[]-"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"[{WHITE_SPACE}]+")
    )


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the text."""

    def doubled(hashes: Column, size: int) -> Column:
        """Hashes of windows twice as long, from those of windows of ``size`` words."""
        return F.zip_with(hashes, F.slice(hashes, size + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    def covered(windows: Column) -> Column:
        at = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

        def places(s: Column) -> Column:
            same = F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h))
            return F.sort_array(F.transform(same, lambda x: x.i))

        def size(p: Column) -> Column:
            spans = F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))
            return F.aggregate(spans, F.lit(0), lambda a, b: a + b)

        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), bound(bound(F.sort_array(at), places), size)
        ).otherwise(0)

    hashes = words
    for size in (1, 2, 4):
        hashes = bound(hashes, partial(doubled, size=size))
    windows = F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return F.when(F.size(words) > WINDOW, bound(windows, covered)).otherwise(0)


def repeated_lines(lines: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    worded = F.filter(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    exact = bound(worded, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return F.when(F.size(F.array_distinct(lines)) < F.size(lines), exact).otherwise(0)


def character_counts(text: Column) -> Column:
    """Characters of each class; the text loses one class after the other, the largest first."""

    def count(left: Column, kinds: list[str], counts: list[Column]) -> Column:
        if not kinds:
            return F.array(*counts, F.length(left))
        return bound(
            F.struct(F.length(left).alias("before"), F.regexp_replace(left, kinds[0], "").alias("left")),
            lambda x: count(x.left, kinds[1:], [*counts, x.before - F.length(x.left)]),
        )

    return count(text, CHARACTER_CLASSES, [])


def common_word_counts(words: Column) -> Column:
    """Occurrences of each common word, whatever its capitals and the marks around it, and then of all other words."""

    def count(found: Column) -> Column:
        each = F.transform(F.lit(COMMON_WORDS), lambda w: F.size(found) - F.size(F.array_remove(found, w)))
        return F.concat(each, F.array(F.size(words) - F.size(found)))

    plain = F.transform(words, lambda w: F.lower(F.btrim(w, F.lit(WORD_MARKS))))
    return bound(F.filter(plain, lambda w: w.isin(*COMMON_WORDS)), count)


def measures(text: Column) -> Column:
    """Counts of words, characters, symbols and repetitions in a text, and its two histograms, as a struct."""
    text = F.coalesce(text, F.lit(""))
    return bound(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            bound(F.split(text, "\n", -1), repeated_lines).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            character_counts(text).alias("characters"),
            common_word_counts(words).alias("words"),
        ),
    )


def shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return bound(F.greatest(total, F.lit(1)), lambda t: F.transform(counts, lambda c: (c / t).cast("double")))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    divergence = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(divergence / 2, F.lit(0.0)))


def language_references(measured: DataFrame, least_words: int) -> Column:
    """Mean histograms of the texts of every language, as an array that a query computes once.

    ``measured`` has ``lang`` and ``measures``. The array has half a kilobyte per language.
    """
    known = measured.where(F.col("lang").isNotNull() & (F.col("measures.n_words") >= least_words))
    sizes = {"characters": len(CHARACTER_CLASSES) + 1, "words": len(COMMON_WORDS) + 1}
    own = known.select("lang", *[shares(F.col(f"measures.{name}")).alias(name) for name in sizes])
    means = [F.array(*[F.avg(F.col(name)[i]) for i in range(size)]).alias(name) for name, size in sizes.items()]
    return own.groupBy("lang").agg(*means).agg(F.collect_list(F.struct(*sizes))).scalar()


def judge(
    docs: DataFrame, carry: list[str], least_words: int = 50, character_limit: float = 0.2, word_limit: float = 0.35
) -> DataFrame:
    """One row per document: a struct ``row`` of the columns in ``carry``, and a struct ``verdict``.

    ``verdict`` has the counts, ``base_failed``, ``kept`` and the distances to
    the nearest reference, which are null below ``least_words`` words. Texts
    are measured once: the measures, with what is carried, are stored in the
    shared scratch folder for the references and the verdicts to read.
    """
    path = scratch_root(docs.sparkSession, "quality_rules")
    docs.select(F.struct(*carry).alias("row"), "lang", measures(F.col("text")).alias("measures")).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    references = language_references(measured.select("lang", "measures"), least_words)
    m = F.col("measures")

    def nearest(name: str) -> Column:
        both = F.struct(shares(m[name]).alias("own"), F.col("known").alias("known"))
        closest = bound(both, lambda x: F.array_min(F.transform(x.known[name], lambda known: distance(x.own, known))))
        return F.when(m.n_words >= least_words, closest)

    base = (m.n_words < 20) | (100 * m.n_repeat_words > 30 * m.n_words)
    found = measured.select("row", "measures", references.alias("known")).select(
        "row", "measures", base.alias("base"), nearest("characters").alias("c"), nearest("words").alias("w")
    )
    unlike = F.coalesce((F.col("c") > character_limit) | (F.col("w") > word_limit), F.lit(False))
    counts = [m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    verdict = F.struct(
        *counts, F.col("base").alias("base_failed"), (~F.col("base") & ~unlike).alias("kept"),
        F.col("c").alias("character_distance"), F.col("w").alias("word_distance"),
    )
    return found.select("row", verdict.alias("verdict"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules."""
    return judge(docs, docs.columns).where("verdict.kept").select("row.*")
