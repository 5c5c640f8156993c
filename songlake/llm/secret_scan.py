"""Finds secrets in texts: a pattern proposes candidates, a random forest removes false alarms.

A candidate is a long run of letters, digits and a few marks that has a digit,
or, whatever its length and marks, what follows a word such as "password" or
stands in the user part of a URL. The forest judges it by its length, its changes between kinds of characters,
how much of it dictionary words cover, the path or source of the text, and the
words around it. It is trained on labelled findings; ``example_findings``
makes a set that covers usual secrets and what is usually taken for them.

All work on texts is in DataFrame functions and Spark's own forest.

Defined results for odd rows: null and empty texts have no findings; repeated
rows and ids are scanned like any other; equal texts are cleaned alike, even
when only the source of one makes a finding in it a secret. A secret that no
other text would equal by chance is replaced wherever its text repeats it, any
other, such as a plain word, only where it was found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_RUN = r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}"
NAMES = r"(?i:passw(?:or)?d|passwort|passphrase|pwd|secret|token|credential|(?:api|access|private)[_ -]?key|bearer)"
# After a name: up to the closing quote, or else to a space, the next setting or a tag.
NAMED = (
    r"(?<=[\s=:>\"'`])(?=[^\s=:\"'`])(?<=" + NAMES + r"\w{0,30}[\"'\])]{0,2}(?:\s{0,4}(?:[:=]{1,2}>?|\bis\b)\s{0,4}|\s{1,4})([\"'`]?))"
    r"(?:(?!\1)[^\r\n]+?(?<!\\)(?=\1)|\S+?(?=[,;.)\]}>\"'`]{0,3}(?:\s|\z)|[&,;]\w+=|</?\w))"
)
IN_URL = r"(?<=://[^\s/:@]{0,255}:)[^\s/\"<>]+(?=@)|(?<=://)[^\s/:@\"<>]+(?=@)"
ANY = f"{NAMED}|{IN_URL}|{LONG_RUN}"
# Texts without this have long runs only, which are faster to find alone.
HINT = NAMES + r"|://[^\s/]+@"
DISTINCT = r"(?s)^(?=.*[0-9])(?:.{16,}|(?=.*[^0-9]).{8,})$"
CONTEXT = 40
REPLACEMENT = "[SECRET]"
KEYWORDS = r"(key|token|secret|passw|pwd|auth|credential|bearer|private)\w*\W{0,6}$"
HARMLESS = r"(commit|sha\d*|hash|digest|checksum|md5|uuid|guid|\bid|rev\w*|version|etag|base64|order|card|phone|path|file)\W{0,6}$"
PREFIXES = r"^(AKIA|ASIA|ghp_|gho_|sk_live_|sk-|xox[bp]-|glpat-|AIza|eyJ)"
CODE = r"(?i)^(null|none|nil|true|false|str|string|undefined|\*+|[0-9]{1,5})$|^[$<{%]|^[a-z_]\w*(\.[a-z_]\w*)*([(\[].*|\.[a-z_]+)$|^\w+=[\"']"
PLACES = r"(?i)test|example|sample|fixture|docs?/|\.lock|\.min\.|vendor"
# Words that make up identifiers, paths and prose rather than secrets.
DICTIONARY = (
    "about account after all and application archive article asset author banner before build category client "
    "code comment common config content data date default detail document download error event example favorite "
    "file first for from group guide head history home image index info item language last library link list "
    "local log main manager media message module name network new news number order package page panel part "
    "photo post product profile project public report request resource response result review search section "
    "server service session settings site source static status style summary system table team template test "
    "text that the this thumb time title topic type update upload user value version video view web week with world year"
).split()
FEATURES = [
    "length", "class_changes", "digit_share", "upper_share", "letter_pairs", "dictionary_share", "slashes", "known_prefix",
    "after_keyword", "after_harmless", "assigned", "quoted", "harmless_place", "letters_only", "set_tightly", "in_url", "code",
]


def pieces() -> tuple[Column, Column]:
    """The candidates in ``text``, and what stands before, between and after them."""
    hinted = F.col("text").rlike(HINT)
    values = [F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (ANY, LONG_RUN)]
    around = [F.split("text", p, -1) for p in (ANY, LONG_RUN)]
    return F.when(hinted, values[0]).otherwise(values[1]), F.when(hinted, around[0]).otherwise(around[1])


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id``, ``path``, ``text_key``, ``place`` in the text, ``value``, ``before`` and ``after``.

    ``text_key`` is a hash of the whole text.
    """
    values, between = pieces()
    found = docs.select(
        "doc_id", F.col(path).cast("string").alias("path"), F.xxhash64("text").alias("text_key"),
        values.alias("values"), "text",
    ).where(F.size("values") > 0)
    around = F.transform(
        between, lambda t: F.struct(F.substr(t, F.lit(1), F.lit(CONTEXT)).alias("head"), F.right(t, F.lit(CONTEXT)).alias("tail"))
    )
    found = found.select("doc_id", "path", "text_key", "values", around.alias("around"))
    zipped = F.arrays_zip("values", "around", F.expr("slice(around, 2, size(around))").alias("next"))
    rows = found.select("doc_id", "path", "text_key", F.posexplode(zipped).alias("place", "c")).where("c.values is not null")
    return rows.select(
        "doc_id", "path", "text_key", "place", F.col("c.values").alias("value"), F.col("c.around.tail").alias("before"),
        F.col("c.next.head").alias("after"),
    )


def features(found: DataFrame) -> DataFrame:
    """``found`` with the forest's inputs, from ``value``, ``before``, ``after`` and ``path``."""
    value, before, after = F.col("value"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    size = F.length(value)

    def share_of(pattern: str) -> Column:
        return (size - F.length(F.regexp_replace(value, pattern, ""))) / size

    runs = value
    for pattern, one in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        runs = F.regexp_replace(runs, pattern, one)
    # Pairs of letters that are frequent in words and rare in random text.
    pairs = "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le"
    inputs = {
        "length": size,
        "class_changes": F.length(runs) / size,
        "digit_share": share_of("[0-9]+"),
        "upper_share": share_of("[A-Z]+"),
        "letter_pairs": share_of(f"(?i){pairs}"),
        "dictionary_share": share_of(f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"),
        "slashes": share_of("/"),
        "known_prefix": value.rlike(PREFIXES),
        "after_keyword": before.rlike(f"(?i){KEYWORDS}"),
        "after_harmless": before.rlike(f"(?i){HARMLESS}"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "quoted": before.rlike(r"[\"']$") & after.rlike(r"^[\"']"),
        "harmless_place": F.coalesce(F.col("path").rlike(PLACES), F.lit(False)),
        "letters_only": value.rlike(r"^[\p{L}\p{M}\s'-]+$"),
        "set_tightly": before.rlike(r"\w=$"),
        "in_url": before.rlike(r"://[^\s/@]*:$") & after.startswith("@"),
        "code": value.rlike(CODE),
    }
    return found.select("*", *[inputs[name].cast("double").alias(f"f_{name}") for name in FEATURES])


def example_findings(spark: SparkSession, size: int = 6000) -> DataFrame:
    """Made-up labelled findings: random secrets in usual places, and harmless strings that look like them."""
    h = lambda salt: F.sha2(F.concat_ws(":", F.lit(salt), F.col("id")), 256)
    pick = lambda salt, options: F.element_at(F.array(*[F.lit(o) if isinstance(o, str) else o for o in options]),
                                              (F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(len(options))) + 1).cast("int"))
    random = F.translate(F.base64(F.unhex(h("r"))), "+/=", "xyz")
    hexes = [F.left(h("x"), F.lit(n)) for n in (32, 40, 64)]
    uuid = F.regexp_replace(F.left(h("u"), F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    secret = pick("s", [*hexes, F.left(random, F.lit(32)), F.left(random, F.lit(40)), F.concat(F.lit("ghp_"), F.left(random, F.lit(36))),
                        F.concat(F.lit("AKIA"), F.upper(F.left(random, F.lit(16)))), F.concat(F.lit("sk_live_"), F.left(random, F.lit(24)))])
    words = [pick(f"w{i}", DICTIONARY) for i in range(3)]
    number = F.left(F.translate(h("n"), "abcdef", "123456"), F.lit(16))
    joined = pick("j", [F.concat_ws("_", *words, F.left(number, F.lit(4))), F.concat_ws("/", *words, F.left(number, F.lit(6))),
                        F.concat_ws("-", *words, F.left(number, F.lit(2)))])
    bare = pick("b", [number, joined, uuid, joined])
    key = pick("k", ["token", "api_key", "secret", "password", "auth_token", "client_secret", "access key", "private_key", "Authorization: Bearer"])
    label = pick("l", ["commit", "sha256", "checksum", "etag", "uuid", "id", "md5", "digest", "revision", "order", "file"])
    mark = pick("m", [" = ", ": ", "=", " "])
    quote = pick("q", ['"', "", "'", '"'])
    path = pick("p", ["src/app.py", "config/prod.env", "notes.txt", "web", "deploy.sh", "tests/fixtures/a.json", "package.lock", "docs/example.md"])
    rows = spark.range(0, size, 1, 4).select("id", F.pmod(F.xxhash64(F.lit("kind"), "id"), F.lit(8)).alias("kind"), path.alias("path"))
    known = F.col("kind") < 4
    value = F.when(known, secret).when(F.col("kind") < 6, pick("v", [*hexes, uuid])).otherwise(bare)
    before = F.when(known, F.concat(F.lit("then "), key, mark, quote)).when(F.col("kind") < 6, F.concat(F.lit("see "), label, mark, quote))
    before = F.coalesce(before, F.concat(F.lit("and the "), pick("o", ["", "in ", "other ", "= ", "token bucket "])))
    found = rows.select("path", value.alias("value"), before.alias("before"), F.concat(F.when(F.col("kind") < 6, quote).otherwise(""), F.lit(" and")).alias("after"), known.cast("double").alias("is_secret"))
    return found.where(F.length("value") >= 16).unionByName(example_passwords(rows, pick, random, words, number))


def example_passwords(rows: DataFrame, pick: Callable, random: Column, words: list[Column], number: Column) -> DataFrame:
    """Made-up short secrets after names and in URLs, and the words and code that stand there too."""
    mark = pick("pm", ["!", "&", "#", "$", "-", "_", ""])
    strong = pick("ps", [F.concat(F.initcap(words[0]), mark, F.left(number, F.lit(2))), F.concat(words[1], F.left(number, F.lit(3)), mark),
                         F.concat(F.left(random, F.lit(5)), mark, F.left(number, F.lit(1)), F.substr(random, F.lit(9), F.lit(4)))])
    plain = pick("pp", [*words, F.concat(words[0], words[1]), F.regexp_replace(F.left(random, F.lit(12)), "[0-9]", "")])
    code = pick("pc", ["null", "None", "true", "string", "****", "${PASSWORD}", "<password>", F.concat(F.lit("get_"), words[0], F.lit("()")),
                       F.concat(F.lit("self."), words[0]), F.concat(words[0], F.lit("."), words[1]), F.concat(words[0], F.lit('["'), words[1], F.lit('"]')),
                       F.concat(words[0], F.lit('="'), words[1], F.lit('"')), F.left(number, F.lit(1)), F.left(number, F.lit(4))])
    name = pick("pn", ["password", "the secret", "DB_PASSWORD", "token", "passwd", "pwd", "api_key"])
    sets, quote = pick("pa", [" = ", ": ", "=", " is ", " "]), pick("pq", ['"', "'"])
    url = F.concat(pick("pu", ["see postgres://", "https://", "url=ftp://"]), words[2], F.lit(":"))
    kinds = [  # value, before, after, is_secret
        (strong, F.concat(name, sets), F.lit(" and"), 1), (strong, F.concat(name, sets, quote), quote, 1),
        (plain, F.concat(name, pick("pt", [" = ", ": ", "="]), quote), quote, 1), (plain, F.concat(name, F.lit("=")), F.lit(" and"), 1),
        (pick("pv", [strong, plain]), url, F.lit("@host/"), 1),
        (plain, F.concat(name, pick("ph", [" ", " is ", ": ", " = "])), F.lit(" and"), 0), (code, F.concat(name, sets), F.lit(" and"), 0),
        (words[0], F.lit("ssh://"), F.lit("@host/"), 0),
    ]
    made = F.element_at(F.array(*[F.struct(v.alias("value"), b.alias("before"), a.alias("after"), F.lit(float(y)).alias("is_secret")) for v, b, a, y in kinds]),
                        (F.col("kind") + 1).cast("int"))
    return rows.select("path", made.alias("made")).select("path", "made.*")


def train(findings: DataFrame, trees: int = 30, depth: int = 8) -> PipelineModel:
    """Fits the forest to labelled findings: ``value``, ``before``, ``after``, ``path`` and ``is_secret`` (1 or 0)."""
    inputs = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="f_all")
    forest = RandomForestClassifier(
        featuresCol="f_all", labelCol="is_secret", probabilityCol="f_probability", rawPredictionCol="f_raw",
        predictionCol="f_prediction", numTrees=trees, maxDepth=depth, seed=11,
    )
    return Pipeline(stages=[inputs, forest]).fit(features(findings))


def scan(docs: DataFrame, model: PipelineModel, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """Every candidate of every text, with its ``probability`` and whether it ``is_secret``."""
    found = candidates(docs, path)
    judged = model.transform(features(found)).withColumn("probability", vector_to_array("f_probability")[1])
    return judged.select(*found.columns, "probability", (F.col("probability") >= threshold).alias("is_secret"))


def redact(docs: DataFrame, model: PipelineModel, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows and columns stay."""
    secrets = scan(docs, model, path, threshold).where("is_secret")
    distinct = F.when(F.col("value").rlike(DISTINCT), F.struct(F.length("value").alias("n"), "value"))
    per_text = secrets.groupBy("text_key").agg(F.sort_array(F.collect_set(distinct), asc=False).alias("secrets"), F.collect_set("place").alias("places"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key")).join(per_text, "text_key", "left")
    rows = rows.select("row", "secrets", "places", F.when(F.col("places").isNotNull(), F.col("row.text")).alias("text"))
    values, between = pieces()
    rows = rows.select("row", "secrets", "places", values.alias("values"), between.alias("between"))
    value = lambda i: F.when(F.array_contains("places", i), F.lit(REPLACEMENT)).otherwise(F.coalesce(F.get("values", i), F.lit("")))
    in_place = F.array_join(F.transform("between", lambda t, i: F.concat(t, value(i))), "")
    clean = F.aggregate("secrets", in_place, lambda text, s: F.replace(text, s.value, F.lit(REPLACEMENT)))
    text = F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(clean)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
