from hashlib import sha256

from pyspark.sql import functions as F

from songlake.llm import merkle


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def test_log_places_and_proofs_for_every_small_tree():
    for count in range(1, 70):
        leaves = [joined(str(i)) for i in range(count)]
        levels = levels_of(leaves)
        log = merkle.log_nodes(leaves, len(levels) - 1)
        assert len(log) == sum(map(len, levels))
        for level, nodes in enumerate(levels):
            for i, node in enumerate(nodes):
                assert log[merkle.place(level, min((i + 1) << level, count) - 1)] == node
        for i, leaf in enumerate(leaves):
            steps = merkle.siblings(log, i, count, len(levels) - 1)
            assert merkle.fold(leaf, steps) == log[-1] == levels[-1][0]
            assert merkle.fold(joined("other"), steps) != log[-1]


def test_manifest_of_groups_larger_than_a_run(spark):
    sizes = {None: 1, "b": 2 * merkle.RUN + 3, "a": merkle.RUN, "é": 5}
    rows = [(i, lang) for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, lang string").repartition(7)
    table = table.select("*", merkle.row_digest([F.col("lang"), F.col("id")]).alias("leaf"), F.lit("own").alias("tree"), F.lit(0).alias("root"))
    got = merkle.manifest(table, "lang", "id", "leaf").select("row.*", F.col("subroot").alias("top"), "steps").collect()
    assert len(got) == len(rows)
    tops = {}
    for lang, n in sizes.items():
        name = "-" if lang is None else f"{len(lang.encode())}:{lang}"
        tops[lang] = levels_of([joined(name, f"{len(str(i))}:{i}") for i in range(n)])[-1][0]
    root = levels_of([tops[k] for k in (None, "a", "b", "é")])[-1][0]
    assert all(r.top == tops[r.lang] and merkle.fold(r.leaf, r.steps) == root for r in got)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    table = spark.createDataFrame([(None, "x", "b"), (2, "x", "a"), (2, "x", "a"), (None, "x", "a")], "id long, lang string, leaf string")
    got = merkle.manifest(table, "lang", "id", "leaf").collect()
    assert {r.subroot for r in got} == {r.root for r in got} == {levels_of(["a", "b", "a", "a"])[-1][0]}
    assert all(merkle.fold(r.row.leaf, r.steps) == r.root for r in got)
    assert merkle.manifest(table.limit(0), "lang", "id", "leaf").count() == 0
