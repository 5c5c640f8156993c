"""Song centrality in the graph of consecutive plays (a stationary random-walk score)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stationary_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 500,
    check_every: int = 10,
) -> DataFrame:
    """Random-walk rank of every node of a weighted edge list (src, dst, weight).

    Solves r(v) = (1 - d)/N + d * (sum over u->v of r(u) w(u,v)/W(u) + dangling mass / N).
    Teleport and dangling mass are both spread uniformly, so r is proportional
    to the solution x of x = (1 - d)/N + d * M x, which needs no global sum per
    iteration; x is normalised once at the end.

    Nodes get dense int ids, and x is kept sparse: a node without in-links
    holds (1 - d)/N implicitly. Each iteration joins the stored links with x,
    both partitioned by node, and aggregates by destination, partially combined
    first. Only those sums are shuffled, and x never passes through the driver.
    Lineage is cut with a reliable checkpoint every ``check_every`` iterations, when convergence (L1 change over those plain
    iterations below ``tol``) is tested. Between checks the error along the
    slowest direction, which shrinks by exactly ``damping`` per step, is
    removed by power extrapolation (Kamvar et al., 2003),
    x <- (x_k - d^m x_{k-m}) / (1 - d^m), whenever successive changes shrink
    by d^m, i.e. the error lies along that direction. The fixed point is unchanged.
    """
    from songlake.operators.learning import dense_index
    from songlake.sources.lake import checkpoint_dir

    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.checkpoint()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = edges.select(F.col("src").alias("name")).union(edges.select(F.col("dst").alias("name")))
    ids = dense_index(names, "name", "id").checkpoint()
    n = ids.count()
    src_ids = ids.select(F.col("name").alias("src"), F.col("id").alias("s"))
    dst_ids = ids.select(F.col("name").alias("dst"), F.col("id").alias("t"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    links = (
        edges.join(out_w, "src")
        .join(src_ids, "src")
        .join(dst_ids, "dst")
        .select("s", "t", (F.col("weight") / F.col("w_out")).alias("p"))
        .repartition(parts, "s")
        .checkpoint()
    )
    base = (1.0 - damping) / n
    x = spark.createDataFrame([], "s int, x double")
    r = damping**check_every
    done = 0
    last_delta = None
    while done < max_iter:
        prev = x
        for _ in range(check_every):
            x = (
                links.join(x.hint("shuffle_hash"), "s", "left")
                .groupBy(F.col("t").alias("s"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.coalesce("x", F.lit(base)))).alias("x"))
            )
        x = x.checkpoint()
        done += check_every
        pair = x.join(prev.withColumnRenamed("x", "x0").hint("shuffle_hash"), "s", "full").select(
            "s", F.coalesce("x", F.lit(base)).alias("x"), F.coalesce("x0", F.lit(base)).alias("x0")
        )
        delta = pair.agg(F.sum(F.abs(F.col("x") - F.col("x0")))).first()[0]
        if delta is None or delta < tol:
            break
        if last_delta and abs(delta / last_delta - r) < 0.05 * r:
            x = pair.select("s", ((F.col("x") - F.lit(r) * F.col("x0")) / F.lit(1.0 - r)).alias("x")).checkpoint()
        last_delta = delta
    else:
        raise RuntimeError(f"the rank did not converge in {max_iter} iterations")
    full = ids.join(x.withColumnRenamed("s", "id"), "id", "left").select(
        F.col("name").alias("node"), F.coalesce("x", F.lit(base)).alias("x")
    )
    total = full.agg(F.sum("x")).first()[0]
    return full.select("node", (F.col("x") / F.lit(total)).alias("rank"))
