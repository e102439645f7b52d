"""Iterative graph jobs on DataFrames: PageRank and connected components.

PageRank keeps one value per grid cell and broadcasts them to edges that stay
in place.  Components spread labels by joins and checkpoint them every round
(in the session's checkpoint folder), so the lineage stays short and a lost
executor recomputes from the last checkpoint.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def _jacobi_edges(edges: DataFrame, src: str, dst: str, weight: str, damping: float):
    """Off-diagonal Jacobi weights (src, dst, dp) and per-node scale (node, s)."""
    e = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(weight).cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("w_out"))
    dp = e.join(out_w, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("w_out")).alias("dp"))
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    loops = dp.where(F.col("src") == F.col("dst")).select(F.col("dst").alias("node"), F.col("dp").alias("loop"))
    scale = nodes.join(loops, "node", "left").select(
        "node", (F.lit(1.0) / (F.lit(1.0) - F.coalesce("loop", F.lit(0.0)))).alias("s")
    )
    trans = (
        dp.where(F.col("src") != F.col("dst"))
        .join(scale.withColumnRenamed("node", "dst"), "dst")
        .select("src", "dst", (F.col("dp") * F.col("s")).alias("dp"))
    )
    return trans, scale


def pagerank_of_cells(
    edges: DataFrame,
    src: str,
    dst: str,
    weight: str,
    cells: int,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
    extrapolate_every: int = 5,
) -> DataFrame:
    """Weighted PageRank of nodes numbered from 0 to ``cells`` - 1, a number that does not grow with the data.

    Returns one row per node with edges (``node``, ``rank``), ranks summing to 1:
    rank(v) = (1 - d) / n + d * (sum over edges u->v of rank(u) * w(u,v) / W(u)
    + sum over nodes without outgoing edges of rank / n).

    The teleport and the mass of nodes without outgoing edges add the same
    scalar to every node, so the solution is proportional to the solution z of
    (I - d * P^T) z = 1, found by Jacobi steps with self-loops solved exactly
    and normalised once at the end.

    The vector is kept as a dense array, broadcast each iteration like model state in
    iterative learners, while the edges stay partitioned by destination and
    never move again: each iteration is one stage with no shuffle, and only
    one value per node returns.  Once the error shrinks at a steady rate,
    power extrapolation removes the slowest component (Haveliwala et al.,
    "Computing PageRank using Power Extrapolation", 2003); the stopping test
    is always a plain iteration step, so extrapolation cannot change the
    fixed point, only how fast it is reached.  Raises an error if ``max_iter``
    iterations do not reach ``tol``, or if a node lies outside the range.
    """
    trans, scale = _jacobi_edges(edges, src, dst, weight, damping)
    outside = scale.where(~F.col("node").between(0, cells - 1)).first()
    if outside:
        raise ValueError(f"node {outside['node']} is not in 0 to {cells - 1}")
    spark = edges.sparkSession
    size = cells
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = trans.repartition(parts, "dst").persist()
    s = np.zeros(size)
    present = np.zeros(size, dtype=bool)
    known = scale.toPandas()
    if known.empty:
        return scale.select("node", F.lit(None).cast("double").alias("rank"))
    s[known["node"].to_numpy()] = known["s"].to_numpy()
    present[known["node"].to_numpy()] = True
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    z = s.copy()
    prev_step = None
    prev_rate = None
    for it in range(max_iter):
        held = spark.sparkContext.broadcast(z)

        def step(batches: Iterator[pd.DataFrame], vec=held) -> Iterator[pd.DataFrame]:
            zz = vec.value
            acc = None
            for b in batches:
                src_idx = b["src"].to_numpy()
                part = np.bincount(b["dst"].to_numpy(), weights=b["dp"].to_numpy() * zz[src_idx], minlength=zz.size)
                acc = part if acc is None else acc + part
            if acc is not None:
                idx = np.nonzero(acc)[0]
                yield pd.DataFrame({"dst": idx.astype("int64"), "c": acc[idx]})

        inflow = np.zeros(size)
        got = placed.mapInPandas(step, "dst long, c double").toPandas()
        np.add.at(inflow, got["dst"].to_numpy(), got["c"].to_numpy())
        new = np.where(present, s + inflow, 0.0)
        held.destroy()
        delta = new - z
        change = np.max(np.abs(delta)[present] / new[present])
        z = new
        if change < tol:
            break
        # Power extrapolation: once successive steps shrink at a steady rate r,
        # the slowest error component is removed with z + step * r / (1 - r).
        size_now = np.abs(delta).sum()
        if prev_step:
            rate = size_now / prev_step
            if prev_rate is not None and abs(rate - prev_rate) < 1e-3 and 0.0 < rate < 0.99 and it % extrapolate_every == 0:
                z = np.where(present, z + delta * rate / (1.0 - rate), 0.0)
                size_now = None
            prev_rate = rate
        prev_step = size_now
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
    placed.unpersist()
    total = z[present].sum()
    nodes = np.nonzero(present)[0]
    out = pd.DataFrame({"node": nodes.astype("int64"), "rank": z[nodes] / total})
    return spark.createDataFrame(out, "node long, rank double")


def driver_taxi_groups(pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected components of the bipartite driver-taxi graph, one row per driver.

    Drivers and taxis are separate node kinds; group_id is the smallest driver
    id of the component.  Each round spreads the smallest label over shared
    taxis and then jumps every label to its own label's label, which halves
    chains, so long chains of drivers need few rounds.  Edges are reduced to
    distinct pairs first, so busy drivers add no work per row; labels are
    checkpointed every round.
    """
    edges = pairs.where(F.col("driver_id").isNotNull() & F.col("taxi_id").isNotNull()).distinct().transform(materialize)
    labels = edges.select("driver_id").distinct().withColumn("label", F.col("driver_id")).transform(materialize)
    for _ in range(max_rounds):
        taxi_labels = edges.join(labels, "driver_id").groupBy("taxi_id").agg(F.min("label").alias("label"))
        via_taxi = edges.join(taxi_labels, "taxi_id").groupBy("driver_id").agg(F.min("label").alias("via"))
        spread = labels.join(via_taxi, "driver_id", "left").select(
            "driver_id", F.least("label", F.coalesce("via", "label")).alias("label")
        )
        parent = spread.select(F.col("driver_id").alias("_p"), F.col("label").alias("_pl"))
        jumped = spread.join(parent, spread.label == parent._p, "left").select(
            "driver_id", F.least("label", F.coalesce("_pl", "label")).alias("label")
        )
        new_labels = jumped.transform(materialize)
        changed = (
            new_labels.alias("n").join(labels.alias("o"), "driver_id")
            .where(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        labels = new_labels
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still change after {max_rounds} rounds")
    taxi_labels = edges.join(labels, "driver_id").groupBy("taxi_id").agg(F.min("label").alias("label"))
    drivers_per = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_drivers"))
    taxis_per = taxi_labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_taxis"))
    return (
        labels.join(drivers_per, "label")
        .join(taxis_per, "label", "left")
        .select(
            "driver_id",
            F.col("label").alias("group_id"),
            "group_drivers",
            F.coalesce("group_taxis", F.lit(0)).cast("bigint").alias("group_taxis"),
        )
    )
