"""The transfer graph: accounts are vertices, completed payments are edges.

Both algorithms iterate DataFrame joins and aggregations on the executors;
the driver only sees one number per round (how much changed). Lineage is cut
with reliable checkpoints in the session's checkpoint folder, so a lost
executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.operators.components import connected_components
from fxledger.operators.joins import hot_keys, salt_big_side, salt_small_side
from fxledger.session import cut_lineage

CHECKPOINT_EVERY = 4
HUB_EDGES = 100_000
"""An account with at least this many edges is a hub: its edges are spread
over salt buckets in every round's join instead of meeting in one task."""


def transfer_components(eligible: DataFrame) -> DataFrame:
    """Connected components of the undirected transfer graph.

    The component id is the smallest account in the component; ``size`` is its
    number of accounts.
    """
    groups = cut_lineage(connected_components(eligible, "account_number_from", "account_number_to"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "component").select(F.col("vertex").alias("account"), "component", "size")


def account_rank(
    latest: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_rounds: int = 300,
    hub_edges: int = HUB_EDGES,
) -> DataFrame:
    """PageRank over the weighted, directed transfer graph.

    Edge weight is the number of rows from sender to receiver (self-edges
    included). Rank held by accounts without outgoing edges is spread evenly
    over all accounts, so ranks always sum to 1. Hub senders are salted in
    the edge join (see ``HUB_EDGES``).
    """
    edges = (
        latest.groupBy(F.col("account_number_from").alias("src"), F.col("account_number_to").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    edges = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")).checkpoint()
    hubs = hot_keys(edges, "src", hub_edges)
    edges = salt_big_side(edges, "src", hubs, "dst").checkpoint()
    vertices = (
        edges.select(F.col("src").alias("account"))
        .unionByName(edges.select(F.col("dst").alias("account")))
        .distinct()
    )
    senders = out_w.select(F.col("src").alias("account"), F.lit(True).alias("_sends"))
    vertices = vertices.join(senders, "account", "left").select(
        "account", F.coalesce(F.col("_sends"), F.lit(False)).alias("_sends")
    ).checkpoint()
    n = vertices.count()
    if n == 0:
        return vertices.select("account", F.lit(None).cast("double").alias("rank"))
    ranks = vertices.select("account", "_sends", F.lit(1.0 / n).alias("rank")).checkpoint()
    cached = None
    for round_no in range(max_rounds):
        dangling = ranks.where(~F.col("_sends")).agg(F.sum("rank")).first()[0] or 0.0
        salted = salt_small_side(ranks.select(F.col("account").alias("src"), "rank"), "src", hubs)
        flow = (
            edges.join(salted, ["src", "_salt"])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(flow, ranks["account"] == flow["dst"], "left").select(
            "account",
            "_sends",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        if round_no % CHECKPOINT_EVERY == 0:
            new = new.checkpoint()
        else:
            new = new.cache()
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        if cached is not None:
            cached.unpersist()
        cached = new if new.is_cached else None
        ranks = new.drop("_old")
        if delta is not None and delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds; raise max_rounds or tolerance")
    return ranks.select("account", "rank")
