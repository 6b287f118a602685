"""A Merkle tree over a dataset, and a check of each document against its root.

Documents are the leaves of one tree for each source. The roots of these trees
are the leaves of a tree above them, whose root stands for the whole dataset.
Each built level is kept as node rows that name their parent. A recursive query
then climbs from the nodes to the root and gathers the digests on its way. Those
beside a document's path are folded with the digest that the document has now.

Up to ``FANOUT`` documents lie below the same lowest node, and up to ``FANOUT``
of these nodes below the next. All of them share the path above, so it is climbed
once for them, without the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.operators.joins import bounded_broadcast
from fxledger.session import cut_lineage

FANOUT = 16
DIGEST = 32
"""Bytes of a digest."""
TOP = ""
"""Name of the tree above the sources; theirs start with ``-`` or ``=``."""
BROADCAST_NODES = 50_000
"""Up to this many inner nodes, of half a kilobyte each, go to every task."""
BROADCAST_PATHS = 5_000
"""Up to this many paths, of half a kilobyte for each level, go to every task."""
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT id, array(children) AS above, array(slot) AS slots, digest AS subroot, digest AS root, parent
    FROM {{nodes}}
    UNION ALL
    SELECT climb.id, concat(above, array(node.children)), concat(slots, array(node.slot)),
           if(node.tree = '{TOP}', subroot, node.digest), node.digest, node.parent
    FROM climb JOIN {{nodes}} AS node ON node.id = climb.parent
)
SELECT id AS parent, above, slots, subroot, root FROM climb WHERE parent IS NULL
"""


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in lowercase hex. Each field counts as its length
    in bytes, a colon and its text, or as a hyphen where it is null, so that no
    two rows with different fields give the same input."""
    texts = [field.cast("string") for field in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized).cast("binary"), 256)


def _hexed(digests: Column) -> Column:
    """Digests as lowercase hex text, which is what gets hashed."""
    return F.lower(F.hex(digests)).cast("binary")


def _joined(digests: Column) -> Column:
    """The digest of digests."""
    return F.unhex(F.sha2(_hexed(digests), 256))


def _concat(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, a row's place in its ``tree`` from 0, and ``size``, the
    rows of that tree.

    Rows are range-partitioned, so a large tree spreads over many tasks. A row's
    place in its task and the rows of earlier tasks give its place in the tree.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = cut_lineage(ordered.withColumn("row", F.monotonically_increasing_id()))
    task = F.shiftright("row", 33).alias("task")
    tasks = ordered.groupBy("tree", task).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = tasks.select(
        "tree",
        "task",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
    )
    placed = ordered.withColumn("task", task).join(bounded_broadcast(shifts), ["tree", "task"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _runs(nodes: DataFrame, level: int, *kept: str) -> DataFrame:
    """The nodes of ``level``: each joins up to ``FANOUT`` consecutive nodes of
    the level below. Trees that have only one node left end there."""
    run = F.expr(f"place div {FANOUT}")
    below = F.sort_array(F.collect_list(F.struct("place", "digest", *kept)))
    runs = nodes.where("size > 1").groupBy("tree", run.alias("run"), "size").agg(below.alias("below"))
    runs = runs.withColumn("children", _concat(F.col("below.digest"))).select(
        F.lit(level).alias("level"),
        "tree",
        F.col("run").alias("place"),
        F.ceil(F.col("size") / FANOUT).alias("size"),
        _joined(F.col("children")).alias("digest"),
        "children",
        *(["below"] if kept else []),
    )
    return cut_lineage(runs)


def _node_id(tree: Column, level: Column, place: Column) -> Column:
    return F.concat_ws("/", tree, level.cast("string"), place.cast("string"))


def _linked(nodes: DataFrame) -> DataFrame:
    """Add a node's id, its parent's id and its place among the parent's
    children. A tree's last node has no parent."""
    up = _node_id(F.col("tree"), F.col("level") + 1, F.expr(f"place div {FANOUT}"))
    return nodes.withColumns({
        "id": _node_id(F.col("tree"), F.col("level"), F.col("place")),
        "parent": F.when(F.col("size") > 1, up),
        "slot": F.pmod("place", F.lit(FANOUT)).cast("int"),
    })


def _levels(nodes: DataFrame, level: int) -> DataFrame:
    """All nodes above ``nodes``, which are those of ``level``."""
    columns = ["level", "tree", "place", "size", "digest", "children"]
    widest = nodes.agg(F.max("size")).first()[0] or 0
    built = nodes.select(F.lit(level).alias("level"), "tree", "place", "size", "digest", F.lit(b"").alias("children")).limit(0)
    while widest > 1:
        level, widest = level + 1, -(-widest // FANOUT)
        nodes = _runs(nodes, level)
        built = built.union(nodes.select(columns))
    return built


def _under(top: DataFrame, nodes: DataFrame) -> DataFrame:
    """Hang each source's last node below its parent in the tree on top."""
    last = nodes.where("size = 1").drop("parent", "slot").join(bounded_broadcast(top), "tree", "left")
    return nodes.where("size > 1").unionByName(last)


def prove(leaves: DataFrame) -> DataFrame:
    """Check documents against the root of their dataset.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the digest that enters the
    tree) and ``claimed`` (the digest to check), both in hex; other columns are
    ignored. In each source leaves follow each other by doc_id, nulls first, and
    those with the same id by digest. Sources follow each other bytewise, with
    the null source first.

    Returns a row for each leaf: ``doc_id``, ``leaf``, ``subroot`` (of its
    source), ``root``, ``proof_sha256`` (digest of the digests beside its path,
    from the bottom up), ``folded_root`` (what ``claimed`` leads to) and
    ``verified``, whether that is the root.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("tree")
    rows = cut_lineage(leaves.select(tree, "doc_id", F.unhex("leaf").alias("digest"), F.unhex("claimed").alias("claimed")))
    rows = _placed(rows, "doc_id", "digest")
    bottom = _runs(rows, 1, "doc_id", "claimed")
    alone = rows.where("size = 1").select(
        F.lit(0).alias("level"), "tree", "place", "size", "digest", F.lit(b"").alias("children"),
        F.array(F.struct("place", "digest", "doc_id", "claimed")).alias("below"),
    )
    bottom = bottom.unionByName(alone)
    inner = _levels(bottom.where("level = 1"), 1)

    subroots = bottom.drop("below").unionByName(inner).where("size = 1").select(F.col("tree").alias("source_tree"), F.lit(TOP).alias("tree"), "digest")
    subroots = _placed(subroots, "source_tree")
    above = _levels(subroots, 0)
    top = _linked(subroots.withColumn("level", F.lit(0))).select(F.col("source_tree").alias("tree"), "parent", "slot")
    nodes = _under(top, _linked(inner)).unionByName(_linked(above))
    return _results(_under(top, _linked(bottom)), _climb(cut_lineage(nodes)))


def _climb(nodes: DataFrame) -> DataFrame:
    """Each node's path to the root: the digests below every node on it, and the
    places that the path takes among them. Spark limits the rows of a recursive
    query unless told otherwise."""
    spark = nodes.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return cut_lineage(spark.sql(CLIMB, nodes=bounded_broadcast(nodes, BROADCAST_NODES)))
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def _beside(digests: Column, place: Column) -> Column:
    """The digests before and after the one at ``place``, all in hex."""
    return F.struct(
        F.substring(digests, F.lit(1), 2 * DIGEST * place).alias("before"),
        F.substring(digests, 2 * DIGEST * (place + 1) + 1, F.lit(2 * DIGEST * FANOUT)).alias("after"),
    )


def _results(runs: DataFrame, paths: DataFrame) -> DataFrame:
    """Fold each document of the lowest nodes up to the root. ``paths`` holds
    the rest of the way, which the documents of a node share, so it is turned
    into hex once for them."""
    slots = F.concat(F.array("slot"), "slots")
    steps = F.transform("above", lambda digests, level: _beside(_hexed(digests), F.get(slots, level)))
    shared = runs.join(bounded_broadcast(paths, BROADCAST_PATHS), "parent", "left").select(
        "level", "below", _hexed(F.col("children")).alias("children"), F.coalesce(steps, F.array()).alias("steps"),
        F.lower(F.hex(F.when(F.col("size") == 1, F.col("digest")).otherwise(F.col("subroot")))).alias("subroot"),
        F.lower(F.hex(F.when(F.col("parent").isNull(), F.col("digest")).otherwise(F.col("root")))).alias("root"),
    )
    shared = shared.withColumn("beside", _concat(F.transform("steps", lambda step: F.concat(step["before"], step["after"]))))
    each = shared.select("*", F.posexplode("below").alias("k", "document")).withColumn("own", _beside(F.col("children"), F.col("k")))

    def fold(digest: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], digest, step["after"]), 256).cast("binary")

    claimed = _hexed(F.col("document.claimed"))
    lowest = F.when(F.col("level") == 0, claimed).otherwise(fold(claimed, F.col("own")))
    return each.select(
        "document.doc_id",
        F.lower(F.hex("document.digest")).alias("leaf"),
        "subroot",
        "root",
        F.sha2(F.concat("own.before", "own.after", "beside"), 256).alias("proof_sha256"),
        F.aggregate("steps", lowest, fold).cast("string").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
