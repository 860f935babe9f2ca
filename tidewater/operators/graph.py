"""Labels and groups on graphs given as tables of edges.

All functions work in steps, whose number grows with the longest of the
shortest ways.  Every few steps a table is written to the session's shared
folder, and only totals reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.session import fresh_folder

# Steps worked out in one job, between two tables written.
STEPS_TOGETHER = 4


def _kept(df: DataFrame, label: str) -> DataFrame:
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def least_reaching(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``graph``, ``node`` and ``least``: the least node that a way leads from to this one, or itself.

    ``nodes`` has ``graph`` and ``node``, ``edges`` has ``graph``, ``src`` and ``dst``;
    several graphs, told apart by ``graph``, are worked on at once.
    """
    loops = nodes.select("graph", F.col("node").alias("src"), F.col("node").alias("dst"))
    ways = _kept(edges.select("graph", "src", "dst").union(loops).distinct(), "ways")
    labels, before = loops.select("graph", F.col("src").alias("node"), F.col("dst").alias("least")), None
    while True:
        for _ in range(STEPS_TOGETHER):
            told = labels.withColumnRenamed("node", "src")
            labels = ways.join(told, ["graph", "src"]).groupBy("graph", F.col("dst").alias("node")).agg(F.min("least").alias("least"))
        labels = _kept(labels, "least")
        state = labels.agg(F.sum(F.xxhash64("graph", "node", "least").cast("decimal(38,0)"))).first()
        if state == before:
            return labels
        before = state


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``least``, the least node it is linked to, directly or through others; ``links`` has ``a`` and ``b``.

    The number of steps grows with the logarithm of a group's size, however long its chains are.
    """
    links = _kept(links.select("a", "b"), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # A node linked to itself only is in no component.
    return nodes.join(connected_components(links), "node", "left").select("node", F.coalesce("root", "node").alias("least"))


def _reached(edges: DataFrame, start: DataFrame) -> DataFrame:
    """``node``: all nodes that ways lead to from those in ``start``, which are among them.

    Edges to nodes already reached are dropped at each step, so that later steps are small.
    """
    found, last = start, start
    while not last.isEmpty():
        onward = last.withColumnRenamed("node", "src")
        edges = _kept(edges.join(last.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst"), "reaching")
        last = _kept(edges.join(onward, "src").select(F.col("dst").alias("node")).distinct(), "reached")
        found = found.union(last)
    return found


def round_trip_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` and ``least``, the least node with ways there and back; ``edges`` has ``src`` and ``dst``.

    A node that the same least node reaches along the edges and against them is
    in that node's group.  The others are looked at again, without edges between
    nodes that differ in either label, as these can't be in one group.  Every
    pass settles at least the group of the least node left.  The group of the
    node with most edges, often nearly all nodes, is found first, by following
    the edges from there both ways.
    """
    found, left = [], _kept(nodes.select("node"), "round-trips")
    edges = _kept(edges.where("src <> dst").distinct(), "round-trip-edges")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).groupBy("node").count()
    busiest = _kept(ends.orderBy(F.desc("count"), "node").limit(1).select("node"), "busiest")
    if not busiest.isEmpty():
        there = _reached(edges, busiest).withColumn("there", F.lit(True))
        back = _reached(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), busiest).withColumn("back", F.lit(True))
        sides = left.join(there, "node", "left").join(back, "node", "left").na.fill(False)
        sides = _kept(sides, "round-trip-sides")
        group = sides.where("there and back").select("node")
        found.append(group.crossJoin(F.broadcast(group.agg(F.min("node").alias("least")))))
        sides = sides.where("not (there and back)")
        left = sides.select("node")
        src, dst = sides.withColumnRenamed("node", "src"), sides.withColumnRenamed("node", "dst")
        edges = _kept(edges.join(src, "src").join(dst, ["dst", "there", "back"]).select("src", "dst"), "round-trip-edges")
    while not left.isEmpty():
        both = left.select("node", F.explode(F.array(F.lit(0), F.lit(1))).alias("graph"))
        ways = edges.select(F.lit(0).alias("graph"), "src", "dst").union(edges.select(F.lit(1), F.col("dst"), F.col("src")))
        labels = least_reaching(both, ways).groupBy("node").agg(
            F.min_by("least", "graph").alias("there"), F.max_by("least", "graph").alias("back")
        )
        labels = _kept(labels, "round-trip-labels")
        found.append(labels.where("there = back").select("node", F.col("there").alias("least")))
        left = labels.where("there <> back")
        src = left.select(F.col("node").alias("src"), "there", "back")
        dst = left.select(F.col("node").alias("dst"), "there", "back")
        edges = _kept(edges.join(src, "src").join(dst, ["dst", "there", "back"]).select("src", "dst"), "round-trip-edges")
    out = nodes.sparkSession.createDataFrame([], "node string, least string") if not found else found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def link_importance(nodes: DataFrame, edges: DataFrame, follow: float = 0.85, within: float = 1e-4) -> DataFrame:
    """``node`` and ``score``: the share of an endless random journey that ends its steps at each node.

    A step follows an edge with probability ``follow``, all of a node's alike, and
    otherwise, or where no edge leaves, goes to any node.  All travellers, one for
    each node at first, take steps until no node's number of them changes by more
    than the share ``within``.  The edges stay where they are dealt once; only
    scores are shuffled.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    edges = edges.where("src <> dst").distinct()
    degrees = edges.groupBy("src").agg(F.count("*").alias("degree")).withColumnRenamed("src", "node")
    scores = _kept(nodes.select("node").join(degrees, "node", "left").select("node", "degree", F.lit(1.0).alias("score")), "importance")
    edges = edges.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist()
    change = 1.0 if n else 0.0
    while change > within:
        told = scores.where("degree > 0").select(F.col("node").alias("src"), (F.col("score") * follow / F.col("degree")).alias("part"))
        passed = edges.join(told, "src").groupBy(F.col("dst").alias("node")).agg(F.sum("part").alias("passed"))
        new = scores.join(passed, "node", "left").select("node", "degree", F.col("score").alias("before"), F.coalesce("passed", F.lit(0.0)).alias("passed"))
        new = _kept(new, "importance")
        anywhere = 1 - new.agg(F.sum("passed")).first()[0] / n
        scores = new.select("node", "degree", "before", (F.col("passed") + anywhere).alias("score"))
        change = scores.agg(F.max(F.abs(1 - F.col("before") / F.col("score")))).first()[0]
    edges.unpersist()
    return scores.select("node", (F.col("score") / max(n, 1)).alias("score"))
