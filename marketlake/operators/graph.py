"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converge in O(log n) rounds,
unlike label propagation whose rounds grow with the graph's diameter.  Each
round is a grouped minimum plus a join.

A placeholder id shared by many devices links to all of them, and so does the
smallest vertex of any large component once its links are drawn together.  Minima
are combined before they are shuffled.  In the join, the links of such hubs stay
where they are: a hub holds more than 1/1000 of all links, so there are fewer than
1,000 and their minima can be sent to every task.  The edge set of every round is
checkpointed to the shared checkpoint folder to cut lineage.

The label of a component is its smallest vertex (in the vertices' natural
order, binary for strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.workspace import ensure_checkpoint_dir


#: A vertex is a hub if it has more than 1/HUBS of all links.
HUBS = 1000
#: Links that one task can hold in any case; hubs of smaller graphs need no care.
TASK_LINKS = 1_000_000


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.where(F.col("a") != F.col("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _with_least(links: DataFrame, stars: DataFrame, n_links: int) -> DataFrame:
    """Adds to each link the value ``m`` that ``stars`` (a, m, n) has for its ``a``."""
    if n_links <= TASK_LINKS:
        return links.join(stars.drop("n"), "a")
    hubs = stars.where(F.col("n") * HUBS > n_links).select("a", F.col("m").alias("hub_m"))
    found = links.join(F.broadcast(hubs), "a", "left")
    others = found.where("hub_m is null").drop("hub_m").join(stars.where(F.col("n") * HUBS <= n_links).drop("n"), "a")
    return found.where("hub_m is not null").withColumnRenamed("hub_m", "m").unionByName(others)


def _large_star(e: DataFrame, n_links: int) -> DataFrame:
    # every neighbour above u is re-linked to the smallest of u's closed neighbourhood
    stars = e.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count(F.lit(1)).alias("n"))
    return _undirected(_with_least(e.where(F.col("b") > F.col("a")), stars, n_links)
                       .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame, n_links: int) -> DataFrame:
    # u and its smaller neighbours are all re-linked to the smallest of them
    lower = e.where(F.col("b") < F.col("a"))
    stars = lower.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    linked = _with_least(lower, stars, n_links).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _undirected(linked.unionByName(stars.select("a", F.col("m").alias("b"))))


def _digest(e: DataFrame) -> tuple:
    """Number of links and two sums over their hashes: equal for equal sets of links."""
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64(F.lit(1), "a", "b"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has one column ``id``; ``edges`` has columns ``a`` and ``b``.
    Returns (id, component).  Rounds go on until the edges stay the same.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    e = _undirected(edges).checkpoint()
    now, before = _digest(e), None
    while now != before:
        e = _small_star(_large_star(e, now[0]), now[0]).checkpoint()
        now, before = _digest(e), now
    label = e.groupBy("a").agg(F.min("b").alias("mb")) \
             .select(F.col("a").alias("id"), F.least("a", "mb").alias("component"))
    return (vertices.select("id").distinct()
            .join(label, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
