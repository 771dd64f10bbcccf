"""Connected components over edge lists, and the entity links built on them.

Components are found with the alternating large-star / small-star scheme
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
each round is two aggregations and two joins over the edge list, the number
of rounds grows with the logarithm of the graph size, and every node's label
converges to the smallest node id of its component. Lineage is cut with
reliable checkpoints in the session's checkpoint folder, so a round's edges are
computed once and survive the loss of an executor. No component or
neighbourhood is ever gathered into one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.session import checkpoint_dir


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add to every link the smallest ``dst`` of its ``src``, as ``m``.

    The smallest are written and read back first: both sides of the join are
    then plain shuffles, so adaptive execution can split a node that holds a
    large share of all links over many tasks.
    """
    return links.join(links.groupBy("src").agg(F.min("dst").alias("m")).checkpoint(), "src")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (_with_smallest(both).where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("m", "src").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _with_smallest(edges)
    moved = linked.where(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(linked.select("src", F.col("m").alias("dst"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node of an undirected graph with the smallest node id of
    its component. ``edges`` has columns ``src`` and ``dst`` of one ordered
    type; the result has ``node`` and ``component`` (isolated nodes need a self
    edge). A pair may be listed more than once.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    alone = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"), F.col("dst").alias("component"))
    links = edges.where(F.col("src") != F.col("dst"))
    for _ in range(max_rounds):
        # Every link leads from a larger to a smaller id. When each node has one
        # link and no target has a link itself, all links end at the smallest id.
        per_node = links.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
        unsettled = (per_node.where(F.col("n") > 1).select("src")
                     .unionByName(links.select(F.col("dst").alias("src")).distinct().join(per_node, "src", "left_semi")))
        if unsettled.isEmpty():
            break
        links = _small_star(_large_star(links).checkpoint()).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    inner = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return inner.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def _project_through(links: DataFrame, member: str, via: str) -> DataFrame:
    """Edges between members that share a ``via`` value, without emitting all
    pairs: every member links to the smallest member of each of its groups,
    which keeps the same components."""
    first = links.groupBy(via).agg(F.min(member).alias("_m"))
    return (links.join(first, via).select(F.col(member).alias("src"), F.col("_m").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def _labels(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every member (isolated members label themselves)."""
    own = members.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    return connected_components(edges.unionByName(own))


def alias_clusters(companies: DataFrame) -> DataFrame:
    """Group companies linked by the same non-empty canonical name or a shared
    alias, transitively. ``cluster_id`` is the smallest STIR of the cluster."""
    c = companies.select("stir", "canonical_name", "raw_names")
    by_name = (c.where(F.col("canonical_name").isNotNull() & (F.col("canonical_name") != ""))
               .select("stir", F.concat(F.lit("n:"), "canonical_name").alias("via")))
    by_alias = (c.select("stir", F.explode(F.coalesce("raw_names", F.array().cast("array<string>"))).alias("a"))
                .where(F.col("a").isNotNull())
                .select("stir", F.concat(F.lit("a:"), "a").alias("via")))
    edges = _project_through(by_name.unionByName(by_alias), "stir", "via")
    comp = _labels(c.select(F.col("stir").alias("node")), edges)
    members = comp.select(F.col("node").alias("stir"), "component")
    per = members.groupBy("component").agg(F.min("stir").alias("cluster_id"),
                                            F.count(F.lit(1)).alias("cluster_size"))
    return members.join(per, "component").select("stir", "cluster_id", "cluster_size").orderBy("stir")


def market_segments(deals: DataFrame) -> DataFrame:
    """Connected segments of providers and buyers linked through contracts.
    ``segment_id`` is the smallest provider STIR of the segment."""
    pairs = (deals.where(F.col("provider_stir").isNotNull())
             .select("provider_stir", F.coalesce("customer_name", F.lit("")).alias("customer_name"))
             .distinct())
    edges = _project_through(pairs, "provider_stir", "customer_name")
    providers = pairs.select(F.col("provider_stir").alias("node")).distinct()
    comp = _labels(providers, edges)
    seg = comp.select(F.col("node").alias("provider_stir"), F.col("component").alias("segment_id"))
    counts = (pairs.join(seg, "provider_stir")
              .groupBy("segment_id")
              .agg(F.count_distinct("provider_stir").alias("segment_providers"),
                   F.count_distinct("customer_name").alias("segment_customers")))
    return (seg.join(counts, "segment_id")
            .select("provider_stir", "segment_id", "segment_providers", "segment_customers")
            .orderBy("provider_stir"))
