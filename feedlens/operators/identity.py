"""Device identities: connected groups of ids that occur together in events.

Ids on one event row (app id, Android id, iOS id) are linked; an identity is
a connected group of the resulting graph, named by its smallest node. The
groups are found with the alternating large-star / small-star algorithm of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014):
each round is a pair of aggregations and joins over the edge list, chains of
any length converge in O(log n) rounds, and no node's neighbour list is ever
gathered in one place (every step is a min-aggregation or an equi-join).
Each round's edges are checkpointed, so lineage stays short and a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import strip_control

# Node prefixes of the three kinds of id, in the order they are read.
ID_KINDS = (("umid", "_umid_"), ("imei", "_imei_"), ("ios", "_ios_uuid_"))


def _node(kind: str, value: Column) -> Column:
    v = F.lower(strip_control(value))
    return F.when(v != "", F.concat(F.lit(kind + ":"), v))


def id_sets(raw: DataFrame) -> DataFrame:
    """The distinct sets of nodes seen together on an event row."""
    nodes = [_node(kind, F.col("platform")[key]) for kind, key in ID_KINDS]
    return raw.select(*[n.alias(kind) for n, (kind, _) in zip(nodes, ID_KINDS)]).distinct()


def graph(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and undirected edges (as ``a > b`` pairs) of the id graph."""
    sets = id_sets(raw)
    kinds = [k for k, _ in ID_KINDS]
    nodes = sets.select(F.explode(F.array(*[F.col(k) for k in kinds])).alias("node")).where(
        F.col("node").isNotNull()
    ).distinct()
    pairs = []
    for i, x in enumerate(kinds):
        for y in kinds[i + 1:]:
            pairs.append(
                sets.where(F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(x) != F.col(y))).select(
                    F.greatest(x, y).alias("a"), F.least(x, y).alias("b")
                )
            )
    edges = pairs[0]
    for p in pairs[1:]:
        edges = edges.unionByName(p)
    return nodes, edges.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = sym.groupBy("u").agg(F.min("v").alias("v_min")).select("u", F.least("u", "v_min").alias("m"))
    return sym.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    spokes = edges.join(low, "a").where(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b")
    )
    return spokes.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each node with the smallest node of its connected group (``node``, ``identity``)."""
    current = edges.checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        # Both edge sets are distinct; one full outer join finds any edge in only one.
        diff = nxt.withColumn("_new", F.lit(True)).join(
            current.withColumn("_old", F.lit(True)), ["a", "b"], "full_outer"
        ).where(F.col("_new").isNull() | F.col("_old").isNull())
        same = diff.isEmpty()
        current = nxt
        if same:
            break
    # At convergence every group is a star around its smallest node.
    return nodes.join(current.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("identity")
    )


def device_identity_components(raw: DataFrame) -> DataFrame:
    """Identity (smallest linked node) of every app, Android and iOS id in the log."""
    nodes, edges = graph(raw)
    return connected_components(nodes, edges)


def _sql_id(key: str) -> str:
    return rf"lower(regexp_replace(platform['{key}'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"


# DuckDB SQL stating the identities by exhaustive reachability (small inputs only).
DEVICE_IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE ids AS (
  SELECT DISTINCT
    CASE WHEN {_sql_id('_umid_')} <> '' THEN 'umid:' || {_sql_id('_umid_')} END AS u,
    CASE WHEN {_sql_id('_imei_')} <> '' THEN 'imei:' || {_sql_id('_imei_')} END AS i,
    CASE WHEN {_sql_id('_ios_uuid_')} <> '' THEN 'ios:' || {_sql_id('_ios_uuid_')} END AS s
  FROM raw_events
),
nodes AS (SELECT u AS n FROM ids WHERE u IS NOT NULL UNION SELECT i FROM ids WHERE i IS NOT NULL
          UNION SELECT s FROM ids WHERE s IS NOT NULL),
e1 AS (SELECT u AS x, i AS y FROM ids WHERE u IS NOT NULL AND i IS NOT NULL
       UNION SELECT u, s FROM ids WHERE u IS NOT NULL AND s IS NOT NULL
       UNION SELECT i, s FROM ids WHERE i IS NOT NULL AND s IS NOT NULL),
edges AS (SELECT x, y FROM e1 UNION SELECT y, x FROM e1),
reach(n, r) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT reach.n, edges.y FROM reach JOIN edges ON edges.x = reach.r
)
SELECT n AS node, min(r) AS identity FROM reach GROUP BY n
"""
