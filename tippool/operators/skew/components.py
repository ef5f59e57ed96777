"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tippool.operators.skew.joins import skew_join
from tippool.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``(a, b)`` edges, using a member node as the component ID.

    Each iteration maps every node to a representative, the node with the lowest hash among itself
    and its neighbours, and contracts the edges onto those representatives. The graph shrinks by a
    constant factor on average, so a path of n nodes takes about log n iterations. Neighbours are
    only aggregated, never collected into adjacency lists.
    """
    contractions = []
    edges = _materialize_edges(edges)
    while not edges.isEmpty():
        # Use each seed twice: a star's hub then has the lowest hash, so the whole star contracts.
        representatives = _choose_representatives(edges, seed=len(contractions) // 2)
        contractions.append(representatives)
        edges = _materialize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", representatives), "b", representatives
            )
        )

    labels = edges.selectExpr("a AS node", "b AS component")
    for representatives in reversed(contractions):
        labels = _relabel_nodes(representatives, "component", labels)
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct(), "edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS offer",
    )
    representative = min_by("offer", xxhash64(lit(seed), "offer"))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.selectExpr(f"node AS {node_col}", "component AS target")
    joined = skew_join(df, label_lookup, [node_col], "left")
    return joined.withColumn(node_col, coalesce("target", node_col)).drop("target")
