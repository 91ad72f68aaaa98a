"""Connected components by randomised contraction, using only DataFrame operations.

In each iteration, every node points to its minimum neighbour under a new random ordering. Pointer
paths quickly end in a two-node cycle, and all nodes that reach the same cycle are merged,
contracting a whole star at once. Even a long chain therefore converges in O(log n) iterations,
each on a smaller graph than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.frames import Store, choose_join_hint, with_join_hint

# Additional pointer jumps per iteration. Few paths are longer under a random ordering.
POINTER_JUMPS = 3


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each ``node`` of the edges ``left, right`` with a representative node, ``component``.

    Node ids may be numeric, string or binary, and labels are deterministic. Duplicate edges are
    allowed. Self-loops and edges with a null endpoint are ignored. Each iteration is materialized
    with ``store``.
    """
    is_valid_edge = F.col("left") != F.col("right")
    edges = store(edges.filter(is_valid_edge))
    contractions = []
    while not edges.isEmpty():
        mapping = store(
            _build_component_mapping(store(_build_pointers(edges, len(contractions))))
        )
        contractions.append((mapping, hint := choose_join_hint(mapping)))
        for endpoint in ("left", "right"):
            edges = _relabel_nodes(edges, endpoint, mapping.hint(hint))
        edges = store(edges.filter(is_valid_edge))

    roots = next_mapping = edges.toDF("node", "component")
    for mapping, hint in reversed(contractions):
        roots = _relabel_nodes(mapping, "component", next_mapping)
        next_mapping = roots.hint(hint)
    return store(roots)


def _build_pointers(edges: DataFrame, iteration: int) -> DataFrame:
    symmetric_edges = edges.select(F.stack(F.lit(2), "left", "right", "right", "left"))
    min_neighbour = F.min_by("other", F.xxhash64(F.lit(iteration), "other"))
    return (
        symmetric_edges.toDF("node", "other")
        .groupBy("node")
        .agg(min_neighbour.alias("reached"))
    )


def _build_component_mapping(pointers: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``component``: the smaller of the last two nodes on its path."""
    paths = pointers
    hinted_pointers = with_join_hint(pointers)
    for _ in range(POINTER_JUMPS):
        paths = _relabel_nodes(
            paths.withColumn("before", F.col("reached")), "reached", hinted_pointers
        )
    return paths.select("node", F.least("before", "reached").alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined_df = df.join(mapping.toDF(column, "_target"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_target", column)).select(
        *df.columns
    )
