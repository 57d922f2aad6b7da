"""Connected components, used for example to find disconnected groups in the user-movie rating graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from halfstar.operators.joins import lookup_join, stack
from halfstar.sources.scratch import store


def _edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Select (``node``, ``neighbour``) edges, dropping self-loops. ``dst_col`` must hold the smaller id."""
    return (
        df.filter(col(src_col) != col(dst_col))
        .select(src_col, dst_col)
        .toDF("node", "neighbour")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return stack(edges, edges.toDF("neighbour", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(least("node", F.min("neighbour")).alias("hub"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    hubs = _min_neighbours(_symmetrize_edges(edges)).withColumnRenamed(
        "node", "neighbour"
    )
    return _edges(lookup_join(edges, hubs, "neighbour"), "node", "hub").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    hubs = _min_neighbours(edges)
    return stack(
        _edges(lookup_join(edges, hubs, "node"), "neighbour", "hub"),
        _edges(hubs, "node", "hub"),
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest reachable id.

    The smallest node of each component is omitted from the output.
    """
    edges = _edges(
        pairs.select(greatest(*pairs.columns), least(*pairs.columns)).toDF(
            "high", "low"
        ),
        "high",
        "low",
    )
    while True:
        edges = store(_large_star(edges))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = store(_small_star(edges))


def rating_components(ratings: DataFrame) -> DataFrame:
    """Label each user and movie with its ``component`` (the smallest movie id in it) and the component's size.

    Each user node is first contracted into the user's smallest movie id, so the iterations run on a movie-only graph.
    """
    users = store(ratings.groupBy("user_id").agg(F.min("movie_id").alias("anchor")))
    with_anchor = lookup_join(ratings.select("user_id", "movie_id"), users, "user_id")
    movie_edges = store(with_anchor.select("movie_id", "anchor").distinct())
    components = connected_components(movie_edges)

    nodes = stack(
        users.selectExpr("'user' AS kind", "user_id AS id", "anchor AS node"),
        movie_edges.select("movie_id")
        .distinct()
        .selectExpr("'movie' AS kind", "movie_id AS id", "movie_id AS node"),
    )
    component = coalesce("component", "node").alias("component")
    labelled = store(
        lookup_join(nodes, components, "node").select("kind", "id", component)
    )
    sizes = labelled.groupBy("component").agg(
        count_if(col("kind") == "user").alias("n_users"),
        count_if(col("kind") == "movie").alias("n_movies"),
    )
    return lookup_join(labelled, store(sizes), "component").select(
        "kind", "id", "component", "n_users", "n_movies"
    )
