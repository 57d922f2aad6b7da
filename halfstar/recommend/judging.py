"""Ranking metrics for top-k recommendations, and a popularity baseline to compare against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
)

from halfstar.operators.cleaning import PAIR
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranks import exclusive_prefix_sums
from halfstar.sources.scratch import store

MIN_LIKED_RATING = 4.0


def recommend_popular_unseen(
    ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's ``k`` most rated catalogue movies that they have not rated, ranked by ``place``.

    ``ratings`` must be materialized. To avoid a cross join of users and movies, each recommendation's
    popularity rank is computed as its list position plus the number of higher-ranked movies the user has seen.
    """
    counts = movies.select("movie_id").join(
        ratings.groupBy("movie_id").count(), "movie_id", "left"
    )
    unranked = counts.selectExpr(
        "movie_id", "-coalesce(count, 0) AS rarity", "1L AS rank"
    )
    ranking = store(
        exclusive_prefix_sums(unranked, [], ["rarity", "movie_id"], ["rank"]).drop(
            "rarity"
        )
    )
    seen = lookup_join(ratings.select(*PAIR), ranking, "movie_id").selectExpr(
        "user_id", "rank", "1L AS seen_above"
    )
    # Rank movies missing from the catalogue last so that they do not shift any recommendation.
    seen = store(seen.withColumn("rank", coalesce("rank", lit(2**62))).distinct())
    unseen_above = col("rank") - col("seen_above")
    ranks = array(
        *(count_if(unseen_above <= position) + position for position in range(k))
    )
    user_ranks = (
        exclusive_prefix_sums(seen, ["user_id"], ["rank"], ["seen_above"])
        .groupBy("user_id")
        .agg(ranks.alias("ranks"))
    )
    exploded = store(user_ranks).select(
        "user_id", posexplode("ranks").alias("pick", "rank")
    )
    return lookup_join(exploded, ranking, "rank", "inner").select(
        "user_id", (col("pick") + 1).alias("place"), "movie_id"
    )


def get_relevant_pairs(
    holdout: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Materialize the liked user-movie pairs of the cleaned holdout set that are eligible for recommendation.

    A pair is eligible if the movie is in the catalogue and the user appears in ``ratings`` but has not rated it.
    """
    liked = holdout.filter(col("rating") >= MIN_LIKED_RATING).select(*PAIR)
    in_catalogue = lookup_join(
        store(liked.join(ratings, list(PAIR), "left_anti")),
        movies.select("movie_id"),
        "movie_id",
        "left_semi",
    )
    return store(
        lookup_join(
            store(in_catalogue),
            ratings.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
    )


def evaluate_recommendations(
    recommendations: DataFrame, relevant_pairs: DataFrame, k: int = 10
) -> DataFrame:
    """Return one row of metrics for materialized recommendations of up to ``k`` movies per user.

    The row holds counts of users, hits and distinct recommended movies, plus precision, recall and MRR
    averaged over the users with at least one relevant pair.
    """
    by_user = relevant_pairs.join(recommendations, list(PAIR), "left").groupBy(
        "user_id"
    )
    user_metrics = by_user.agg(
        count("*").alias("relevant"),
        count("place").alias("hits"),
        F.min("place").alias("first"),
    )
    hits = col("hits")
    return user_metrics.agg(
        count("*").alias("n_users"),
        coalesce(F.sum(hits), lit(0)).alias("n_hits"),
        lit(recommendations.select("movie_id").distinct().count())
        .cast("long")
        .alias("n_movies"),
        avg(hits / k).alias(f"precision_at_{k}"),
        avg(hits / col("relevant")).alias(f"recall_at_{k}"),
        avg(coalesce(1 / col("first"), lit(0.0))).alias("mrr"),
    )
