"""Title recommendations based on taste groups.

Implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008) learns a latent factor vector per
listener, and k-means clusters the vectors into taste groups. Each listener is recommended the unplayed
titles most popular in their group. For a listener who has played ``n`` titles, the best ``k`` are always
in the top ``n + k`` of a ranking, so the result is exact without scoring every user-title pair.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.models.clustering import with_cluster
from daybook.operators.dedup import top_per_key
from daybook.operators.joins import ROWS_PER_SALT, lookup_join
from daybook.operators.ordered import with_global_row_number
from daybook.runtime import bounded_tasks, materialize, session_settings

_GLOBAL_GROUP_ID = -1
_PAIRS_PER_TASK = 2_000_000
_CANDIDATES_PER_TASK = 1_000_000
_MIN_TASKS = 8


def recommend(
    facts: DataFrame, count: int = 10, taste_groups: int = 16, rank: int = 16
) -> DataFrame:
    """Recommend ``count`` unplayed titles per listener, or all unplayed titles if there are fewer.

    ``score`` is the share of the listener's taste group that has played the title, smoothed with one
    pseudo-member representing all listeners. Titles the group has not played therefore follow by global popularity.
    """
    with bounded_tasks(facts.sparkSession):
        return _recommend(facts, count, taste_groups, rank)


def _recommend(facts: DataFrame, count: int, taste_groups: int, rank: int) -> DataFrame:
    play_counts = materialize(
        facts.filter("content_id IS NOT NULL").groupBy("user_id", "content_id").count()
    )
    num_pairs = play_counts.count()
    if not num_pairs:
        return play_counts.selectExpr(
            "user_id", "1 AS slot", "content_id", "0D AS score"
        )
    num_tasks = max(_MIN_TASKS, num_pairs // _PAIRS_PER_TASK)
    members = materialize(
        _assign_taste_groups(play_counts, taste_groups, rank, num_tasks)
    )
    num_candidate_tasks = max(
        _MIN_TASKS, 2 * (num_pairs + count * members.count()) // _CANDIDATES_PER_TASK
    )
    candidates = _generate_candidates(
        members, _rank_titles_by_group(play_counts, members), count, num_candidate_tasks
    )
    spark = facts.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    with session_settings(
        spark, {conf_key: str(max(num_candidate_tasks, int(spark.conf.get(conf_key))))}
    ):
        return materialize(_select_top_unplayed(candidates, play_counts, count))


def _select_top_unplayed(
    candidates: DataFrame, play_counts: DataFrame, count: int
) -> DataFrame:
    """Return each listener's top ``count`` unplayed titles. A title in both rankings keeps its higher score."""
    pair_key = ["user_id", "content_id"]
    order = ["score DESC", "content_id"]
    # Force a sort-merge join: pairs compress so well that a broadcastable table can take hundreds of MB in a task.
    unplayed = candidates.join(play_counts.hint("merge"), pair_key, "anti")
    # A title appears at most twice per user, so the top 2 * count rows include the best titles at their higher scores.
    top_candidates = top_per_key(unplayed, ["user_id"], order, 2 * count, rank="place")
    scored = top_candidates.groupBy(*pair_key).agg(F.max("score").alias("score"))
    return top_per_key(scored, ["user_id"], order, count, rank="slot").select(
        "user_id", "slot", "content_id", "score"
    )


def _assign_taste_groups(
    play_counts: DataFrame, num_groups: int, rank: int, num_tasks: int
) -> DataFrame:
    """Return each listener's ``known_titles`` count and ``taste`` group."""
    listeners = _with_integer_ids(
        play_counts.groupBy("user_id").agg(F.count("*").alias("known_titles")),
        "user_id",
        "user",
    )
    titles = _with_integer_ids(
        play_counts.groupBy("content_id").agg(F.count("*").alias("audience")),
        "content_id",
        "item",
    )
    ratings = lookup_join(
        play_counts,
        listeners,
        ["user_id"],
        "inner",
        ["content_id"],
        key_size="known_titles",
    )
    ratings = lookup_join(
        ratings, titles, ["content_id"], "inner", ["user_id"], key_size="audience"
    )
    als = ALS(rank=rank, maxIter=5, implicitPrefs=True, alpha=3.0, regParam=0.3, seed=0)
    factors = (
        als.setNumBlocks(num_tasks)
        .fit(ratings.selectExpr("user", "item", "log1p(count) AS rating"))
        .userFactors
    )
    norm = F.expr("sqrt(aggregate(features, 1e-24, (total, x) -> total + x * x))")
    listeners = materialize(
        listeners.join(factors, F.col("user") == F.col("id")).withColumn("length", norm)
    )
    # L2-normalise the factors: magnitude reflects listening volume, and only direction reflects taste.
    unit_vector = F.expr("transform(features, x -> x / length)")
    clustered = with_cluster(
        listeners, "user_id", unit_vector, num_groups, "taste", tolerance=0.02
    )
    return clustered.select("user_id", "known_titles", "taste")


def _with_integer_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Assign sequential ids. ALS requires 32-bit ids, and hashes of that size would collide."""
    return materialize(with_global_row_number(df, [key], id_col))


def _rank_titles_by_group(play_counts: DataFrame, members: DataFrame) -> DataFrame:
    """Rank titles by descending ``votes``, per taste group and globally, with consecutive row numbers in ``line``."""
    group_votes = (
        lookup_join(
            play_counts,
            members.select("user_id", "taste"),
            ["user_id"],
            "inner",
            spread_by=["content_id"],
        )
        .groupBy("taste", "content_id")
        .agg(F.count("*").alias("votes"))
    )
    global_votes = group_votes.groupBy("content_id").agg(
        (F.sum("votes") / members.count()).alias("votes")
    )
    all_votes = group_votes.unionByName(
        global_votes.withColumn("taste", F.lit(_GLOBAL_GROUP_ID))
    )
    return materialize(
        with_global_row_number(
            all_votes, ["taste", F.desc("votes"), "content_id"], "line"
        )
    )


def _generate_candidates(
    members: DataFrame, rankings: DataFrame, count: int, num_tasks: int
) -> DataFrame:
    """Score enough of each user's group ranking and of the global ranking to include ``count`` unplayed titles."""
    group_sizes = members.groupBy("taste").agg(F.count("*").alias("group_size"))
    bounds = rankings.groupBy("taste").agg(
        F.min("line").alias("top"), F.max("line").alias("bottom")
    )
    user_groups = lookup_join(
        members, group_sizes, ["taste"], "inner", spread_by=["user_id"]
    )
    user_groups = user_groups.withColumn(
        "taste", F.explode(F.array("taste", F.lit(_GLOBAL_GROUP_ID)))
    )
    # A user who has played much of the catalogue needs many positions, so split them into pages to avoid skew.
    positions = (
        lookup_join(user_groups, bounds, ["taste"], "inner", spread_by=["user_id"])
        .withColumn("last", F.expr(f"least(top + known_titles + {count - 1}, bottom)"))
        .withColumn("page", F.expr(f"explode(sequence(top, last, {ROWS_PER_SALT}))"))
        .repartition(num_tasks, "user_id", "page")
        .withColumn(
            "line",
            F.expr(f"explode(sequence(page, least(page + {ROWS_PER_SALT - 1}, last)))"),
        )
        .select("user_id", "group_size", "line")
    )
    candidates = lookup_join(
        positions,
        rankings.select("line", "content_id", "votes"),
        ["line"],
        "inner",
        spread_by=["user_id"],
    )
    return candidates.selectExpr(
        "user_id", "content_id", "votes / (group_size + 1) AS score"
    )
