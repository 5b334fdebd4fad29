"""Find the most similar fee-free journals, by subject, for each journal that charges authors.

This is a top-N Jaccard similarity join between the subject sets of charging journals (queries) and
fee-free journals (candidates). Joining on a single shared subject would be quadratic in the size
of a popular subject, so the join key is a *prefix group*: the sets that contain one, two, three or
more given subjects.

Among the candidates whose intersection with a query is exactly a group's subjects, the smallest
are the most similar. The group's N smallest candidates are therefore at least as good as any of
those, and the rest can be pruned. A group with few sets on either side is cross-joined; only large
groups are split by an additional subject. A set with so many subjects that splitting could cost
more than the cross join is joined immediately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialis.functions.text import normalize_names
from serialis.operators.keyed import skew_join, union_all
from serialis.sources.workspace import (
    materialize,
    materialize_and_count,
    releasing_steps,
)

# Cross-join a group if that produces at most this many pairs per set.
PAIRS_PER_SET = 16

_RANKING_COLUMNS = ("q1_categories", "alternative_ids")


def _top_n_per_key(
    df: DataFrame, key: str, order_by: list[Column | str], n: int
) -> DataFrame:
    # Spark applies this limit in each task before the shuffle, so hot keys do not cause skew.
    position = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def _ranking_order() -> list[Column | str]:
    return [F.desc("q1_categories"), "alternative_ids"]


def _expand_prefix_groups(members: DataFrame) -> DataFrame:
    """Emit one row per remaining subject of each set, appending it to the ``group`` prefix."""
    next_subject = F.expr(
        "posexplode(slice(subjects, used + 1, size(subjects))) AS (skipped, subject)"
    )
    updates = {
        "group": F.array_append("group", F.col("subject")),
        "used": F.expr("used + skipped + 1"),
    }
    return (
        members.select("*", next_subject).withColumns(updates).select(*members.columns)
    )


def _candidate_sets(
    queries: DataFrame, candidates: DataFrame, top_n: int, pairs_per_set: int
) -> DataFrame:
    """Generate (``subjects``, ``offered``) set pairs that include each query's best matches.

    Each candidate set carries the ranking columns of its best journal. Pairs may be duplicated.
    """
    sets = queries.withColumn("is_offer", F.lit(False)).unionByName(
        candidates.withColumn("is_offer", F.lit(True)), allowMissingColumns=True
    )
    pending = sets.withColumns(
        {"group": F.lit([]).cast("array<string>"), "used": F.lit(0)}
    )
    should_split = F.expr(
        f"offering * seeking > {pairs_per_set} * (offering + seeking) "
        "AND pow(2, size(subjects) - used) < if(is_offer, seeking, offering)"
    )
    pair_dfs, has_pending = [], True
    while has_pending:
        members = _expand_prefix_groups(pending)
        side_counts = F.expr("count_if(is_offer) AS offering"), F.expr(
            "count_if(NOT is_offer) AS seeking"
        )
        groups = (
            members.groupBy("group")
            .agg(*side_counts)
            .where("offering > 0 AND seeking > 0")
        )
        members = skew_join(members, groups, ["group"]).select(
            *pending.columns, should_split.alias("goes_on")
        )
        members, has_pending = materialize_and_count(members, F.col("goes_on"))
        pending = members.where("goes_on").drop("goes_on")

        # Queries that stop splitting here join all candidates in the group. The others join only
        # the candidates that stop here, plus the top N of those that keep splitting.
        all_candidates = members.where("is_offer")
        top_candidates = _top_n_per_key(
            all_candidates.where("goes_on"),
            "group",
            [F.size("subjects"), *_ranking_order()],
            top_n,
        )
        keyed_candidates = union_all(
            df.select(
                "group",
                F.col("subjects").alias("offered"),
                *_RANKING_COLUMNS,
                F.lit(for_pending_queries).alias("goes_on"),
            )
            for df, for_pending_queries in [
                (all_candidates, False),
                (all_candidates.where("NOT goes_on"), True),
                (top_candidates, True),
            ]
        )
        joined = skew_join(
            members.where("NOT is_offer").drop(*_RANKING_COLUMNS),
            keyed_candidates,
            ["group", "goes_on"],
        )
        pair_dfs.append(joined.select("subjects", "offered", *_RANKING_COLUMNS))
    return union_all(pair_dfs)


def _top_candidate_sets(pairs: DataFrame, top_n: int) -> DataFrame:
    """Score the pairs and keep each query's ``top_n`` candidate sets, ranked by their best journal.

    Any other set has at least ``top_n`` journals ranked above its best one. Each task prunes such
    pairs as it generates them, so they are never shuffled. Duplicate pairs share the same rank.
    """
    overlap = F.size(F.array_intersect("subjects", "offered"))
    similarity = overlap / (F.size("subjects") + F.size("offered") - overlap)
    scored = pairs.withColumns({"shared_categories": overlap, "similarity": similarity})
    window = Window.partitionBy("subjects").orderBy(
        F.desc("similarity"), *_ranking_order()
    )
    ranked = scored.withColumn("rank", F.dense_rank().over(window))
    return (
        ranked.where(F.col("rank") <= top_n).drop("rank", *_RANKING_COLUMNS).distinct()
    )


def find_fee_free_alternatives(
    journals: DataFrame, top_n: int = 3, pairs_per_set: int = PAIRS_PER_SET
) -> DataFrame:
    """The ``count`` best fee-free journals that share a category with each charging journal.

    The result is exact. Ties in ``similarity`` go to the journal with more categories in the top
    quartile, then to the smaller id string. Category names are compared ignoring case.
    """
    q1_categories = F.filter(
        "categories", lambda category: category["quartile"] == "Q1"
    )
    features = journals.where(F.size("categories") > 0).select(
        "journal_ids",
        "title",
        "apc",
        F.sort_array(normalize_names("categories.id")).alias("subjects"),
        F.size(normalize_names(q1_categories["id"])).alias("q1_categories"),
    )
    features = materialize(features)
    charging = features.where("apc").select("journal_ids", "subjects")
    fee_free = features.where(~F.col("apc")).selectExpr(
        "subjects",
        "journal_ids AS alternative_ids",
        "title AS alternative_title",
        "q1_categories",
    )

    with releasing_steps() as keep:
        candidates = materialize(
            _top_n_per_key(fee_free, "subjects", _ranking_order(), top_n)
        )
        best_per_set = candidates.where("position = 1").drop(
            "position", "alternative_title"
        )
        pairs = _candidate_sets(
            charging.select("subjects").distinct(), best_per_set, top_n, pairs_per_set
        )
        top_sets = _top_candidate_sets(pairs, top_n)
        scored = skew_join(
            top_sets, candidates.withColumnRenamed("subjects", "offered"), ["offered"]
        )
        top_matches = _top_n_per_key(
            scored, "subjects", [F.desc("similarity"), *_ranking_order()], top_n
        )
        top_matches = keep(materialize(top_matches.drop("offered")))
    return skew_join(charging, top_matches, ["subjects"]).select(
        "journal_ids",
        "position",
        "alternative_ids",
        "alternative_title",
        "shared_categories",
        "similarity",
        "q1_categories",
    )
