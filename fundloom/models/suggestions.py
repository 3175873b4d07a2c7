"""Recommend funds to an account based on the holdings of similar accounts.

Accounts are bucketed into cohorts by MinHash: for each of several hash functions, the cohort is
keyed by the account's fund with the minimum hash, so accounts with more overlap collide more often.
A fund's score for an account is the highest fraction of members holding it in any of the account's
cohorts. No account pairs or fund pairs are generated, so the cost is linear in the number of holdings.
See Das et al., "Google news personalization: scalable online collaborative filtering" (2007).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from fundloom.operators.joins import skew_safe_join
from fundloom.operators.ordered import OrderedGroups, sum_of
from fundloom.sources.scratch import materialize

NUM_SUGGESTIONS = 5
NUM_HASH_FUNCTIONS = 8

# Pseudocount added to each cohort's size, so that very small cohorts cannot produce high scores.
SMOOTHING = 10

# The cohort of all accounts, which provides a popularity fallback when other cohorts yield too few candidates.
GLOBAL_COHORT = "everyone"


def suggest_funds(
    holdings: DataFrame, funds: DataFrame, top_k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Recommend up to `top_k` stored funds that each account does not hold, ranked by descending score.

    `holdings` has distinct (`account`, `schema_code`) pairs. `because_of` is the held fund whose
    cohort produced the suggestion; it is null for suggestions based on global popularity.
    """
    holdings = materialize(holdings)
    members = materialize(_assign_cohorts(holdings))
    # An account already holds at most `fund_count` of a cohort's funds, so the first `fund_count + top_k` ranks suffice.
    candidate_ranks = members.withColumn(
        "standing", explode(sequence(lit(1), col("fund_count") + top_k))
    )
    ranked_funds = _rank_cohort_funds(members, holdings, funds)
    # Force sort-merge joins: file sizes greatly understate the account tables' size, so Spark would broadcast them.
    candidates = (
        skew_safe_join(
            candidate_ranks.hint("merge"), ranked_funds, ["cohort", "standing"], "inner"
        )
        .groupBy("account", "schema_code")
        .agg(F.max(struct("score", "because_of")).alias("best"))
        .join(holdings.hint("merge"), ["account", "schema_code"], "anti")
    )
    score_window = Window.partitionBy("account").orderBy(
        desc("best.score"), "schema_code"
    )
    return (
        candidates.withColumn("place", row_number().over(score_window))
        .filter(col("place") <= top_k)
        .join(funds, "schema_code")
        .select("account", "place", "schema_code", "name", "type", "best.*")
    )


def _assign_cohorts(holdings: DataFrame) -> DataFrame:
    """Return one row per account and `cohort`, with the account's `fund_count`."""
    min_hash_funds = [
        min_by("schema_code", xxhash64(lit(seed), "schema_code"))
        for seed in range(NUM_HASH_FUNCTIONS)
    ]
    accounts = holdings.groupBy("account").agg(
        count("*").alias("fund_count"),
        array(*min_hash_funds, lit(None)).alias("anchors"),
    )
    members = accounts.select(
        "account", "fund_count", posexplode("anchors").alias("seed", "because_of")
    )
    cohort_key = coalesce(
        concat(col("seed").cast("string"), lit(":"), "because_of"), lit(GLOBAL_COHORT)
    )
    return members.withColumn("cohort", cohort_key).drop("seed")


def _rank_cohort_funds(
    members: DataFrame, holdings: DataFrame, funds: DataFrame
) -> DataFrame:
    """Return the stored funds held in each cohort, with their `score` and 1-based rank (`standing`)."""
    holders = members.hint("merge").join(
        holdings.join(funds, "schema_code", "semi"), "account"
    )
    holder_counts = materialize(
        holders.groupBy("cohort", "schema_code").agg(
            (-count("*")).alias("minus_holders")
        )
    )
    popularity_order = OrderedGroups(["cohort"], ["minus_holders", "schema_code"])
    ranked = popularity_order.running(
        popularity_order.split(holder_counts), standing=sum_of(lit(1))
    )
    score = -col("minus_holders") / (col("count") + SMOOTHING)
    with_cohort_size = skew_safe_join(
        ranked, members.groupBy("cohort").count(), "cohort"
    )
    return with_cohort_size.select(
        "cohort", "standing", "schema_code", score.alias("score")
    )
