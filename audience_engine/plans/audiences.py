"""Treatment and control audiences.

Audiences are sets of accounts. Tags come from the long ``(acct, tag)`` table
of :func:`audience_engine.plans.tags.tag_catalog`, so each job filters one
shared table instead of re-reading the sources. Random choices use hash draws,
so a recomputed task picks the same accounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.draws import uniform_draw
from audience_engine.functions.keys import with_account
from audience_engine.operators.lineage import freeze
from audience_engine.operators.ranking import rank_rows, rank_within
from audience_engine.operators.sampling import first_drawn, random_shards, sample_about, top_k
from audience_engine.operators.shaping import rank_cutoff
from audience_engine.plans.tags import tags_of
from audience_engine.settings import FIRST_CAMPAIGN_TASK

# Tags that qualify a ranked account for the any-tag treatment.
ANY_TAG_TREATMENT = ("tag_fund_buyer", "tag_fund_plan", "tag_stock_click", "tag_page_view", "tag_peak_holding")
TREATMENT_LIMIT = 20_000
ARM_SIZE = 10_000


def campaign_recipients(sends: DataFrame, task_id: int) -> DataFrame:
    """Accounts with any send row of a campaign, whatever its status or day."""
    return with_account(sends.where(F.col("task_id") == task_id)).select("acct").distinct()


def treatment_any_tag(contacts: DataFrame, catalog: DataFrame, sends: DataFrame,
                      first_task: int = FIRST_CAMPAIGN_TASK, names=ANY_TAG_TREATMENT) -> DataFrame:
    """Listed accounts with any of the tags, minus earlier recipients, with their rank."""
    return (contacts.select("acct", "idx")
            .join(tags_of(catalog, *names), "acct", "left_semi")
            .join(campaign_recipients(sends, first_task), "acct", "left_anti"))


def treatment_all_tags(contacts: DataFrame, catalog: DataFrame, sends: DataFrame, k: int = TREATMENT_LIMIT,
                       first_task: int = FIRST_CAMPAIGN_TASK,
                       names=("tag_app_active", "tag_high_assets")) -> DataFrame:
    """Best-ranked listed accounts carrying every tag, minus earlier recipients."""
    out = contacts.select("acct", "idx")
    for n in names:
        out = out.join(tags_of(catalog, n), "acct", "left_semi")
    out = out.join(campaign_recipients(sends, first_task), "acct", "left_anti")
    return top_k(out, k, by="idx")


def control_arms(catalog: DataFrame, spender_pool: DataFrame, *treatments: DataFrame, size: int = ARM_SIZE,
                 seed: int | str = 0) -> DataFrame:
    """Four disjoint arms, each ``min(size, available)`` accounts.

    Arm 1 draws from accounts both app-active and high-asset, arm 2 from
    high-asset, arm 3 from app-active, arm 4 takes the spender pool in its
    random order. Each arm excludes the treatments and every earlier arm. Arms
    are frozen as they are drawn, so later arms never recompute earlier ones.
    """
    active = tags_of(catalog, "tag_app_active")
    high = tags_of(catalog, "tag_high_assets")
    pools = [
        (1, active.join(high, "acct", "left_semi").withColumn("_o", uniform_draw(f"arm1:{seed}"))),
        (2, high.withColumn("_o", uniform_draw(f"arm2:{seed}"))),
        (3, active.withColumn("_o", uniform_draw(f"arm3:{seed}"))),
        (4, spender_pool.select("acct", F.col("rand_rank").cast("double").alias("_o"))),
    ]
    excluded = [freeze(reduce(lambda a, b: a.unionByName(b), [t.select("acct") for t in treatments]).distinct())
                if treatments else None]
    excluded = [e for e in excluded if e is not None]
    arms = []
    for arm, pool in pools:
        cand = pool
        for ex in excluded:
            cand = cand.join(ex, "acct", "left_anti")
        cand = freeze(cand)
        drawn = first_drawn(cand, size, "_o") if arm < 4 else top_k(cand, size, by="_o")
        chosen = freeze(drawn.select("acct", F.lit(arm).alias("arm")))
        arms.append(chosen)
        excluded.append(chosen.select("acct"))
    return reduce(lambda a, b: a.unionByName(b), arms)


def matched_controls(treated: DataFrame, pool: DataFrame, bands: list[str], seed: int | str = 0) -> DataFrame:
    """For each treated account another one of the pool that lies in the same bands, or NULL once these are used up.

    Both sides have ``acct`` and the columns ``bands``, where NULL is a band of
    its own. They are numbered within their bands, the pool in random order, and
    paired by number, so no control is used twice and none is left over while a
    treated account of its bands goes without.
    """
    wanted = rank_within(treated.select("acct", *bands), bands, [F.col("acct")], "_n")
    offered = rank_within(pool.select("acct", *bands).withColumn("_u", uniform_draw(f"matched:{seed}")), bands,
                          [F.col("_u"), F.col("acct")], "_m")
    offered = offered.select(F.col("acct").alias("control"), "_m", *[F.col(b).alias(f"_{b}") for b in bands])
    same = reduce(lambda a, b: a & b, [F.col(b).eqNullSafe(F.col(f"_{b}")) for b in bands], F.col("_n") == F.col("_m"))
    return wanted.join(offered, same, "left").select("acct", *bands, "control")


def campaign_audience(treatment_any: DataFrame, treatment_all: DataFrame, controls: DataFrame) -> DataFrame:
    """Distinct union of both treatments and all control arms, with each account's role."""
    treated = treatment_any.select("acct").unionByName(treatment_all.select("acct")).distinct()
    control = controls.select("acct").distinct().join(treated, "acct", "left_anti")
    return (treated.withColumn("role", F.lit("treatment"))
            .unionByName(control.withColumn("role", F.lit("control"))))


# Rank tiers: tags that qualify an account only up to a rank (None = whole list).
TIERS = (
    (("tag_active_wealth_click", "tag_protection_spend"), 1_000_000),
    (("tag_active_insurance_buyer", "tag_brokerage_buyer"), 3_500_000),
    (("tag_fund_buyer", "tag_fund_plan", "tag_stock_click", "tag_page_view"), None),
)
EXPLORE_RANK = 1_000_000
EXPLORE_SIZE = 20_000


def _tier_condition(tiers) -> Column:
    cond = F.lit(False)
    for names, max_rank in tiers:
        t = F.col("tag").isin(list(names))
        if max_rank is not None:
            t = t & (F.col("idx") <= max_rank)
        cond = cond | t
    return cond


def tiered_audience(contacts: DataFrame, catalog: DataFrame, tiers=TIERS, explore: int = EXPLORE_SIZE,
                    explore_rank: int = EXPLORE_RANK, seed: int | str = 0) -> DataFrame:
    """Rank tiers crossed with tags, plus a random sample of app-active top accounts."""
    listed = contacts.select("acct", "idx")
    tiered = listed.join(catalog, "acct").where(_tier_condition(tiers)).select("acct")
    top_active = (rank_cutoff(listed, explore_rank)
                  .join(tags_of(catalog, "tag_app_active"), "acct", "left_semi").select("acct"))
    explored = sample_about(top_active, explore, seed=f"explore:{seed}")
    return tiered.unionByName(explored).distinct()


PACK_SEPARATOR = "&,"
PACK_SIZE = 1_000


def packed_shards(audience: DataFrame, k: int = 2, sep: str = PACK_SEPARATOR, seed: int | str = 0,
                  prefix_chars: int = 2) -> DataFrame:
    """Split an audience into ``k`` random shards and pack each into one sorted string.

    Packing runs in two levels: accounts are first packed per shard and key
    prefix (many small groups, sorted in parallel), then each shard joins its
    already-sorted pieces in prefix order. Byte order of UTF-8 strings is code
    point order, so concatenating pieces in prefix order keeps the whole
    string sorted.
    """
    shards = random_shards(audience.select("acct").distinct(), k, seed=f"pack:{seed}")
    pieces = (shards.withColumn("prefix", F.substring("acct", 1, prefix_chars))
              .groupBy("shard", "prefix")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.array_join(F.array_sort(F.collect_list("acct")), sep).alias("piece")))
    return pieces.groupBy("shard").agg(
        F.sum("n").alias("n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("prefix", "piece"))), lambda x: x["piece"]),
                     sep).alias("packed"))


def delivery_packs(audience: DataFrame, size: int = PACK_SIZE, sep: str = PACK_SEPARATOR) -> DataFrame:
    """``pack, n, packed``: the audience in text rows of at most ``size`` accounts, so that only their number grows."""
    numbered = rank_rows(audience.select("acct").distinct(), [F.col("acct")], "_n")
    return (numbered.groupBy((F.floor((F.col("_n") - 1) / size) + 1).alias("pack"))
            .agg(F.count(F.lit(1)).alias("n"), F.array_join(F.array_sort(F.collect_list("acct")), sep).alias("packed")))


def unpack_shards(packed: DataFrame, sep: str = PACK_SEPARATOR) -> DataFrame:
    """Inverse of :func:`packed_shards`: one row per account with its shard."""
    import re
    return packed.select("shard", F.explode(F.split("packed", re.escape(sep))).alias("acct"))
