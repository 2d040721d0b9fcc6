"""Ranked, contact and delivery lists.

A score table ``(acct, prob1)`` is cut at a threshold, ranked globally with
the range rank of :mod:`audience_engine.operators.ranking`, suppressed by a
:class:`~audience_engine.settings.SuppressionPolicy`, reranked, and finally
mapped back to each account's original spelling for sending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.dates import in_last_days
from audience_engine.functions.draws import uniform_draw
from audience_engine.functions.keys import with_account
from audience_engine.operators.components import components
from audience_engine.operators.joins import restore_original_key as _restore
from audience_engine.operators.ranking import bucket_of, global_rank, random_rank, rerank
from audience_engine.operators.shaping import rank_cutoff, score_cutoff
from audience_engine.plans.tags import EventTag
from audience_engine.settings import BARRED_REGION, HOLDOUT_DAYS, PRODUCT_SITE_PATTERN, SuppressionPolicy
from audience_engine.sources.bookings import readable_bookings
from audience_engine.sources.snapshots import read_lookback, read_snapshot

SCORE_SALT = "score"
QUINTILES = 5
VISITOR_DAYS = 30


def stand_in_scores(population: DataFrame) -> DataFrame:
    """``prob1 = u('score', acct)``: a reproducible score for list jobs without a model."""
    return population.select("acct", uniform_draw(SCORE_SALT).alias("prob1"))


def site_visitors(events: DataFrame, as_of, pattern: str = PRODUCT_SITE_PATTERN, days: int = VISITOR_DAYS) -> DataFrame:
    """Accounts that viewed a product-site page in the last ``days`` days."""
    spec = EventTag("visitor", "web_view", days, url_pattern=pattern)
    rows = read_lookback(events, as_of, days)
    return with_account(rows.where(spec.condition(as_of))).select("acct").distinct()


def ranked_list(scores: DataFrame, visitors: DataFrame, threshold: float, features: DataFrame | None = None,
                k: int = QUINTILES) -> DataFrame:
    """Cut, rank, bucket and flag site visitors.

    ``group_no`` uses the list's own size, so no row falls outside 1..k.
    """
    kept = score_cutoff(scores, threshold)
    ranked = global_rank(kept)
    total = ranked.count()
    out = (ranked.join(visitors.select("acct").distinct().withColumn("is_visitor", F.lit(1)), "acct", "left")
           .select("acct", "prob1", "rn",
                   (bucket_of("rn", total, k) if total else F.lit(None)).cast("int").alias("group_no"),
                   F.coalesce(F.col("is_visitor"), F.lit(0)).alias("is_visitor")))
    if features is not None:
        out = out.join(features, "acct", "left")
    return out


def region_activity(traffic: DataFrame, as_of, region: str = BARRED_REGION, days: int = 30) -> DataFrame:
    """Last 30 days of traffic: recency and rows whose province or city is the region."""
    rows = with_account(read_lookback(traffic, as_of, days))
    barred = F.coalesce((F.col("province") == region) | (F.col("city") == region), F.lit(False))
    return rows.groupBy("acct").agg(
        F.datediff(F.lit(as_of), F.max("dt")).cast("int").alias("last_visit_days"),
        F.count(F.when(barred, 1)).alias("barred_rows"))


def _bookers_to_drop(bookings: DataFrame, as_of, mode: str, holdout_days) -> DataFrame:
    rows = readable_bookings(bookings)
    if mode == "before_as_of":
        rows = rows.where(F.col("booked_day") < F.lit(as_of))
    elif mode == "not_holdout":
        rows = rows.where(~F.col("booked_day").isin(list(holdout_days)))
    else:
        raise ValueError(mode)
    return rows.select("acct").distinct()


def contact_list(ranked: DataFrame, bookings: DataFrame, traffic: DataFrame, as_of, policy: SuppressionPolicy,
                 holdout_days=HOLDOUT_DAYS) -> DataFrame:
    """Cap the rank, drop bookers and barred-region or stale accounts, rerank."""
    activity = region_activity(traffic, as_of, policy.barred_region, policy.region_days)
    cand = (rank_cutoff(ranked, policy.rank_cap, "rn").select("acct", "prob1", "rn")
            .join(_bookers_to_drop(bookings, as_of, policy.drop_bookers, holdout_days), "acct", "left_anti")
            .join(activity, "acct", "left")
            .where(F.coalesce(F.col("barred_rows"), F.lit(0)) == 0))
    if policy.require_recent_traffic:
        cand = cand.where(F.col("last_visit_days").isNotNull())
    if policy.max_days_since_visit is not None:
        cand = cand.where(F.col("last_visit_days") <= policy.max_days_since_visit)
    out = rerank(cand, by="rn", out="idx")
    cols = ["idx", "acct", "rn"]
    if policy.emit_last_visit:
        out = out.withColumn("mall_last_visit", F.col("last_visit_days"))
        cols.append("mall_last_visit")
    return out.select(*cols)


def restore_original_key(df: DataFrame, profiles: DataFrame, as_of) -> DataFrame:
    """Each key's smallest raw spelling in the profile snapshot."""
    spellings = with_account(read_snapshot(profiles, as_of)).select("acct", "raw_acct")
    return _restore(df, spellings)


def delivery_list(contacts: DataFrame, bookings: DataFrame, profiles: DataFrame, as_of,
                  *blocklists: DataFrame) -> DataFrame:
    """Drop every booker and listed account, then emit original spellings."""
    any_booker = with_account(bookings).select("acct")
    kept = contacts.select("acct").join(any_booker, "acct", "left_anti")
    for bl in blocklists:
        kept = kept.join(bl.select("acct"), "acct", "left_anti")
    return restore_original_key(kept, profiles, as_of).select("raw_acct")


SPEND_THRESHOLD = 50_000
POOL_SIZE = 50_000


def one_message_per_person(contacts: DataFrame, profiles: DataFrame, bookings: DataFrame) -> DataFrame:
    """``acct, person, listed, keep``: which listed account of each person to message, the best-ranked one.

    Accounts that share a contact token, directly or through others, are one
    person, named by the smallest account. Blank tokens tie nothing, nor do
    rows whose account is the text ``null``.
    """
    ties = (with_account(profiles.select("raw_acct", "contact_token").unionByName(
        bookings.select("raw_acct", "contact_token")))
        .where(F.col("contact_token").rlike(r"\S") & (F.col("acct") != "null")).select("acct", "contact_token").distinct())
    # Each account is tied to the first one of its token, so that a shared token gives no pairs.
    first = ties.groupBy("contact_token").agg(F.min("acct").alias("b"))
    persons = components(ties.join(first, "contact_token").select(F.col("acct").alias("a"), "b"))
    named = (contacts.select("acct", "idx").join(persons.withColumnRenamed("node", "acct"), "acct", "left")
             .select("acct", "idx", F.coalesce("component", "acct").alias("person")))
    best = named.groupBy("person").agg(F.count(F.lit(1)).alias("listed"), F.min("idx").alias("best"))
    return named.join(best, "person").select("acct", "person", "listed",
                                             F.when(F.col("idx") == F.col("best"), 1).otherwise(0).alias("keep"))


def spender_control_pool(eligible: DataFrame, lines: DataFrame, traffic: DataFrame, as_of,
                         region: str = BARRED_REGION, threshold: float = SPEND_THRESHOLD, n: int = POOL_SIZE,
                         seed: int | str = 0) -> DataFrame:
    """Eligible big spenders seen within a week and never in the barred region, in random order."""
    spend = (with_account(lines.where(in_last_days("order_date", as_of, 365) & in_last_days("dt", as_of, 365)
                                      & (F.col("valid_flag") == 1)))
             .groupBy("acct").agg(F.sum("paid").alias("spend"))
             .where(F.col("spend") > threshold).select("acct"))
    activity = region_activity(traffic, as_of, region, 30)
    seen = with_account(read_lookback(traffic, as_of, 7)).select("acct").distinct()
    pool = (eligible.select("acct").join(spend, "acct", "left_semi").join(seen, "acct", "left_semi")
            .join(activity.where(F.col("barred_rows") > 0).select("acct"), "acct", "left_anti"))
    total = pool.count()
    if total > n:
        pool = pool.where(uniform_draw(f"spender-pool:{seed}") < F.lit(n / total))
    return random_rank(pool, seed=f"spender:{seed}")


# --------------------------------------------------------------------------- oracle SQL

_A = "lower(trim(raw_acct, ' '))"

REGION_ACTIVITY_SQL = f"""
SELECT {_A} AS acct, CAST(DATE '2026-07-01' - max(dt) AS INT) AS last_visit_days,
  CAST(count(*) FILTER (WHERE province = 'Calder' OR city = 'Calder') AS BIGINT) AS barred_rows
FROM traffic WHERE dt BETWEEN DATE '2026-07-01' - 30 AND DATE '2026-06-30' AND length({_A}) > 0
GROUP BY 1
"""

RESTORE_ORIGINAL_KEY_SQL = f"""
SELECT {_A} AS acct, min(raw_acct) AS raw_acct FROM profiles
WHERE dt = DATE '2026-06-30' AND length({_A}) > 0 GROUP BY 1
"""


def ranked_list_sql(scoring_sql: str, threshold: float) -> str:
    from audience_engine.functions.draws import draw_sql
    return f"""
WITH pop AS ({scoring_sql}),
s AS (SELECT acct, {draw_sql('score')} AS prob1 FROM pop),
k AS (SELECT acct, prob1, row_number() OVER (ORDER BY prob1 DESC, acct) AS rn FROM s WHERE prob1 > {threshold}),
n AS (SELECT count(*) AS n FROM k),
v AS (SELECT DISTINCT {_A} AS acct FROM finance_events WHERE kind = 'web_view'
      AND dt BETWEEN DATE '2026-07-01' - 30 AND DATE '2026-06-30' AND regexp_matches(url, 'licai.shopmall.test'))
SELECT k.acct, k.prob1, CAST(k.rn AS BIGINT) AS rn, CAST(floor((5 * k.rn + n.n - 1) / n.n) AS INT) AS group_no,
  CASE WHEN v.acct IS NOT NULL THEN 1 ELSE 0 END AS is_visitor
FROM k CROSS JOIN n LEFT JOIN v ON k.acct = v.acct
"""


def contact_list_sql(ranked_sql: str, policy: SuppressionPolicy) -> str:
    from audience_engine.plans.population import BOOKINGS_CTE
    if policy.drop_bookers == "before_as_of":
        drop = "booked_day < DATE '2026-07-01'"
    else:
        drop = "booked_day NOT IN (DATE '2026-07-02', DATE '2026-07-03')"
    conds = ["coalesce(a.barred_rows, 0) = 0", f"r.rn <= {policy.rank_cap}"]
    if policy.require_recent_traffic:
        conds.append("a.last_visit_days IS NOT NULL")
    if policy.max_days_since_visit is not None:
        conds.append(f"a.last_visit_days <= {policy.max_days_since_visit}")
    extra = ", a.last_visit_days AS mall_last_visit" if policy.emit_last_visit else ""
    return f"""
WITH {BOOKINGS_CTE}, r AS ({ranked_sql}), a AS ({REGION_ACTIVITY_SQL}),
c AS (
  SELECT r.acct, r.rn, r.prob1{extra} FROM r LEFT JOIN a ON r.acct = a.acct
  WHERE {' AND '.join(conds)} AND r.acct NOT IN (SELECT acct FROM b WHERE {drop})
)
SELECT CAST(row_number() OVER (ORDER BY prob1 DESC, acct) AS BIGINT) AS idx, acct, rn{', mall_last_visit' if extra else ''}
FROM c
"""
