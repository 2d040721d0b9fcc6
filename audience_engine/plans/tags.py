"""Behavioural tags.

A tag maps a source table and ``as_of`` to a set of accounts. Each preset below
is a declarative :class:`EventTag` or trade-snapshot rule. :func:`tag_catalog`
evaluates all of them with one aggregation per source table (conditional
``max`` flags per account) and unpivots the flags into a long
``(acct, tag)`` table, instead of one scan and one shuffle per tag.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.dates import days_before, in_last_days, in_range
from audience_engine.functions.keys import with_account
from audience_engine.operators.lineage import checked_broadcast, freeze
from audience_engine.operators.ranking import values_at_ranks
from audience_engine.operators.shaping import total_above
from audience_engine.settings import BARRED_REGION, PRODUCT_SITE_PATTERN
from audience_engine.sources.snapshots import read_lookback, read_snapshot


@dataclass(frozen=True)
class EventTag:
    """Accounts with a finance-app event of ``kind`` in the last ``days`` days.

    ``end_offset`` moves the window back (the asset estimate is read two weeks
    earlier than the other tags); ``url_pattern`` is an unanchored regular
    expression; ``status`` and ``min_amount`` (strict) narrow the rows.
    """

    name: str
    kind: str
    days: int
    end_offset: int = 0
    url_pattern: str | None = None
    status: int | None = None
    min_amount: float | None = None

    def matches(self) -> Column:
        """Whether an event counts for the tag, whenever it was."""
        cond = F.col("kind") == self.kind
        if self.url_pattern is not None:
            cond = cond & F.coalesce(F.col("url").rlike(self.url_pattern), F.lit(False))
        if self.status is not None:
            cond = cond & (F.col("status") == self.status)
        if self.min_amount is not None:
            cond = cond & (F.col("amount") > F.lit(self.min_amount))
        return F.coalesce(cond, F.lit(False))

    def condition(self, as_of) -> Column:
        return self.matches() & in_last_days("dt", as_of, self.days, self.end_offset)


APP_ACTIVE = EventTag("tag_app_active", "app_open", 7)
HIGH_ASSETS = EventTag("tag_high_assets", "asset_estimate", 7, end_offset=14, min_amount=500_000)
FUND_PLAN = EventTag("tag_fund_plan", "fund_plan", 365, status=1)
STOCK_CLICK = EventTag("tag_stock_click", "stock_click", 30)
PAGE_VIEW = EventTag("tag_page_view", "web_view", 30, url_pattern=PRODUCT_SITE_PATTERN)
WEALTH_CLICK = EventTag("tag_wealth_click", "wealth_click", 7)
WEALTH_CLICK_30 = EventTag("wealth_click_30d", "wealth_click", 30)
APP_30 = EventTag("app_30d", "app_open", 30)
WEB_30 = EventTag("web_30d", "web_view", 30)
WEALTH_SEARCH_30 = EventTag("wealth_search_30d", "wealth_search", 30)
CAMPAIGN_CLICK_90 = EventTag("campaign_click_90d", "campaign_click", 90)

PROTECTION_DAYS = 7
PROTECTION_TOTAL = 40
PEAK_HOLDING_TOTAL = 100_000
HOLDING_400K = 400_000
PURCHASE = "purch"

# The twelve behavioural tags, by name.
TAG_NAMES = (
    "tag_app_active", "tag_high_assets", "tag_fund_buyer", "tag_fund_plan", "tag_stock_click",
    "tag_page_view", "tag_wealth_click", "tag_peak_holding", "tag_active_wealth_click",
    "tag_protection_spend", "tag_active_insurance_buyer", "tag_brokerage_buyer",
)
EXTRA_TAG_NAMES = ("app_30d", "web_30d", "wealth_click_30d", "wealth_search_30d", "campaign_click_90d",
                   "holding_400k")


def event_tag(events: DataFrame, as_of, spec: EventTag) -> DataFrame:
    rows = read_lookback(events, as_of, spec.days, end_offset=spec.end_offset)
    return with_account(rows.where(spec.condition(as_of))).select("acct").distinct()


def tag_app_active(events: DataFrame, as_of) -> DataFrame:
    """Used the finance app in the last 7 days."""
    return event_tag(events, as_of, APP_ACTIVE)


def tag_high_assets(events: DataFrame, as_of) -> DataFrame:
    """An asset estimate above 500,000 in the week ending 14 days before ``as_of``."""
    return event_tag(events, as_of, HIGH_ASSETS)


def tag_fund_plan(events: DataFrame, as_of) -> DataFrame:
    """An active fund plan in any partition of the last 365 days."""
    return event_tag(events, as_of, FUND_PLAN)


def tag_stock_click(events: DataFrame, as_of) -> DataFrame:
    """Clicked stock content in the last 30 days."""
    return event_tag(events, as_of, STOCK_CLICK)


def tag_page_view(events: DataFrame, as_of, pattern: str = PRODUCT_SITE_PATTERN) -> DataFrame:
    """Requested a page of the product site in the last 30 days."""
    return event_tag(events, as_of, EventTag("tag_page_view", "web_view", 30, url_pattern=pattern))


def tag_wealth_click(events: DataFrame, as_of) -> DataFrame:
    """Clicked wealth content in the last 7 days."""
    return event_tag(events, as_of, WEALTH_CLICK)


def tag_active_wealth_click(events: DataFrame, as_of) -> DataFrame:
    """App-active, and a wealth click in the last 30 days."""
    return tag_app_active(events, as_of).join(event_tag(events, as_of, WEALTH_CLICK_30), "acct", "left_semi")


def tag_protection_spend(events: DataFrame, as_of, days: int = PROTECTION_DAYS,
                         total: float = PROTECTION_TOTAL) -> DataFrame:
    """Protection premiums over the last 7 daily partitions sum above 40."""
    rows = with_account(read_lookback(events, as_of, days).where(F.col("kind") == "protection_order"))
    return total_above(rows, "amount", total)


def trade_snapshot(trades: DataFrame, as_of) -> DataFrame:
    """Purchase rows of the trade snapshot of ``as_of - 1``; ``tx_type`` compares exactly."""
    return with_account(read_snapshot(trades, as_of).where(F.col("tx_type") == PURCHASE))


def _trade_cond(as_of, product_line: str, days: int | None) -> Column:
    cond = F.col("product_line") == product_line
    if days is not None:
        cond = cond & in_last_days(F.to_date("trade_ts"), as_of, days)
    return F.coalesce(cond, F.lit(False))


def trade_tag(trades: DataFrame, as_of, product_line: str, days: int | None) -> DataFrame:
    return trade_snapshot(trades, as_of).where(_trade_cond(as_of, product_line, days)).select("acct").distinct()


def tag_fund_buyer(trades: DataFrame, as_of) -> DataFrame:
    """The snapshot holds a fund purchase from the last 365 days."""
    return trade_tag(trades, as_of, "fund", 365)


def tag_active_insurance_buyer(events: DataFrame, trades: DataFrame, as_of) -> DataFrame:
    """App-active, and the snapshot holds an insurance purchase from the last 900 days."""
    return tag_app_active(events, as_of).join(trade_tag(trades, as_of, "insurance", 900), "acct", "left_semi")


def tag_brokerage_buyer(trades: DataFrame, as_of) -> DataFrame:
    """The snapshot holds a brokerage purchase of any age."""
    return trade_tag(trades, as_of, "brokerage", None)


def peak_daily_total(holdings: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Largest one-day total holding per account, and its earliest day.

    The first aggregate is keyed by (account, day), which spreads a large
    account over its days before the per-account maximum.
    """
    daily = (with_account(read_lookback(holdings, as_of, days))
             .groupBy("acct", "dt").agg(F.sum("amount").alias("total")))
    best = daily.groupBy("acct").agg(F.max(F.struct(F.col("total"), F.negative(F.unix_date("dt")).alias("d")))
                                     .alias("m"))
    return best.select(
        "acct",
        F.col("m.total").cast("double").alias("peak"),
        F.when(F.col("m.total").isNotNull(), F.date_from_unix_date(-F.col("m.d"))).alias("peak_day"),
    )


def tag_peak_holding(holdings: DataFrame, as_of, threshold: float = PEAK_HOLDING_TOTAL) -> DataFrame:
    """Peak daily holding in the last 365 days above 100,000."""
    return peak_daily_total(holdings, as_of).where(F.col("peak") > threshold).select("acct")


def tag_insurance_count_total(trades: DataFrame, as_of, min_orders: int = 5, min_total: float = 100_000,
                              days: int = 365) -> DataFrame:
    """At least ``min_orders`` insurance purchases in a year totalling above ``min_total``."""
    rows = trade_snapshot(trades, as_of).where(_trade_cond(as_of, "insurance", days))
    return (rows.groupBy("acct").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("double").alias("total"))
            .where((F.col("orders") >= min_orders) & (F.col("total") > min_total)))


# --------------------------------------------------------------------------- compound tags

LOGIN_DAYS = 15
HIGH_ASSET_LEVEL = 500_000
CASH_CONTRIBUTION = 250


def tag_login_high_assets(events: DataFrame, as_of, login_days: int = LOGIN_DAYS,
                          assets: float = HIGH_ASSET_LEVEL, asset_days: int = 30) -> DataFrame:
    """Logged in within ``login_days`` days and had an asset estimate of at least ``assets``
    within ``asset_days`` days; one aggregation over one scan of the events."""
    longest = max(login_days, asset_days)
    rows = with_account(read_lookback(events, as_of, longest).where(F.col("kind").isin("login", "asset_estimate")))
    login = (F.col("kind") == "login") & in_last_days("dt", as_of, login_days)
    rich = ((F.col("kind") == "asset_estimate") & in_last_days("dt", as_of, asset_days)
            & (F.col("amount") >= F.lit(assets)))
    flags = rows.groupBy("acct").agg(F.max(F.coalesce(login, F.lit(False)).cast("int")).alias("l"),
                                     F.max(F.coalesce(rich, F.lit(False)).cast("int")).alias("r"))
    return flags.where((F.col("l") == 1) & (F.col("r") == 1)).select("acct")


LOGIN_15 = EventTag("login_15d", "login", LOGIN_DAYS)


def tag_login_recent(events: DataFrame, as_of) -> DataFrame:
    """Logged in to the finance app in the last 15 days."""
    return event_tag(events, as_of, LOGIN_15)


def tag_login_peak_holding(events: DataFrame, holdings: DataFrame, as_of,
                           threshold: float = HIGH_ASSET_LEVEL) -> DataFrame:
    """Logged in within 15 days, with a peak daily holding of at least ``threshold`` in the last year."""
    rich = peak_daily_total(holdings, as_of).where(F.col("peak") >= threshold).select("acct")
    return rich.join(tag_login_recent(events, as_of), "acct", "left_semi")


def tag_search_high_assets(events: DataFrame, as_of, assets: float = HIGH_ASSET_LEVEL, days: int = 30) -> DataFrame:
    """Searched for wealth products and had an asset estimate of at least ``assets``, both within ``days`` days."""
    rows = with_account(read_lookback(events, as_of, days).where(
        (F.col("kind") == "wealth_search") | ((F.col("kind") == "asset_estimate") & (F.col("amount") >= assets))))
    kinds = rows.groupBy("acct").agg(F.min("kind").alias("a"), F.max("kind").alias("b"))
    return kinds.where("a != b").select("acct")


def tag_cash_trades(trades: DataFrame, as_of) -> DataFrame:
    """Present among the cash-account trades of the snapshot, whatever the trade."""
    return with_account(read_snapshot(trades, as_of).where(F.col("product_line") == "cash")).select("acct").distinct()


def tag_cash_contributor(trades: DataFrame, events: DataFrame, as_of, days: int = 30,
                         total: float = CASH_CONTRIBUTION, login_days: int = 7) -> DataFrame:
    """Cash-account purchases in the snapshot totalling at least ``total`` over the last
    ``days`` days, by accounts that logged in within ``login_days`` days."""
    cash = trade_snapshot(trades, as_of).where(_trade_cond(as_of, "cash", days))
    contributors = total_above(cash, "amount", total, strict=False)
    logins = event_tag(events, as_of, EventTag("login", "login", login_days))
    return contributors.join(logins, "acct", "left_semi")


# Holding bands: the percentage of holders above which each one ends.
TOP_BANDS = (1, 5, 10, 20)


def holding_bands(holdings: DataFrame, as_of, percents=TOP_BANDS, days: int = 365) -> DataFrame:
    """``acct, holding, band``: the accounts among the largest holders by their latest daily total.

    An account is in band i if fewer than the i-th of ``percents`` percent of all
    holders have more. That is so from the holding at one rank upwards, so the
    bands are exact and need just these few edges.
    """
    daily = (with_account(read_lookback(holdings, as_of, days)).groupBy("acct", "dt").agg(F.sum("amount").alias("holding")))
    holders = freeze(daily.groupBy("acct").agg(F.max_by("holding", "dt").alias("holding")).where("holding > 0"))
    total = holders.count()
    edges = values_at_ranks(holders, "holding", [-(-p * total // 100) for p in percents]) if total else []
    band = F.coalesce(*[F.when(F.col("holding") >= F.lit(e), i) for i, e in enumerate(edges, 1)], F.lit(None).cast("int"))
    return holders.select("acct", F.col("holding").cast("double").alias("holding"), band.alias("band")).where("band is not null")


def tag_top_holding_band(events: DataFrame, holdings: DataFrame, as_of) -> DataFrame:
    """Accounts in one of the top holding bands that logged in within 15 days."""
    return holding_bands(holdings, as_of).join(tag_login_recent(events, as_of), "acct", "left_semi")


# --------------------------------------------------------------------------- IP ranges

IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
BLOCK_BITS = 16


def ipv4_number(col: str = "ip") -> Column:
    """Dotted IPv4 text as a 32-bit number; NULL unless four parts each 0-255."""
    parts = [F.regexp_extract(F.col(col), IPV4, i).cast("bigint") for i in range(1, 5)]
    ok = F.col(col).rlike(IPV4)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(F.coalesce(ok, F.lit(False)), value)


def tag_ip_region(events: DataFrame, ranges: DataFrame, as_of, region: str = BARRED_REGION,
                  days: int = 30) -> DataFrame:
    """Accounts that logged in from an address inside one of a region's ranges.

    Each range is split into the /16 blocks it covers; logins join their
    block by equality and then test the exact bounds. Ranges do not overlap,
    so the blocks of one region add up to at most 65,536 plus one per range,
    whatever the number of logins.
    """
    logins = (with_account(read_lookback(events, as_of, days).where(F.col("kind") == "login"))
              .select("acct", ipv4_number("ip").alias("addr")).where(F.col("addr").isNotNull())
              .withColumn("block", F.shiftright("addr", BLOCK_BITS)))
    blocks = (ranges.where(F.col("region") == region)
              .select("lo", "hi", F.explode(F.sequence(F.shiftright("lo", BLOCK_BITS),
                                                       F.shiftright("hi", BLOCK_BITS))).alias("block")))
    hit = logins.join(checked_broadcast(blocks), "block").where(F.col("addr").between(F.col("lo"), F.col("hi")))
    return hit.select("acct").distinct()


# --------------------------------------------------------------------------- catalog

CATALOG_EVENT_TAGS = (APP_ACTIVE, HIGH_ASSETS, FUND_PLAN, STOCK_CLICK, PAGE_VIEW, WEALTH_CLICK, WEALTH_CLICK_30,
                      APP_30, WEB_30, WEALTH_SEARCH_30, CAMPAIGN_CLICK_90)


def event_tag_flags(events: DataFrame, as_of, specs=CATALOG_EVENT_TAGS) -> DataFrame:
    """Evaluate many :class:`EventTag` specs in one scan and one aggregation.

    One row per account with such events in the longest window, with a 0/1 column per
    spec and the protection-premium sum of the last seven days.
    """
    longest = max(s.days + s.end_offset for s in specs)
    kinds = {s.kind for s in specs} | {"protection_order"}
    rows = with_account(read_lookback(events, as_of, longest).where(F.col("kind").isin(*sorted(kinds))))
    protection = (F.col("kind") == "protection_order") & in_last_days("dt", as_of, PROTECTION_DAYS)
    return rows.groupBy("acct").agg(
        *[F.max(F.when(s.condition(as_of), 1).otherwise(0)).alias(s.name) for s in specs],
        F.sum(F.when(protection, F.col("amount"))).alias("protection_sum"),
    )


def event_tags(events: DataFrame, as_of, specs) -> DataFrame:
    """Long ``(acct, tag)`` rows for caller-supplied specs, one per account and set tag."""
    return _long(event_tag_flags(events, as_of, specs), [s.name for s in specs])


def _trade_flags(trades: DataFrame, as_of) -> DataFrame:
    return trade_snapshot(trades, as_of).groupBy("acct").agg(
        F.max(F.when(_trade_cond(as_of, "fund", 365), 1).otherwise(0)).alias("tag_fund_buyer"),
        F.max(F.when(_trade_cond(as_of, "insurance", 900), 1).otherwise(0)).alias("insurance_900"),
        F.max(F.when(_trade_cond(as_of, "brokerage", None), 1).otherwise(0)).alias("tag_brokerage_buyer"),
    )


def _long(df: DataFrame, names) -> DataFrame:
    """One ``(acct, tag)`` row per set flag; only the tags an account has are emitted."""
    present = F.filter(F.array(*[F.when(F.col(n) == 1, F.lit(n)) for n in names]), lambda x: x.isNotNull())
    return df.select("acct", F.explode(present).alias("tag"))


def tag_catalog(events: DataFrame, trades: DataFrame, holdings: DataFrame, as_of,
                include_extra: bool = True) -> DataFrame:
    """All tags as one long ``(acct, tag)`` table, one aggregation per source."""
    ev = event_tag_flags(events, as_of).select(
        "acct", *[F.col(n) for n in ("tag_app_active", "tag_high_assets", "tag_fund_plan", "tag_stock_click",
                                      "tag_page_view", "tag_wealth_click")],
        (F.col("tag_app_active") * F.col("wealth_click_30d")).alias("tag_active_wealth_click"),
        F.when(F.col("protection_sum") > PROTECTION_TOTAL, 1).otherwise(0).alias("tag_protection_spend"),
        *[F.col(n) for n in EXTRA_TAG_NAMES[:5]])
    peaks = peak_daily_total(holdings, as_of).select(
        "acct", (F.col("peak") > PEAK_HOLDING_TOTAL).cast("int").alias("tag_peak_holding"),
        (F.col("peak") >= HOLDING_400K).cast("int").alias("holding_400k"))
    flags = (ev.join(_trade_flags(trades, as_of), "acct", "full").join(peaks, "acct", "full")
             .withColumn("tag_active_insurance_buyer", F.col("tag_app_active") * F.col("insurance_900")))
    return _long(flags, TAG_NAMES + (EXTRA_TAG_NAMES if include_extra else ()))


def tags_of(catalog: DataFrame, *names: str) -> DataFrame:
    """Accounts carrying any of the named tags."""
    return catalog.where(F.col("tag").isin(list(names))).select("acct").distinct()


# --------------------------------------------------------------------------- oracle SQL

_EV = "lower(trim(raw_acct, ' '))"


def _event_sql(kind: str, lo: int, hi: int, extra: str = "") -> str:
    return (f"SELECT DISTINCT {_EV} AS acct FROM finance_events WHERE kind = '{kind}' "
            f"AND dt BETWEEN DATE '2026-07-01' - {lo} AND DATE '2026-07-01' - {hi} {extra} "
            f"AND length({_EV}) > 0")


def _trade_sql(line: str, days: int | None) -> str:
    window = "" if days is None else (f"AND CAST(trade_ts AS DATE) BETWEEN DATE '2026-07-01' - {days} "
                                      "AND DATE '2026-06-30'")
    return (f"SELECT DISTINCT {_EV} AS acct FROM fin_trades WHERE dt = DATE '2026-06-30' AND tx_type = 'purch' "
            f"AND product_line = '{line}' {window} AND length({_EV}) > 0")


PEAK_DAILY_TOTAL_SQL = f"""
WITH d AS (
  SELECT {_EV} AS acct, dt, sum(amount) AS total FROM holdings
  WHERE dt BETWEEN DATE '2026-07-01' - 365 AND DATE '2026-06-30' AND length({_EV}) > 0 GROUP BY 1, 2
), m AS (SELECT acct, max(total) AS peak FROM d GROUP BY acct)
SELECT m.acct, CAST(m.peak AS DOUBLE) AS peak,
  (SELECT min(dt) FROM d WHERE d.acct = m.acct AND d.total = m.peak) AS peak_day
FROM m
"""

TAG_SQL = {
    "tag_app_active": _event_sql("app_open", 7, 1),
    "tag_high_assets": _event_sql("asset_estimate", 21, 15, "AND amount > 500000"),
    "tag_fund_buyer": _trade_sql("fund", 365),
    "tag_fund_plan": _event_sql("fund_plan", 365, 1, "AND status = 1"),
    "tag_stock_click": _event_sql("stock_click", 30, 1),
    "tag_page_view": _event_sql("web_view", 30, 1, "AND regexp_matches(url, 'licai.shopmall.test')"),
    "tag_wealth_click": _event_sql("wealth_click", 7, 1),
    "tag_peak_holding": f"SELECT acct FROM ({PEAK_DAILY_TOTAL_SQL}) WHERE peak > 100000",
    "tag_active_wealth_click": (f"SELECT acct FROM ({_event_sql('app_open', 7, 1)}) "
                                f"INTERSECT SELECT acct FROM ({_event_sql('wealth_click', 30, 1)})"),
    "tag_protection_spend": (f"SELECT {_EV} AS acct FROM finance_events WHERE kind = 'protection_order' "
                             f"AND dt BETWEEN DATE '2026-07-01' - 7 AND DATE '2026-06-30' AND length({_EV}) > 0 "
                             "GROUP BY 1 HAVING sum(amount) > 40"),
    "tag_active_insurance_buyer": (f"SELECT acct FROM ({_event_sql('app_open', 7, 1)}) "
                                   f"INTERSECT SELECT acct FROM ({_trade_sql('insurance', 900)})"),
    "tag_brokerage_buyer": _trade_sql("brokerage", None),
}

_EXTRA_SQL = {
    "app_30d": _event_sql("app_open", 30, 1),
    "web_30d": _event_sql("web_view", 30, 1),
    "wealth_click_30d": _event_sql("wealth_click", 30, 1),
    "wealth_search_30d": _event_sql("wealth_search", 30, 1),
    "campaign_click_90d": _event_sql("campaign_click", 90, 1),
    "holding_400k": f"SELECT acct FROM ({PEAK_DAILY_TOTAL_SQL}) WHERE peak >= 400000",
}

TAG_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT acct, '{name}' AS tag FROM ({sql})" for name, sql in {**TAG_SQL, **_EXTRA_SQL}.items())

TAG_LOGIN_HIGH_ASSETS_SQL = (
    f"SELECT acct FROM ({_event_sql('login', 15, 1)}) INTERSECT "
    f"SELECT acct FROM ({_event_sql('asset_estimate', 30, 1, 'AND amount >= 500000')})")

TAG_CASH_CONTRIBUTOR_SQL = f"""
SELECT acct FROM (
  SELECT {_EV} AS acct FROM fin_trades WHERE dt = DATE '2026-06-30' AND tx_type = 'purch' AND product_line = 'cash'
    AND CAST(trade_ts AS DATE) BETWEEN DATE '2026-07-01' - 30 AND DATE '2026-06-30' AND length({_EV}) > 0
  GROUP BY 1 HAVING sum(amount) >= 250)
INTERSECT SELECT acct FROM ({_event_sql('login', 7, 1)})
"""

TAG_INSURANCE_COUNT_TOTAL_SQL = f"""
SELECT {_EV} AS acct, CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS DOUBLE) AS total
FROM fin_trades WHERE dt = DATE '2026-06-30' AND tx_type = 'purch' AND product_line = 'insurance'
  AND CAST(trade_ts AS DATE) BETWEEN DATE '2026-07-01' - 365 AND DATE '2026-06-30' AND length({_EV}) > 0
GROUP BY 1 HAVING count(*) >= 5 AND sum(amount) > 100000
"""

TAG_IP_REGION_SQL = f"""
WITH l AS (
  SELECT {_EV} AS acct, regexp_extract(ip, '{IPV4}', ['a', 'b', 'c', 'd']) AS p FROM finance_events
  WHERE kind = 'login' AND dt BETWEEN DATE '2026-07-01' - 30 AND DATE '2026-06-30'
    AND length({_EV}) > 0 AND regexp_matches(ip, '{IPV4}')
), n AS (
  SELECT acct, CAST(p.a AS BIGINT) a, CAST(p.b AS BIGINT) b, CAST(p.c AS BIGINT) c, CAST(p.d AS BIGINT) d FROM l
), v AS (SELECT acct, a * 16777216 + b * 65536 + c * 256 + d AS addr FROM n WHERE a <= 255 AND b <= 255 AND c <= 255 AND d <= 255)
SELECT DISTINCT v.acct FROM v JOIN ip_ranges r ON v.addr BETWEEN r.lo AND r.hi WHERE r.region = 'Calder'
"""

TAG_TOP_HOLDING_BAND_SQL = f"""
WITH h AS (SELECT {_EV} AS acct, dt, amount FROM holdings
  WHERE dt BETWEEN DATE '2026-07-01' - 365 AND DATE '2026-06-30' AND length({_EV}) > 0),
l AS (SELECT acct, max(dt) AS dt FROM h GROUP BY acct),
t AS (SELECT acct, sum(amount) AS holding FROM h JOIN l USING (acct, dt) GROUP BY acct HAVING sum(amount) > 0),
s AS (SELECT acct, holding, (rank() OVER (ORDER BY holding DESC) - 1) / count(*) OVER () AS above FROM t)
SELECT acct, CAST(holding AS DOUBLE) AS holding, CASE WHEN above < 0.01 THEN 1 WHEN above < 0.05 THEN 2
  WHEN above < 0.1 THEN 3 ELSE 4 END AS band
FROM s WHERE above < 0.2 AND acct IN ({_event_sql('login', 15, 1)})
"""
