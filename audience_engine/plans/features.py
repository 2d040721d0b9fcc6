"""Per-account features.

Order lines are the largest table, and one wholesale account can hold a large
share of them. The features therefore come from a single scan of the longest
window with a flag for the shorter one, aggregated in two levels: first per
``(acct, parent_order_id)``, which spreads a hot account over its many orders
and turns every distinct-order count into a plain flag, then per ``acct`` with
map-side partial aggregation. No ``count(distinct)`` (and so no ``Expand``)
appears in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.dates import day, days_before, days_since, in_last_days, in_range
from audience_engine.functions.keys import with_account
from audience_engine.functions.predicates import (
    SegmentSpec, binary_flag, enterprise_order, guard_range, recode_domain, segment_predicate, segment_sql,
)
from audience_engine.operators.joins import lookup_flag
from audience_engine.operators.lineage import checked_broadcast
from audience_engine.operators.shaping import fill_defaults
from audience_engine.sources.snapshots import read_by_business_date, read_lookback, read_snapshot

SHORT_HORIZON = 365
LONG_HORIZON = 1825
HORIZONS = (SHORT_HORIZON, LONG_HORIZON)

# Member levels kept as they are; any other level becomes -1.
MEMBER_LEVELS = (10, 33, 34, 50, 56, 61, 62, 90, 105, 110)

# Premium spirits brands of the high-end alcohol segment.
PREMIUM_ALCOHOL_BRANDS = ("Mount Qiran", "Silver Fen", "Old Harrow", "Duke Alder")
PREMIUM_UNIT_PRICE = 600
# Item-name phrases of phone top-ups (regular-expression alternatives).
TOPUP_PATTERN = "top-up|recharge voucher|prepaid credit"
GIFT_CARD_BRAND = "Cardwell E-Card"
DEPOSIT_ITEM_PATTERN = "Deposit Item"
ART_LEVEL1 = ("Stamps & Coins", "Art")
ART_LEVEL3 = ("Paintings", "Collectibles", "Antiques", "Calligraphy")

PRICE_MEASURES = ("amt", "cnt", "max_price", "mean_price")

SEGMENTS = (
    SegmentSpec("train", ((("cat2", ("Ground Transport",)), ("cat3", ("Rail Tickets",))),)),
    SegmentSpec("train_insure", ((("cat2", ("Ground Transport",)), ("cat3", ("Rail Insurance",))),)),
    SegmentSpec("domestic_flight", ((("cat2", ("Flights",)), ("cat3", ("Domestic Flights",))),)),
    SegmentSpec("international_flight", ((("cat2", ("Flights",)), ("cat3", ("International Flights",))),)),
    SegmentSpec("return_flight", ((("cat2", ("Flights",)), ("cat3", ("Flight Packages",))),)),
    SegmentSpec("flight", ((("cat2", ("Flights",)),
                            ("cat3", ("Domestic Flights", "International Flights", "Flight Packages"))),)),
    SegmentSpec("service_flight", ((("cat2", ("Flights",)), ("cat3", ("Airport Services",))),)),
    SegmentSpec("wine", ((("cat1", ("Alcohol",)),),), PRICE_MEASURES),
    SegmentSpec("high_wine", ((("cat1", ("Alcohol",)), ("brand", PREMIUM_ALCOHOL_BRANDS),
                               ("unit_price", ">", PREMIUM_UNIT_PRICE)),), PRICE_MEASURES),
    SegmentSpec("jewellery", ((("cat1", ("Jewellery",)),),), PRICE_MEASURES),
    SegmentSpec("luxury", ((("is_luxury", (1,)),),), PRICE_MEASURES),
    SegmentSpec("topup", ((("cat2", ("Phone Top-up",)),), (("item_name", "~", TOPUP_PATTERN),)),
                PRICE_MEASURES, paid_thresholds=(100, 200)),
    SegmentSpec("giftcard", ((("cat3", ("Store Cards",)),), (("brand", (GIFT_CARD_BRAND,)),)), count_invalid=True),
    SegmentSpec("auction", ((("cat1", ("Auctions",)),),), count_invalid=True),
    SegmentSpec("margin", ((("item_name", "~", DEPOSIT_ITEM_PATTERN),),), count_invalid=True),
    SegmentSpec("art", ((("cat1", ART_LEVEL1),), (("cat3", ART_LEVEL3),)), count_invalid=True),
)

TRAFFIC_METRICS = ("pv", "clicks", "searches", "visits", "item_pages", "skus", "cart_adds", "duration")
TRAFFIC_WINDOWS = (365, 180, 90, 30, 7, 3, 1)

LINE_COLUMNS = ("acct", "parent_order_id", "order_date", "sku_id", "cat1", "cat2", "cat3", "brand", "paid",
                "is_valid", "is_cancel", "is_luxury", "is_enterprise")


# --------------------------------------------------------------------------- profile

def profile_features(profiles: DataFrame, as_of) -> DataFrame:
    """Collapse each account's snapshot rows, then clean the codes.

    Duplicates collapse column by column (max or min), and the cleaning rules
    apply to the collapsed values.
    """
    snap = with_account(read_snapshot(profiles, as_of))
    collapsed = snap.groupBy("acct").agg(
        F.max("gender").alias("gender"),
        F.max(days_since(as_of, "birthday") / F.lit(365)).alias("age"),
        F.min(days_since(as_of, "reg_ts")).alias("reg_days"),
        F.max("user_lv_cd").alias("user_lv_cd"),
        F.max("reg_user_type_cd").alias("reg_user_type_cd"),
        F.min(days_since(as_of, "last_login_ts")).alias("last_login_days"),
        F.min(days_since(as_of, "last_order_ts")).alias("last_ord_days"),
    )
    return collapsed.select(
        "acct",
        recode_domain("gender", (0, 1), 2).cast("int").alias("gender"),
        guard_range("age", 0, 99, -1.0).cast("double").alias("age"),
        F.coalesce("reg_days", F.lit(36500)).cast("int").alias("reg_days"),
        recode_domain("user_lv_cd", MEMBER_LEVELS, -1).cast("int").alias("user_lv_cd"),
        F.coalesce("reg_user_type_cd", F.lit(-99)).cast("int").alias("reg_user_type_cd"),
        F.coalesce("last_login_days", F.lit(-1)).cast("int").alias("last_login_days"),
        F.coalesce("last_ord_days", F.lit(-1)).cast("int").alias("last_ord_days"),
    )


PROFILE_FEATURES_SQL = """
WITH snap AS (
  SELECT lower(trim(raw_acct, ' ')) AS acct, * FROM profiles
  WHERE dt = DATE '2026-06-30' AND length(lower(trim(raw_acct, ' '))) > 0
), c AS (
  SELECT acct, max(gender) g, max((DATE '2026-07-01' - birthday) / 365) age,
         min(DATE '2026-07-01' - CAST(reg_ts AS DATE)) reg_days, max(user_lv_cd) lv,
         max(reg_user_type_cd) rt, min(DATE '2026-07-01' - CAST(last_login_ts AS DATE)) ll,
         min(DATE '2026-07-01' - CAST(last_order_ts AS DATE)) lo
  FROM snap GROUP BY acct
)
SELECT acct,
  CAST(CASE WHEN g IN (0, 1) THEN g ELSE 2 END AS INT) AS gender,
  CAST(CASE WHEN age > 0 AND age < 99 THEN age ELSE -1 END AS DOUBLE) AS age,
  CAST(coalesce(reg_days, 36500) AS INT) AS reg_days,
  CAST(CASE WHEN lv IN (10, 33, 34, 50, 56, 61, 62, 90, 105, 110) THEN lv ELSE -1 END AS INT) AS user_lv_cd,
  CAST(coalesce(rt, -99) AS INT) AS reg_user_type_cd,
  CAST(coalesce(ll, -1) AS INT) AS last_login_days,
  CAST(coalesce(lo, -1) AS INT) AS last_ord_days
FROM c
"""


# --------------------------------------------------------------------------- order lines

def prepare_order_lines(lines: DataFrame, luxury: DataFrame, as_of, days: int = LONG_HORIZON,
                        extra: tuple = ()) -> DataFrame:
    """Windowed lines with clean key and valid, cancel, luxury and enterprise flags.

    The luxury lookup is reduced to distinct SKUs with a brand and broadcast
    only after its row count is checked.
    """
    windowed = with_account(read_by_business_date(lines, as_of, days, "order_date"))
    lux = checked_broadcast(luxury.where(F.col("luxury_brand").isNotNull()).select("sku_id").distinct())
    flagged = lookup_flag(windowed, lux.withColumn("luxury_brand", F.lit(1)), "sku_id", "luxury_brand", "is_luxury")
    cols = [F.col(c) for c in LINE_COLUMNS[:8]] + [F.col("paid")]
    return flagged.select(
        *cols,
        binary_flag("valid_flag").alias("is_valid"),
        binary_flag("cancel_flag").alias("is_cancel"),
        F.col("is_luxury").cast("int").alias("is_luxury"),
        enterprise_order("order_flags").alias("is_enterprise"),
        *[F.col(c) for c in extra],
    )


PREPARE_ORDER_LINES_SQL = """
WITH lux AS (SELECT DISTINCT sku_id FROM luxury_skus WHERE luxury_brand IS NOT NULL)
SELECT lower(trim(l.raw_acct, ' ')) AS acct, l.parent_order_id, l.order_date, l.sku_id, l.cat1, l.cat2, l.cat3,
  l.brand, l.paid,
  CASE WHEN l.valid_flag = 1 THEN 1 ELSE 0 END AS is_valid,
  CASE WHEN l.cancel_flag = 1 THEN 1 ELSE 0 END AS is_cancel,
  CASE WHEN x.sku_id IS NOT NULL THEN 1 ELSE 0 END AS is_luxury,
  CASE WHEN substr(l.order_flags, 40, 1) IN ('1','2','3','4','5','6','7') THEN 1 ELSE 0 END AS is_enterprise
FROM order_lines l LEFT JOIN lux x ON l.sku_id = x.sku_id
WHERE l.order_date BETWEEN DATE '2026-07-01' - 1825 AND DATE '2026-06-30'
  AND l.dt >= DATE '2026-07-01' - 1825 AND length(lower(trim(l.raw_acct, ' '))) > 0
"""


def _in_horizon_sql(as_of, h: int, longest: int) -> str:
    if h >= longest:
        return "true"
    lo = days_before(as_of, h).isoformat()
    return f"(order_date >= DATE'{lo}' AND dt_ >= DATE'{lo}')"


def order_features(prepared: DataFrame, as_of, horizons=HORIZONS, segments=SEGMENTS) -> DataFrame:
    """Overall order measures and segment measures for each horizon.

    ``prepared`` comes from :func:`prepare_order_lines` over the longest horizon
    with ``extra=("dt", "item_name", "unit_price", "discount")``. Output columns
    are ``<measure>_<h>`` and ``<segment>_<measure>_<h>``, plus ``lines_<h>``.

    Each line's segment memberships are evaluated once, into a bitmask. The
    per-order level keeps its buffers narrow: money is summed as exact long
    cents, and every "this order counts for segment s" flag of a horizon is
    one bit of a single ``bit_or`` mask. The aggregate expressions are
    generated as SQL text, which Spark parses in one call each.
    """
    longest = max(horizons)
    bits: list[tuple[str, str, bool]] = []  # (output count name, line test, counts invalid lines)
    for seg in segments:
        bits.append((f"{seg.name}_cnt", segment_sql(seg), seg.count_invalid))
        for t in seg.paid_thresholds:
            bits.append((f"{seg.name}_{t}_cnt", f"({segment_sql(seg)} AND coalesce(paid > {t}, false))", False))
    seg_bit = {seg.name: i for i, (name, _, _) in enumerate(bits) for seg in segments if name == f"{seg.name}_cnt"}
    mask_terms = " + ".join(f"CASE WHEN {test} THEN {1 << i} ELSE 0 END" for i, (_, test, _) in enumerate(bits))
    invalid_ok = sum(1 << i for i, (_, _, inv) in enumerate(bits) if inv)
    lines = prepared.withColumnRenamed("dt", "dt_").selectExpr(
        "acct", "parent_order_id", "order_date", "dt_", "is_valid", "is_cancel", "is_enterprise", "paid",
        "CAST(paid * 100 AS BIGINT) AS paid_c", "CAST(discount * 100 AS BIGINT) AS disc_c",
        "CAST(unit_price * 100 AS BIGINT) AS price_c",
        f"CAST({mask_terms or '0'} AS BIGINT) AS seg_mask")
    level1, level2 = [], []
    for h in horizons:
        hz = _in_horizon_sql(as_of, h, longest)
        v = f"{hz} AND is_valid = 1"
        good = "CASE WHEN is_valid = 1 THEN paid_c ELSE 0 END"
        level1 += [
            f"sum(CASE WHEN {v} THEN paid_c END) AS amt_{h}",
            f"sum(CASE WHEN {v} THEN disc_c END) AS offer_{h}",
            f"sum(CASE WHEN {hz} THEN {good} END) AS gsum_{h}",
            f"count(CASE WHEN {hz} THEN {good} END) AS gcnt_{h}",
            f"max(CASE WHEN {hz} THEN {good} END) AS gmax_{h}",
            f"count(CASE WHEN {hz} THEN 1 END) AS lines_{h}",
            f"count(CASE WHEN {v} THEN 1 END) AS valid_{h}",
            f"count(CASE WHEN {hz} AND is_valid <> 1 THEN 1 END) AS invalid_{h}",
            f"count(CASE WHEN {hz} AND is_cancel = 1 THEN 1 END) AS cancel_{h}",
            f"count(CASE WHEN {hz} AND is_enterprise = 1 THEN 1 END) AS ent_{h}",
        ]
        order = "parent_order_id IS NOT NULL"
        level2 += [
            f"CAST(coalesce(sum(amt_{h}), 0) / 100.0 AS DOUBLE) AS order_amt_{h}",
            f"CAST(coalesce(sum(offer_{h}), 0) / 100.0 AS DOUBLE) AS offer_amt_{h}",
            f"count(CASE WHEN {order} AND lines_{h} > 0 THEN 1 END) AS order_cnt_{h}",
            f"CAST(sum(gsum_{h}) / 100.0 / sum(gcnt_{h}) AS DOUBLE) AS goods_mean_{h}",
            f"CAST(max(gmax_{h}) / 100.0 AS DOUBLE) AS goods_max_{h}",
            f"sum(valid_{h}) AS valid_cnt_{h}", f"sum(invalid_{h}) AS invalid_cnt_{h}",
            f"sum(cancel_{h}) AS cancel_cnt_{h}", f"sum(ent_{h}) AS ent_cnt_{h}", f"sum(lines_{h}) AS lines_{h}",
        ]
        if bits:
            level1.append(f"bit_or(CASE WHEN {hz} THEN CASE WHEN is_valid = 1 THEN seg_mask "
                          f"ELSE seg_mask & {invalid_ok} END END) AS mask_{h}")
        for seg in segments:
            s, b = seg.name, 1 << seg_bit[seg.name]
            in_seg = f"{v} AND (seg_mask & {b}) <> 0"
            level1.append(f"sum(CASE WHEN {in_seg} THEN paid_c END) AS {s}_amt_{h}")
            level2.append(f"CAST(coalesce(sum({s}_amt_{h}), 0) / 100.0 AS DOUBLE) AS {s}_amt_{h}")
            if "max_price" in seg.measures:
                level1 += [f"max(CASE WHEN {in_seg} THEN price_c END) AS {s}_pmax_{h}",
                           f"sum(CASE WHEN {in_seg} THEN price_c END) AS {s}_psum_{h}",
                           f"count(CASE WHEN {in_seg} THEN price_c END) AS {s}_pcnt_{h}"]
                level2 += [f"CAST(max({s}_pmax_{h}) / 100.0 AS DOUBLE) AS {s}_max_price_{h}",
                           f"CAST(sum({s}_psum_{h}) / 100.0 / sum({s}_pcnt_{h}) AS DOUBLE) AS {s}_mean_price_{h}"]
        for i, (name, _, _) in enumerate(bits):
            level2.append(f"count(CASE WHEN {order} AND (mask_{h} & {1 << i}) <> 0 THEN 1 END) AS {name}_{h}")
    per_order = lines.groupBy("acct", "parent_order_id").agg(*[F.expr(e) for e in level1])
    out = per_order.groupBy("acct").agg(*[F.expr(e) for e in level2])
    ordered = ["acct"]
    for h in horizons:
        ordered += [f"{m}_{h}" for m in ("order_amt", "offer_amt", "order_cnt", "goods_mean", "goods_max",
                                         "valid_cnt", "invalid_cnt", "cancel_cnt", "ent_cnt", "lines")]
        for seg in segments:
            ordered += [f"{seg.name}_amt_{h}", f"{seg.name}_cnt_{h}"]
            ordered += [f"{seg.name}_{t}_cnt_{h}" for t in seg.paid_thresholds]
            if "max_price" in seg.measures:
                ordered += [f"{seg.name}_max_price_{h}", f"{seg.name}_mean_price_{h}"]
    return out.select(*ordered)


def order_totals(lines: DataFrame, luxury: DataFrame, as_of, h: int = SHORT_HORIZON) -> DataFrame:
    """Nine overall order measures per account over one horizon."""
    prepared = prepare_order_lines(lines, luxury, as_of, h, extra=("dt", "item_name", "unit_price", "discount"))
    feats = order_features(prepared, as_of, horizons=(h,), segments=())
    names = ("order_amt", "offer_amt", "order_cnt", "goods_mean", "goods_max",
             "valid_cnt", "invalid_cnt", "cancel_cnt", "ent_cnt")
    return feats.select("acct", *[F.col(f"{n}_{h}").alias(n) for n in names])


def order_totals_sql(h: int) -> str:
    return f"""
WITH l AS (
  SELECT lower(trim(raw_acct, ' ')) AS acct, * FROM order_lines
  WHERE order_date BETWEEN DATE '2026-07-01' - {h} AND DATE '2026-06-30' AND dt >= DATE '2026-07-01' - {h}
    AND length(lower(trim(raw_acct, ' '))) > 0
)
SELECT acct,
  CAST(coalesce(sum(CASE WHEN valid_flag = 1 THEN paid END), 0) AS DOUBLE) AS order_amt,
  CAST(coalesce(sum(CASE WHEN valid_flag = 1 THEN discount END), 0) AS DOUBLE) AS offer_amt,
  CAST(count(DISTINCT parent_order_id) AS BIGINT) AS order_cnt,
  CAST(sum(CASE WHEN valid_flag = 1 THEN paid ELSE 0 END) AS DOUBLE)
    / count(CASE WHEN valid_flag = 1 THEN paid ELSE 0 END) AS goods_mean,
  CAST(max(CASE WHEN valid_flag = 1 THEN paid ELSE 0 END) AS DOUBLE) AS goods_max,
  CAST(count(*) FILTER (WHERE valid_flag = 1) AS BIGINT) AS valid_cnt,
  CAST(count(*) FILTER (WHERE valid_flag IS DISTINCT FROM 1) AS BIGINT) AS invalid_cnt,
  CAST(count(*) FILTER (WHERE cancel_flag = 1) AS BIGINT) AS cancel_cnt,
  CAST(count(*) FILTER (WHERE substr(order_flags, 40, 1) IN ('1','2','3','4','5','6','7')) AS BIGINT) AS ent_cnt
FROM l GROUP BY acct
"""


ORDER_TOTALS_SQL = order_totals_sql(SHORT_HORIZON)

# Segments reported by the price-statistics job.
PRICE_SEGMENTS = ("wine", "jewellery", "luxury")


def segment_features(lines: DataFrame, luxury: DataFrame, as_of, horizons=HORIZONS, segments=SEGMENTS) -> DataFrame:
    """Segment spend, distinct orders and price statistics per account."""
    prepared = prepare_order_lines(lines, luxury, as_of, max(horizons),
                                   extra=("dt", "item_name", "unit_price", "discount"))
    feats = order_features(prepared, as_of, horizons, segments)
    keep = [c for c in feats.columns
            if c == "acct" or any(c.startswith(f"{s.name}_") for s in segments)]
    return feats.select(*keep)


def segment_price_stats(lines: DataFrame, luxury: DataFrame, as_of, h: int = SHORT_HORIZON,
                        names=PRICE_SEGMENTS) -> DataFrame:
    """Long form, one row per account and segment with a valid line."""
    segs = [s for s in SEGMENTS if s.name in names]
    prepared = prepare_order_lines(lines, luxury, as_of, h, extra=("dt", "item_name", "unit_price", "discount"))
    valid = F.col("is_valid") == 1
    tagged = prepared.withColumn(
        "segment", F.explode(F.filter(F.array(*[F.when(segment_predicate(s) & valid, F.lit(s.name))
                                                 for s in segs]), lambda x: x.isNotNull())))
    per_order = tagged.groupBy("acct", "segment", "parent_order_id").agg(
        F.sum("paid").alias("amt"), F.max("unit_price").alias("pmax"),
        F.sum("unit_price").alias("psum"), F.count("unit_price").alias("pcnt"))
    return per_order.groupBy("acct", "segment").agg(
        F.coalesce(F.sum("amt"), F.lit(0)).cast("double").alias("amt"),
        F.count("parent_order_id").alias("cnt"),
        F.max("pmax").cast("double").alias("max_price"),
        (F.sum("psum").cast("double") / F.sum("pcnt")).alias("mean_price"),
    )


SEGMENT_PRICE_STATS_SQL = """
WITH lux AS (SELECT DISTINCT sku_id FROM luxury_skus WHERE luxury_brand IS NOT NULL),
l AS (
  SELECT lower(trim(o.raw_acct, ' ')) AS acct, o.*, x.sku_id IS NOT NULL AS is_lux
  FROM order_lines o LEFT JOIN lux x ON o.sku_id = x.sku_id
  WHERE o.order_date BETWEEN DATE '2026-07-01' - 365 AND DATE '2026-06-30' AND o.dt >= DATE '2026-07-01' - 365
    AND length(lower(trim(o.raw_acct, ' '))) > 0 AND o.valid_flag = 1
), s AS (
  SELECT acct, 'wine' AS segment, * EXCLUDE (acct) FROM l WHERE cat1 = 'Alcohol'
  UNION ALL SELECT acct, 'jewellery', * EXCLUDE (acct) FROM l WHERE cat1 = 'Jewellery'
  UNION ALL SELECT acct, 'luxury', * EXCLUDE (acct) FROM l WHERE is_lux
)
SELECT acct, segment, CAST(coalesce(sum(paid), 0) AS DOUBLE) AS amt,
  CAST(count(DISTINCT parent_order_id) AS BIGINT) AS cnt,
  CAST(max(unit_price) AS DOUBLE) AS max_price, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS mean_price
FROM s GROUP BY acct, segment
"""


# --------------------------------------------------------------------------- instalments

INSTALMENT_LEVELS = (1, 2, 6)
PAYMENT_STATES = ("ACTIVE", "HISTORY")


def installment_features(payments: DataFrame, as_of, horizons=HORIZONS, levels=INSTALMENT_LEVELS) -> DataFrame:
    """Instalment amounts and counts for ``installments >= k`` over each horizon.

    Payments compare by day, so a payment at any time on ``as_of - 1`` counts.
    One scan of the longest window serves every horizon.
    """
    longest = max(horizons)
    rows = with_account(read_by_business_date(payments, as_of, longest, F.to_date("pay_ts"),
                                              states=PAYMENT_STATES))
    aggs = []
    for h in horizons:
        lo = days_before(as_of, h).isoformat()
        hz = "true" if h >= longest else f"(to_date(pay_ts) >= DATE'{lo}' AND dt >= DATE'{lo}')"
        for k in levels:
            cond = f"{hz} AND installments >= {k}"
            aggs += [F.expr(f"CAST(coalesce(sum(CASE WHEN {cond} THEN amount END), 0) AS DOUBLE) AS inst{k}_{h}_amt"),
                     F.expr(f"count(CASE WHEN {cond} THEN 1 END) AS inst{k}_{h}_cnt")]
    return rows.groupBy("acct").agg(*aggs)


def _installment_sql() -> str:
    parts = []
    for h in HORIZONS:
        for k in INSTALMENT_LEVELS:
            cond = f"installments >= {k} AND CAST(pay_ts AS DATE) >= DATE '2026-07-01' - {h} AND dt >= DATE '2026-07-01' - {h}"
            parts.append(f"CAST(coalesce(sum(amount) FILTER (WHERE {cond}), 0) AS DOUBLE) AS inst{k}_{h}_amt")
            parts.append(f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS inst{k}_{h}_cnt")
    cols = ",\n  ".join(parts)
    return f"""
WITH p AS (
  SELECT lower(trim(raw_acct, ' ')) AS acct, * FROM payments
  WHERE state IN ('ACTIVE', 'HISTORY') AND dt >= DATE '2026-07-01' - 1825
    AND CAST(pay_ts AS DATE) BETWEEN DATE '2026-07-01' - 1825 AND DATE '2026-06-30'
    AND length(lower(trim(raw_acct, ' '))) > 0
)
SELECT acct,
  {cols}
FROM p GROUP BY acct
"""


INSTALLMENT_FEATURES_SQL = _installment_sql()


# --------------------------------------------------------------------------- traffic

def horizon_sums(df: DataFrame, as_of, metrics=TRAFFIC_METRICS, windows=TRAFFIC_WINDOWS) -> list[Column]:
    """``sum(m)`` over each trailing window as conditional sums of one scan."""
    out = []
    for m in metrics:
        for w in windows:
            lo = days_before(as_of, w).isoformat()
            out.append(F.expr(f"CAST(coalesce(sum(CASE WHEN dt >= DATE'{lo}' THEN `{m}` END), 0) AS BIGINT) AS {m}_{w}"))
    return out


def recency(as_of, col: str = "dt") -> Column:
    """Days from the latest ``col`` to ``as_of``."""
    return F.datediff(F.lit(day(as_of)), F.max(col)).cast("int")


def traffic_features(traffic: DataFrame, as_of, metrics=TRAFFIC_METRICS, windows=TRAFFIC_WINDOWS) -> DataFrame:
    """Recency plus each metric summed over seven trailing windows."""
    rows = with_account(read_lookback(traffic, as_of, max(windows)))
    return rows.groupBy("acct").agg(recency(as_of).alias("last_visit_days"), *horizon_sums(rows, as_of, metrics, windows))


def _traffic_sql() -> str:
    cols = ",\n  ".join(
        f"CAST(coalesce(sum({m}) FILTER (WHERE dt >= DATE '2026-07-01' - {w}), 0) AS BIGINT) AS {m}_{w}"
        for m in TRAFFIC_METRICS for w in TRAFFIC_WINDOWS)
    return f"""
WITH t AS (
  SELECT lower(trim(raw_acct, ' ')) AS acct, * FROM traffic
  WHERE dt BETWEEN DATE '2026-07-01' - 365 AND DATE '2026-06-30' AND length(lower(trim(raw_acct, ' '))) > 0
)
SELECT acct, CAST(DATE '2026-07-01' - max(dt) AS INT) AS last_visit_days,
  {cols}
FROM t GROUP BY acct
"""


TRAFFIC_FEATURES_SQL = _traffic_sql()


# --------------------------------------------------------------------------- matrix

def feature_columns(matrix: DataFrame) -> list[str]:
    return [c for c in matrix.columns if c != "acct"]


def horizon_block(orders: DataFrame, installments: DataFrame, h: int) -> list[str]:
    """Names of the order and instalment measures of one horizon."""
    own = [c for c in orders.columns if c.endswith(f"_{h}") and c not in (f"lines_{h}", f"ent_cnt_{h}")]
    return own + [c for c in installments.columns if f"_{h}_" in c]


def feature_blocks(profiles: DataFrame, lines: DataFrame, luxury: DataFrame, payments: DataFrame,
                   traffic: DataFrame, as_of) -> dict[str, DataFrame]:
    """The parts of the feature matrix, each with one row per account.

    Order lines and payments are scanned once for both horizons.
    """
    prepared = prepare_order_lines(lines, luxury, as_of, LONG_HORIZON,
                                   extra=("dt", "item_name", "unit_price", "discount"))
    return {"profile": profile_features(profiles, as_of),
            "orders": order_features(prepared, as_of, HORIZONS, SEGMENTS),
            "installments": installment_features(payments, as_of),
            "traffic": traffic_features(traffic, as_of)}


def join_blocks(blocks: dict[str, DataFrame], goods_levels: DataFrame | None = None) -> DataFrame:
    """One row per profiled account with an order line in the last year; no NULLs.

    A line in the last year counts whether valid or not.
    """
    profile, orders, inst = blocks["profile"], blocks["orders"], blocks["installments"]
    recent = orders.where(F.col(f"lines_{SHORT_HORIZON}") > 0)
    matrix = (profile.join(recent, "acct").join(inst, "acct", "left")
              .select(*profile.columns, *horizon_block(orders, inst, SHORT_HORIZON),
                      *horizon_block(orders, inst, LONG_HORIZON)))
    if goods_levels is not None:
        matrix = matrix.join(goods_levels, "acct", "left")
    matrix = matrix.join(blocks["traffic"], "acct", "left")
    defaults = {c: 0 for c in feature_columns(matrix)}
    defaults["last_visit_days"] = 365
    return fill_defaults(matrix, defaults)


def feature_matrix(profiles: DataFrame, lines: DataFrame, luxury: DataFrame, payments: DataFrame,
                   traffic: DataFrame, as_of, goods_levels: DataFrame | None = None) -> DataFrame:
    """All features of the accounts that ``join_blocks`` keeps.

    Each block is aggregated to one row per account before the joins, so the
    joins reuse the aggregates' partitioning.
    """
    return join_blocks(feature_blocks(profiles, lines, luxury, payments, traffic, as_of), goods_levels)
