"""Small hand-built source tables with the real schemas, for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

SCHEMAS = {
    "profiles": "raw_acct string, gender int, birthday date, reg_ts timestamp_ntz, last_login_ts timestamp_ntz, "
                "last_order_ts timestamp_ntz, user_lv_cd int, reg_user_type_cd int, reg_source string, "
                "contact_token string, dt date",
    "order_lines": "raw_acct string, parent_order_id bigint, order_date date, sku_id bigint, item_name string, "
                   "brand string, cat1 string, cat2 string, cat3 string, unit_price decimal(18,2), "
                   "paid decimal(18,2), discount decimal(18,2), valid_flag int, cancel_flag int, "
                   "order_flags string, contact_token string, dt date",
    "luxury_skus": "sku_id bigint, luxury_brand string",
    "payments": "raw_acct string, installments int, amount decimal(18,2), pay_ts timestamp_ntz, state string, dt date",
    "traffic": "raw_acct string, province string, city string, dt date, pv bigint, clicks bigint, searches bigint, "
               "visits bigint, item_pages bigint, skus bigint, cart_adds bigint, duration bigint",
    "finance_events": "raw_acct string, kind string, url string, ip string, amount decimal(18,2), status int, "
                      "ts timestamp_ntz, dt date",
    "holdings": "raw_acct string, product_id bigint, amount decimal(18,2), dt date",
    "fin_trades": "raw_acct string, product_line string, tx_type string, trade_ts timestamp_ntz, "
                  "amount decimal(18,2), dt date",
    "bookings": "raw_acct string, channel string, booked_ts string, contact_token string",
    "sms_sends": "raw_acct string, task_id bigint, status int, send_ts timestamp_ntz, dt date",
    "sms_clicks": "raw_acct string, task_id bigint, click_ts timestamp_ntz",
    "ip_ranges": "lo bigint, hi bigint, region string",
}

AS_OF = dt.date(2026, 7, 1)


def d(n: int) -> dt.date:
    """The day ``n`` days before the anchor date."""
    return AS_OF - dt.timedelta(days=n)


def ts(n: int, hour: int = 10) -> dt.datetime:
    return dt.datetime.combine(d(n), dt.time(hour))


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``name``'s schema; columns missing from a row are NULL."""
    from pyspark.sql.types import _parse_datatype_string
    schema = _parse_datatype_string(SCHEMAS[name])
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def line(acct, order, paid, n_days=10, valid=1, **kw):
    row = dict(raw_acct=acct, parent_order_id=order, order_date=d(n_days), sku_id=kw.pop("sku", 1),
               paid=money(paid), unit_price=money(kw.pop("unit_price", paid)), discount=money(0),
               valid_flag=valid, cancel_flag=0, order_flags="0" * 64, dt=d(n_days))
    row.update(kw)
    return row
