"""The streaming tag catalog, and streams over tables whose files change."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from audience_engine import jobs
from audience_engine.plans import measurement, tags
from audience_engine.sources.tables import Tables
from audience_engine.streaming import tag_catalog
from audience_engine.streaming.tag_catalog import daily_signals, run_streaming_catalog, tag_runs
from tables import d, money, table, ts

STREAMED = ("tag_app_active", "tag_high_assets", "tag_fund_plan", "tag_stock_click", "tag_page_view", "tag_wealth_click",
            "tag_active_wealth_click", "tag_protection_spend", "app_30d", "web_30d", "wealth_click_30d",
            "wealth_search_30d", "campaign_click_90d")


def rows(df):
    return sorted(map(tuple, df.collect()))


def write(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def event(acct, kind, n_days, **more):
    return dict(raw_acct=acct, kind=kind, ts=ts(n_days), dt=d(n_days - 1), **more)


def test_windows_open_and_close(spark):
    events = table(spark, "finance_events", [
        event(" A", "app_open", 30), event("a", "app_open", 30), event("a", "app_open", 23), event("a", "app_open", 15),
        event("a", "wealth_click", 40), event("p", "protection_order", 20, amount=money(30)),
        event("p", "protection_order", 16, amount=money(11)), event("p", "protection_order", 14),
        event("", "app_open", 5), event(None, "app_open", 5), event("b", None, 5)])
    got = {(r.acct, r.tag, r.from_day, r.to_day) for r in tag_runs(daily_signals(events)).collect()}
    assert got == {
        ("a", "tag_app_active", d(29), d(16)), ("a", "tag_app_active", d(14), d(8)), ("a", "app_30d", d(29), d(-15)),
        ("a", "tag_wealth_click", d(39), d(33)), ("a", "wealth_click_30d", d(39), d(10)),
        ("a", "tag_active_wealth_click", d(29), d(16)), ("a", "tag_active_wealth_click", d(14), d(10)),
        ("p", "tag_protection_spend", d(15), d(13))}


def test_runs_agree_with_the_batch_catalog_on_any_day(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    events = t.finance_events.withColumn("dt", F.to_date("ts")).cache()
    runs = tag_runs(daily_signals(events)).cache()
    for day in (dt.date(2025, 7, 3), dt.date(2026, 7, 1), dt.date(2026, 8, 20)):
        batch = tags.tag_catalog(events, t.fin_trades, t.holdings, day).where(F.col("tag").isin(*STREAMED))
        assert rows(runs.where(F.lit(day).between(F.col("from_day"), F.col("to_day"))).select("acct", "tag")) == rows(batch)


@pytest.mark.parametrize("compact_every", [1, 20])
def test_stream_counts_late_rows_once_over_restarts(spark, data_dir, scratch, compact_every):
    events = Tables(spark, os.path.join(data_dir, "odd")).finance_events
    root, base = os.path.join(scratch, "tables"), os.path.join(scratch, "state")
    parts = [events.where(F.pmod(F.xxhash64("ts", "raw_acct"), F.lit(3)) == i) for i in range(3)]
    write(parts[0], os.path.join(root, "finance_events.parquet"))
    run_streaming_catalog(spark, root, base, compact_every=compact_every)
    for i in (1, 2):
        write(parts[i], os.path.join(root, f"finance_events.part{i}.parquet"))
        got = run_streaming_catalog(spark, root, base, compact_every=compact_every)
    want = rows(tag_runs(daily_signals(events)))
    assert rows(got) == want
    # The last batch is run again, as after a stop before its end was noted.
    commits = os.path.join(base, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    assert rows(run_streaming_catalog(spark, root, base, compact_every=compact_every)) == want


def test_more_accounts_are_dealt_to_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(tag_catalog, "TOTALS_PER_TASK", 20, raising=False)
    root, base = os.path.join(scratch, "tables"), os.path.join(scratch, "state")
    write(table(spark, "finance_events", [event(f"u{i}", "app_open", 9) for i in range(600)]),
          os.path.join(root, "finance_events.parquet"))
    assert run_streaming_catalog(spark, root, base).select("acct").distinct().count() == 600
    runs = spark.read.parquet(os.path.join(base, "runs")).where("tag is not null")
    tasks = runs.groupBy(F.input_file_name()).agg(F.countDistinct("acct").alias("accounts"))
    assert tasks.agg(F.max("accounts")).first()[0] <= 60


def test_replaced_files_start_the_stream_afresh(spark, data_dir, scratch):
    source, root = os.path.join(data_dir, "odd"), os.path.join(scratch, "tables")
    os.makedirs(root)
    for name in ("sms_clicks", "bookings"):
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    t = Tables(spark, source)
    for sends in (t.sms_sends.limit(200), t.sms_sends, t.sms_sends):
        write(sends, os.path.join(root, "sms_sends.parquet"))
        now = measurement.campaign_funnel(Tables(spark, root).sms_sends, t.sms_clicks, t.bookings)
        assert rows(jobs.streaming_campaign_funnel(spark, root)) == rows(now)
    assert rows(jobs.streaming_campaign_funnel(spark, root)) == rows(now)
