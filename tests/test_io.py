"""Uploads, sinks, the send history and the streaming funnel."""

import os

from pyspark.sql import functions as F

from audience_engine.plans import history, measurement
from audience_engine.sources.bookings import BOOKINGS_SCHEMA, load_bookings_upload, validate_bookings
from audience_engine.sources.tables import Tables
from audience_engine.sources.text import export_tsv, load_csv_list, read_tsv, save_table
from audience_engine.streaming.funnel import run_streaming_funnel
from tables import table


def test_tsv_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a b", 3), (2, "c", None)], "idx bigint, acct string, mall_last_visit int")
    path = export_tsv(df, os.path.join(scratch, "list"), header=True)
    back = read_tsv(spark, path, "idx bigint, acct string, mall_last_visit int", header=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_csv_list_normalises_keys(spark, scratch):
    path = os.path.join(scratch, "upload.csv")
    with open(path, "w") as f:
        f.write(" Ab \nAB\n\n")
    got = load_csv_list(spark, path).collect()
    assert sorted((r.raw_acct, r.acct) for r in got) == [(" Ab ", "ab"), ("AB", "ab")]


def test_save_table_reads_back(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "acct string, n int")
    assert save_table(df, os.path.join(scratch, "t")).collect() == df.collect()


def test_bookings_quarantine_accounts_for_every_row(spark, data_dir, scratch):
    raw = Tables(spark, os.path.join(data_dir, "odd")).bookings
    valid, quarantine = validate_bookings(raw)
    assert valid.count() + quarantine.count() == raw.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    typed = load_bookings_upload(raw, os.path.join(scratch, "typed"), os.path.join(scratch, "quarantine"))
    assert typed.count() == valid.count()
    assert [f.name for f in BOOKINGS_SCHEMA.fields] == raw.columns


def test_bookings_timestamp_parse(spark):
    # Made-up upload rows covering each accepted and rejected form.
    raw = table(spark, "bookings", [dict(raw_acct="a", booked_ts="2026-07-02 10:11:12"),
                                    dict(raw_acct="b", booked_ts="2026-07-02"),
                                    dict(raw_acct="c", booked_ts="2026/07/02 10:11:12"),
                                    dict(raw_acct=" ", booked_ts="2026-07-02")])
    valid, quarantine = validate_bookings(raw)
    got = {r.acct: r.booked_at for r in valid.collect()}
    assert set(got) == {"a", "b"} and got["b"] is None and got["a"].second == 12
    assert sorted(r.reason for r in quarantine.collect()) == ["blank account", "unreadable booked_ts"]


def key(r):
    return (r.acct, r.task_id)


def test_history_merge_is_idempotent(spark, data_dir, scratch):
    sends = Tables(spark, os.path.join(data_dir, "odd")).sms_sends
    once = history.merge_all(spark, os.path.join(scratch, "h1"), sends)
    path2 = os.path.join(scratch, "h2")
    ids = [r.task_id for r in sends.select("task_id").distinct().collect() if r.task_id is not None]
    for t in reversed(sorted(ids)):
        history.merge_campaign(path2, sends, t)
    history.merge_campaign(path2, sends, ids[0])
    twice = history.read_history(spark, path2)
    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)
    assert sorted(once.collect(), key=key) == sorted(history.send_summary(sends).select(
        "acct", "task_id", "first_send_ts", "sends", "delivered").collect(), key=key)


def test_streaming_funnel_restart_matches_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    base = os.path.join(scratch, "stream")
    first = sorted(tuple(r) for r in run_streaming_funnel(spark, root, base, compact_every=1).collect())
    again = sorted(tuple(r) for r in run_streaming_funnel(spark, root, base, compact_every=1).collect())
    t = Tables(spark, root)
    batch = sorted(tuple(r) for r in measurement.campaign_funnel(t.sms_sends, t.sms_clicks, t.bookings).collect())
    assert first == batch and again == batch


def test_streaming_funnel_resumes_on_new_files(spark, data_dir, scratch):
    import shutil

    import pyarrow.parquet as pq

    src = os.path.join(data_dir, "odd")
    root = os.path.join(scratch, "arriving")
    os.makedirs(root)
    for name in ("sms_clicks", "bookings"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    sends = pq.read_table(os.path.join(src, "sms_sends.parquet"))
    third = sends.num_rows // 3
    parts = [sends.slice(0, third), sends.slice(third, third), sends.slice(2 * third)]
    pq.write_table(parts[0], os.path.join(root, "sms_sends.parquet"))
    pq.write_table(parts[1], os.path.join(root, "sms_sends.part1.parquet"))
    base = os.path.join(scratch, "stream")
    run_streaming_funnel(spark, root, base, compact_every=1)
    pq.write_table(parts[2], os.path.join(root, "sms_sends.part2.parquet"))
    resumed = sorted(tuple(r) for r in run_streaming_funnel(spark, root, base, compact_every=1).collect())
    t = Tables(spark, src)
    batch = sorted(tuple(r) for r in measurement.campaign_funnel(t.sms_sends, t.sms_clicks, t.bookings).collect())
    assert resumed == batch
    assert os.path.isdir(os.path.join(base, "compacted"))


def test_stored_features_follow_new_rows_in_a_folder_table(spark, data_dir, scratch):
    import shutil

    from audience_engine import jobs

    root = os.path.join(scratch, "tables")
    os.makedirs(root)
    for name in ("profiles", "order_lines", "luxury_skus", "payments"):
        shutil.copyfile(os.path.join(data_dir, "odd", f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    traffic = Tables(spark, os.path.join(data_dir, "odd")).traffic
    path = os.path.join(root, "traffic.parquet")
    traffic.write.parquet(path)
    total = F.sum("pv_365")
    before = jobs.stored_feature_matrix(spark, root).agg(total).first()[0]
    traffic.write.mode("append").parquet(path)
    assert before > 0 and jobs.stored_feature_matrix(spark, root).agg(total).first()[0] == 2 * before


def test_campaign_run_stores_every_stage(spark, data_dir, scratch):
    from audience_engine.settings import ModelSettings
    from audience_engine.workflow import run_campaign

    out = os.path.join(scratch, "campaign")
    stages = run_campaign(spark, os.path.join(data_dir, "odd"), out, model_settings=ModelSettings(trees=5, depth=3))
    scoring = {r.acct for r in stages["scoring_population"].collect()}
    scored = {r.acct for r in stages["scores"].collect()}
    assert scored <= scoring and scored
    ranked = stages["ranked"].collect()
    assert sorted(r.rn for r in ranked) == list(range(1, len(ranked) + 1))
    assert {r.acct for r in stages["contacts"].collect()} <= {r.acct for r in ranked}
    assert stages["delivery"].count() <= stages["audience"].count()
    packs = stages["packs"].collect()
    assert [a for p in sorted(packs) for a in p.packed.split("&,")] == sorted(r.acct for r in stages["audience"].collect())
    assert all(p.n <= 1_000 for p in packs)
    for name in ("model", "contacts_tsv", "delivery_txt", "training_table_tsv"):
        assert os.path.isdir(os.path.join(out, name))


def test_streaming_funnel_with_campaign_close(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    got = sorted(tuple(r) for r in run_streaming_funnel(spark, root, os.path.join(scratch, "closing"),
                                                        close_after_days=7).collect())
    t = Tables(spark, root)
    batch = sorted(tuple(r) for r in measurement.campaign_funnel(t.sms_sends, t.sms_clicks, t.bookings).collect())
    assert got == batch


def test_late_sends_add_to_the_history_once(spark, scratch):
    import datetime as dt

    rows = [dict(raw_acct=a, task_id=7, status=s, send_ts=dt.datetime(2026, 7, 6, h), dt=dt.date(2026, 7, 6))
            for a, s, h in [("a", 0, 9), ("a", 1, 10), ("b", 0, 9)]]
    path = os.path.join(scratch, "hist")
    history.merge_campaign(path, table(spark, "sms_sends", rows), 7)
    later = table(spark, "sms_sends", [dict(raw_acct="B", task_id=7, status=1,
                                            send_ts=dt.datetime(2026, 7, 7, 8), dt=dt.date(2026, 7, 7))])
    history.merge_campaign(path, later, 7)
    history.merge_campaign(path, later, 7)
    got = {r.acct: (r.sends, r.delivered) for r in history.read_history(spark, path).collect()}
    assert got == {"a": (2, 1), "b": (2, 1)}


def test_campaigns_without_recipients_have_a_row(spark):
    sends, clicks, bookings = (table(spark, n, []) for n in ("sms_sends", "sms_clicks", "bookings"))
    funnel = measurement.campaign_funnel(sends, clicks, bookings).collect()
    assert len(funnel) == 3 and all(r[1:] == (0, 0, 0, 0, None, None) for r in funnel)
    assert [r[1:] for r in measurement.window_conversions(sends, bookings).collect()] == [(0, 0, 0)] * 3
