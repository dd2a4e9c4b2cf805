"""Streaming upserts and live daily actives against the batch jobs, with restarts, re-deliveries and late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from collections import Counter

from kpiforge.plans import marketplace as M
from kpiforge.sources import read_table
from kpiforge.streaming import events as S


def _split(src: str, name: str, out_dir: str, parts: int, sort_col: str) -> list[str]:
    """Write the table as ``parts`` files in arrival order; returns the file paths in order."""
    t = pq.read_table(os.path.join(src, f"{name}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(sort_col, "ascending")]))
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{name}_part{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def stream_dirs():
    base = tempfile.mkdtemp(prefix="kpiforge-stream-")
    staged = os.path.join(base, "staged")
    inbox = os.path.join(base, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    return base, staged, inbox


def _same_rows(a, b) -> bool:
    cols = a.columns
    return Counter(tuple(r) for r in a.select(*cols).collect()) == Counter(tuple(r) for r in b.select(*cols).collect())


def _deliver(paths, inbox, upto):
    for p in paths[:upto]:
        dst = os.path.join(inbox, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)


def test_event_upsert_survives_restarts_and_redelivery(spark, sf001, stream_dirs):
    base, staged, inbox = stream_dirs
    paths = _split(sf001, "app_events", staged, 4, "received_at")
    catalog = read_table(spark, sf001, "catalog")
    target, ckpt = os.path.join(base, "t"), os.path.join(base, "c")
    # three runs: two files, then all four, then a re-delivered copy of the first file under a new name
    _deliver(paths, inbox, 2)
    S.upsert_events(spark, inbox, catalog, target, ckpt)
    _deliver(paths, inbox, 4)
    S.upsert_events(spark, inbox, catalog, target, ckpt)
    os.link(paths[0], os.path.join(inbox, "app_events_part999.parquet"))
    got = S.upsert_events(spark, inbox, catalog, target, ckpt)
    expected = M.clean_events(read_table(spark, sf001, "app_events"), catalog)
    assert _same_rows(got, expected)


def test_purchase_upsert_matches_batch(spark, sf001, stream_dirs):
    base, staged, inbox = stream_dirs
    paths = _split(sf001, "purchases", staged, 3, "order_date")
    catalog = read_table(spark, sf001, "catalog")
    target, ckpt = os.path.join(base, "t"), os.path.join(base, "c")
    _deliver(paths, inbox, 1)
    S.upsert_purchases(spark, inbox, catalog, target, ckpt)
    _deliver(paths, inbox, 3)
    got = S.upsert_purchases(spark, inbox, catalog, target, ckpt)
    expected = M.clean_purchases(read_table(spark, sf001, "purchases"), catalog)
    assert _same_rows(got, expected)


def test_live_daily_active_matches_batch(spark, sf001, stream_dirs):
    base, staged, inbox = stream_dirs
    paths = _split(sf001, "app_events", staged, 5, "received_at")
    target, ckpt = os.path.join(base, "t"), os.path.join(base, "c")
    _deliver(paths, inbox, 3)
    S.live_daily_active(spark, inbox, target, ckpt)
    _deliver(paths, inbox, 5)
    got = S.live_daily_active(spark, inbox, target, ckpt)
    _, events, _ = M.load_clean(spark, sf001)
    expected = M.active_users(events).where("grain = 'day'").select("period_start", "active_users")
    assert _same_rows(got, expected.withColumnRenamed("period_start", "day"))


def test_tables_stored_as_folders_and_very_late_events(spark, tmp_path):
    rows = "event_id long, user_id long, event_time timestamp_ntz, received_at timestamp_ntz, event_type string, product_id long, event_params string"
    table = str(tmp_path / "app_events.parquet")

    def deliver(*events):
        made = [(i, user, dt.datetime.fromisoformat(day), dt.datetime(2024, 12, 1), "login", None, None) for i, user, day in events]
        spark.createDataFrame(made, rows).write.mode("append").parquet(table)
        found = S.live_daily_active(spark, str(tmp_path), str(tmp_path / "t"), str(tmp_path / "c"), files_per_batch=1)
        return {str(r.day): r.active_users for r in found.collect()}

    assert deliver((1, 5, "2024-06-01"), (2, 6, "2024-06-01"), (3, 5, "2024-11-30")) == {"2024-06-01": 2, "2024-11-30": 1}
    before = S._last_version(spark, str(tmp_path / "t"), "user_days")["paths"]
    # half a year late, and one repeat
    assert deliver((4, 7, "2024-06-01"), (1, 5, "2024-06-01")) == {"2024-06-01": 3, "2024-11-30": 1}
    after = S._last_version(spark, str(tmp_path / "t"), "user_days")["paths"]
    assert set(before) == set(after) == {"2024-06", "2024-11"}
    assert before["2024-11"] == after["2024-11"] and before["2024-06"] != after["2024-06"]  # only the month with new rows is written


def test_a_stop_while_writing_is_never_seen(spark, sf001, stream_dirs, monkeypatch):
    """A run stops after writing a version and before listing it: readers keep the old one, and the next run makes up for it."""
    base, staged, inbox = stream_dirs
    paths = _split(sf001, "purchases", staged, 2, "order_date")
    catalog, target, ckpt = read_table(spark, sf001, "catalog"), os.path.join(base, "t"), os.path.join(base, "c")
    _deliver(paths, inbox, 1)
    first = S.upsert_purchases(spark, inbox, catalog, target, ckpt)
    _deliver(paths, inbox, 2)

    def stopped(rows, target, table, batch):
        rows.write.parquet(f"{target}/{table}/versions/half-written")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(S, "_publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            S.upsert_purchases(spark, inbox, catalog, target, ckpt)
    assert _same_rows(S.read_published(spark, target, "purchases"), first)
    S.upsert_purchases(spark, inbox, catalog, target, ckpt)
    seen = S.read_published(spark, target, "purchases")
    assert seen.count() == seen.select(*S.LINE_KEY).distinct().count()
    assert _same_rows(seen, M.clean_purchases(read_table(spark, sf001, "purchases"), catalog))


def test_only_new_batches_are_merged(spark, sf001, stream_dirs):
    """A batch that a restart appends again is merged away, and rows of merged batches are not read again."""
    base, staged, inbox = stream_dirs
    paths = _split(sf001, "purchases", staged, 2, "order_date")
    catalog, target, ckpt = read_table(spark, sf001, "catalog"), os.path.join(base, "t"), os.path.join(base, "c")
    _deliver(paths, inbox, 1)
    rows = S.upsert_purchases(spark, inbox, catalog, target, ckpt)
    # rows put into a batch that was merged already stay out; those of the next batch, appended before it ran, count once
    strange = rows.limit(1).withColumn("order_id", -F.col("order_id"))
    strange.withColumn("_batch", F.lit(0)).write.mode("append").partitionBy("_batch").parquet(f"{target}/purchases/log")
    rows.limit(50).withColumn("_batch", F.lit(1)).write.mode("append").partitionBy("_batch").parquet(f"{target}/purchases/log")
    _deliver(paths, inbox, 2)
    assert _same_rows(S.upsert_purchases(spark, inbox, catalog, target, ckpt), M.clean_purchases(read_table(spark, sf001, "purchases"), catalog))


def test_no_data_yet(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/purchases.parquet").limit(0).write.parquet(str(tmp_path / "purchases.parquet"))
    found = S.upsert_purchases(spark, str(tmp_path), read_table(spark, sf001, "catalog"), str(tmp_path / "t"), str(tmp_path / "c"))
    assert found.count() == 0
