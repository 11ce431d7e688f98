"""Live order feeds, stopped and started again in between."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidemark.plans import lookups, order_reports
from tidemark.streaming import feeds


def _parts(small_dir, folder, cuts):
    """The order log in the order of arrival, cut into files that are added one by one."""
    table = pq.read_table(os.path.join(small_dir, "order_messages.parquet")).sort_by("msg_id")
    edges = [0, *(int(table.num_rows * c) for c in cuts), table.num_rows]
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        pq.write_table(table.slice(start, end - start), str(folder / f"order_messages_{i}.parquet"))
        yield i


def test_each_hour_once_over_restarts(spark, small_dir, tmp_path):
    (tmp_path / "in").mkdir()
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    for _ in _parts(small_dir, tmp_path / "in", (0.3, 0.31, 0.8)):
        feeds.reconcile_feeds_stream(spark, str(tmp_path / "in"), out, state, str(tmp_path / "ck"))
    written = spark.read.parquet(out).drop("batch")
    assert written.count() > 0 and written.count() == written.select("province_code", "window_start").distinct().count()
    want = order_reports.order_feeds_reconcile(spark, small_dir)
    got = written.unionByName(feeds.open_hours(spark, state)).select(*want.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_a_silent_feed_does_not_hold_hours_open(spark, small_dir, tmp_path):
    (tmp_path / "in").mkdir()
    orders = pq.read_table(os.path.join(small_dir, "order_messages.parquet"))
    one = orders.filter(pc.equal(orders["topic"], "orders_one"))
    pq.write_table(one, str(tmp_path / "in" / "order_messages.parquet"))
    for idle, closes in ((None, False), (7200, True)):
        out = str(tmp_path / f"out-{idle}")
        feeds.reconcile_feeds_stream(spark, str(tmp_path / "in"), out, str(tmp_path / f"state-{idle}"),
                                     str(tmp_path / f"ck-{idle}"), idle_s=idle)
        assert (spark.read.parquet(out).count() > 0) == closes


def test_relay_goes_on_where_it_was_stopped(spark, small_dir, tmp_path):
    (tmp_path / "in").mkdir()
    sent = {"topic": [], "queue": []}
    broken = [True]

    def to_queue(rows):
        if broken[0]:
            raise OSError("queue is away")
        sent["queue"] += [(r.msg_id, r.body) for r in rows.collect()]
    publish = {"topic": lambda rows: sent["topic"].extend((r.msg_id, r.body) for r in rows.collect()), "queue": to_queue}
    run = lambda: feeds.relay_orders_stream(spark, str(tmp_path / "in"), lambda: lookups.kv_entries(spark, small_dir),
                                            publish, str(tmp_path / "ledger"), str(tmp_path / "ck"))
    for part in _parts(small_dir, tmp_path / "in", (0.5,)):
        if part == 0:
            with pytest.raises(Exception, match="queue is away"):
                run()
            broken[0] = False
        run()
    want = {(r.msg_id, r.destination, r.body) for r in order_reports.order_event_relay(spark, small_dir).collect()}
    got = [(i, where, body) for where, rows in sent.items() for i, body in rows]
    assert len(got) == len(want) and set(got) == want
    assert spark.read.parquet(str(tmp_path / "ledger" / "topic")).count() == len(sent["topic"])
