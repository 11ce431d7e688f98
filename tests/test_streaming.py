"""Streaming jobs: a stop and restart midway gives the same output as one run."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tidemark.operators.delivery import first_deliveries
from tidemark.plans import inputs
from tidemark.plans.orders import parse_orders
from tidemark.streaming import jobs


def _split_table(spark, src_dir, name, dst, order_col):
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order_col)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(dst, f"{name}.parquet"))
    return table.slice(half)


def _add_rest(rest, dst, name):
    import pyarrow.parquet as pq
    pq.write_table(rest, os.path.join(dst, f"{name}_2.parquet"))


def _read_all(spark, folder):
    return spark.read.parquet(folder)


def test_parse_orders_stream_resumes_exactly_once(spark, small_dir, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    rest = _split_table(spark, small_dir, "order_messages", str(inbox), "msg_id")
    out, bad, ck = str(tmp_path / "out"), str(tmp_path / "bad"), str(tmp_path / "ck")
    jobs.parse_orders_stream(spark, str(inbox), out, bad, ck)
    _add_rest(rest, str(inbox), "order_messages")
    jobs.parse_orders_stream(spark, str(inbox), out, bad, ck)
    got = _read_all(spark, out)
    want = parse_orders(spark, small_dir)
    assert got.count() == want.count()
    assert got.select("msg_id").distinct().count() == got.count()
    assert got.select("msg_id", "money").exceptAll(want.select("msg_id", "money")).count() == 0


def test_line_count_stream_continues_after_restart(spark, small_dir, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    rest = _split_table(spark, small_dir, "text_lines", str(inbox), "line_id")
    src = lambda: spark.readStream.schema(spark.read.parquet(str(inbox / "text_lines.parquet")).schema) \
        .option("pathGlobFilter", "text_lines*.parquet").parquet(str(inbox))
    out, dead, ck = str(tmp_path / "out"), str(tmp_path / "dead"), str(tmp_path / "ck")
    jobs.line_count_stream(spark, src(), out, dead, ck)
    _add_rest(rest, str(inbox), "text_lines")
    jobs.line_count_stream(spark, src(), out, dead, ck)
    got = _read_all(spark, out).toPandas().sort_values("line_id").reset_index(drop=True)
    want = inputs.recoverable_line_count(spark, small_dir).toPandas().sort_values("line_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(got[["line_id", "line", "running_count"]], want[["line_id", "line", "running_count"]],
                                  check_dtype=False)
    assert _read_all(spark, dead).count() == inputs.poison_lines(spark, small_dir).count()


def test_queue_ingest_drops_redeliveries_across_restart(spark, small_dir, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    rest = _split_table(spark, small_dir, "queue_messages", str(inbox), "received_at")
    schema = spark.read.parquet(str(inbox / "queue_messages.parquet")).schema
    src = lambda: spark.readStream.schema(schema).option("pathGlobFilter", "queue_messages*.parquet").parquet(str(inbox))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.queue_ingest_stream(spark, src(), out, ck)
    _add_rest(rest, str(inbox), "queue_messages")
    jobs.queue_ingest_stream(spark, src(), out, ck)
    got = _read_all(spark, out)
    want = inputs.queue_ingest_once(spark, small_dir)
    assert got.count() == want.count()
    assert sorted(r.delivery_id for r in got.select("delivery_id").collect()) == \
        sorted(r.delivery_id for r in want.select("delivery_id").collect())


def test_text_files_keep_every_character(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # File contents are made up for the test: empty lines, a carriage return, spaces, non-ASCII.
    (inbox / "a.txt").write_bytes("ping\n\n  spaced  \r\nÄrger über\nlast".encode("utf-8"))
    (inbox / "b.txt").write_bytes("bug here\n".encode("utf-8"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.text_files_stream(spark, str(inbox), out, ck)
    jobs.text_files_stream(spark, str(inbox), out, ck)
    rows = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in _read_all(spark, out).collect())
    assert rows == [("a.txt", 1, "ping"), ("a.txt", 2, ""), ("a.txt", 3, "  spaced  \r"),
                    ("a.txt", 4, "Ärger über"), ("a.txt", 5, "last"), ("b.txt", 1, "bug here")]


def test_province_totals_stream_upserts_final_totals(spark, small_dir, tmp_path):
    store = {}

    def upsert(batch):
        for r in batch.collect():
            store[r.field] = r.total_text

    jobs.province_totals_stream(spark, small_dir, str(tmp_path / "ck"), upsert)
    from tidemark.plans.orders import province_totals_to_kv
    want = {r.field: r.total_text for r in province_totals_to_kv(spark, small_dir).collect()}
    assert store == want


def test_first_deliveries_assigns_ids(spark):
    rows = [(1, 10, "c1", "x"), (2, 5, "c1", "x"), (3, 7, None, "y"), (4, 8, None, "y")]
    df = spark.createDataFrame(rows, "delivery_id long, t long, correlation_id string, body string") \
        .selectExpr("delivery_id", "timestamp_seconds(t) AS received_at", "correlation_id", "body")
    out = sorted((r.delivery_id, r.correlation_id) for r in first_deliveries(df).collect())
    assert out == [(2, "c1"), (3, "generated-3"), (4, "generated-4")]


def test_native_window_counts_stream(spark, tmp_path):
    # Rows are made up for the test: in order, then a far-future row that closes every window.
    inbox = tmp_path / "in"
    inbox.mkdir()
    import pyarrow as pa
    import pyarrow.parquet as pq
    from datetime import datetime, timedelta, timezone
    base = datetime(2024, 3, 1, tzinfo=timezone.utc)
    times = [base + timedelta(seconds=s) for s in (0, 1, 2, 61, 62, 130)] + [base + timedelta(days=1)]
    words = ["A", "A", "B", "A", "A", "B", "Z"]
    pq.write_table(pa.table({"word": words, "ts": pa.array(times, pa.timestamp("us", tz="UTC"))}),
                   str(inbox / "w.parquet"))
    src = spark.readStream.schema("word string, ts timestamp").parquet(str(inbox))
    out = str(tmp_path / "out")
    jobs.windowed_counts_stream(src, "word", "ts", "60 seconds", "0 seconds", out, str(tmp_path / "ck"))
    # A second run with no new input lets the advanced watermark close the windows.
    jobs.windowed_counts_stream(spark.readStream.schema("word string, ts timestamp").parquet(str(inbox)),
                                "word", "ts", "60 seconds", "0 seconds", out, str(tmp_path / "ck"))
    got = sorted((r.word, r.window_start.minute, r.row_count) for r in spark.read.parquet(out).collect())
    assert got == [("A", 0, 2), ("A", 1, 2), ("B", 0, 1), ("B", 2, 1)]


def test_lateness_stream_matches_one_pass_across_batches(spark, small_dir, tmp_path):
    from tidemark.plans.words import word_lateness_class
    inbox = tmp_path / "in"
    inbox.mkdir()
    rest = _split_table(spark, small_dir, "word_lines", str(inbox), "arrived_at")
    rest = pa.concat_tables([pq.read_table(str(inbox / "word_lines.parquet")).slice(0, 50), rest])  # come again
    schema = spark.read.parquet(str(inbox / "word_lines.parquet")).schema
    src = lambda: spark.readStream.schema(schema).option("pathGlobFilter", "word_lines*.parquet").parquet(str(inbox))
    main, late, state, ck = (str(tmp_path / n) for n in ("main", "late", "state", "ck"))
    jobs.lateness_stream(spark, src(), main, late, state, ck)
    _add_rest(rest, str(inbox), "word_lines")
    jobs.lateness_stream(spark, src(), main, late, state, ck)
    rows = _read_all(spark, main).select("line_id", "class").union(
        _read_all(spark, late).selectExpr("line_id", "'too_late'")).collect()
    got = {r.line_id: r["class"] for r in rows}
    assert len(got) == len(rows)
    want = {r.line_id: r["class"] for r in word_lateness_class(spark, small_dir).collect()}
    assert got == want


def test_refreshing_lookup_stream_matches_batch(spark, small_dir, tmp_path):
    from tidemark.plans.lookups import city_lookup_refreshing
    inbox = tmp_path / "in"
    inbox.mkdir()
    rest = _split_table(spark, small_dir, "order_messages", str(inbox), "msg_id")
    snapshots = lambda: spark.read.parquet(os.path.join(small_dir, "kv_snapshots.parquet"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.refreshing_lookup_stream(spark, str(inbox), snapshots, out, ck)
    _add_rest(rest, str(inbox), "order_messages")
    jobs.refreshing_lookup_stream(spark, str(inbox), snapshots, out, ck)
    got = _read_all(spark, out).drop("batch")
    want = city_lookup_refreshing(spark, small_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_running_totals_stream_matches_batch_fold(spark, small_dir, tmp_path):
    from tidemark.plans.state import reducing_state_sum
    inbox = tmp_path / "in"
    inbox.mkdir()
    rest = _split_table(spark, small_dir, "order_messages", str(inbox), "msg_id")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.running_totals_stream(spark, jobs.order_stream(spark, str(inbox)), "province_code", "msg_id", "money", out, ck)
    _add_rest(rest, str(inbox), "order_messages")
    jobs.running_totals_stream(spark, jobs.order_stream(spark, str(inbox)), "province_code", "msg_id", "money", out, ck)
    got = {r.msg_id: r.running_total for r in _read_all(spark, out).collect()}
    want = {r.msg_id: r.total for r in reducing_state_sum(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)


def test_topic_is_published_once_across_restart_and_redelivery(spark, small_dir, tmp_path):
    from tidemark.plans.orders import orders_topic_copy
    inbox = tmp_path / "in"
    inbox.mkdir()
    rest = _split_table(spark, small_dir, "order_messages", str(inbox), "msg_id")
    rest = pa.concat_tables([pq.read_table(str(inbox / "order_messages.parquet")).slice(0, 50), rest])  # come again
    sent = []
    publish = lambda batch: sent.extend(r.value for r in batch.collect())
    jobs.publish_topic_stream(spark, str(inbox), publish, str(tmp_path / "ck"))
    first = len(sent)
    _add_rest(rest, str(inbox), "order_messages")
    jobs.publish_topic_stream(spark, str(inbox), publish, str(tmp_path / "ck"))
    want = [r.value for r in orders_topic_copy(spark, small_dir).collect()]
    assert 0 < first < len(sent)
    assert sorted(sent, key=str) == sorted(want, key=str)


def _timed(name, rows):
    from datetime import datetime, timedelta, timezone
    base = datetime(2024, 3, 1, tzinfo=timezone.utc)
    keys, seconds, values = zip(*rows)
    return pa.table({"key": keys, "ts": pa.array([base + timedelta(seconds=s) for s in seconds],
                                                 pa.timestamp("us", tz="UTC")), name: values})


def test_window_totals_and_joins_continue_after_restart(spark, tmp_path):
    # Rows are made up for the test; the last row of each later file closes the earlier windows.
    for side, first, later in (("a", [("k", 1, 1.5), ("k", 2, 2.25), ("m", 3, 4.0)], [("k", 12, 8.0), ("z", 900, 0.0)]),
                               ("b", [("k", 3, 10.0)], [("k", 4, 20.0), ("n", 5, 1.0), ("z", 990, 0.0)])):
        (tmp_path / side).mkdir()
        pq.write_table(_timed(side, first), str(tmp_path / side / "1.parquet"))
        pq.write_table(_timed(side, later), str(tmp_path / f"{side}-later.parquet"))
    src = lambda side: spark.readStream.schema(f"key string, ts timestamp, {side} double").parquet(str(tmp_path / side))
    out = {name: str(tmp_path / f"out-{name}") for name in ("totals", "inner", "leftOuter")}

    def run():
        jobs.windowed_counts_stream(src("a"), "key", "ts", "10 seconds", "5 seconds", out["totals"],
                                    str(tmp_path / "ck-totals"), money="a")
        for how in ("inner", "leftOuter"):
            jobs.window_join_stream(src("a"), src("b"), "key", "ts", "10 seconds", "5 seconds", out[how],
                                    str(tmp_path / f"ck-{how}"), how)
    run()
    for side in "ab":
        os.rename(tmp_path / f"{side}-later.parquet", tmp_path / side / "2.parquet")
    run()
    totals = sorted((r.key, r.window_start.second, r.row_count, r.money_total)
                    for r in _read_all(spark, out["totals"]).collect())
    assert totals == [("k", 0, 2, 3.75), ("k", 10, 1, 8.0), ("m", 0, 1, 4.0)]
    pairs = [("k", 1.5, 10.0), ("k", 1.5, 20.0), ("k", 2.25, 10.0), ("k", 2.25, 20.0)]
    rows = {how: sorted((r.key, r.a, r.b or 0.0) for r in _read_all(spark, out[how]).collect())
            for how in ("inner", "leftOuter")}
    assert rows["inner"] == pairs
    assert rows["leftOuter"] == sorted([*pairs, ("k", 8.0, 0.0), ("m", 4.0, 0.0)])
