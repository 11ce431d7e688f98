"""Word lines whose times lie at the ends of what 64 bits hold."""

import datetime as dt

from tidemark.plans import words


def test_extreme_times_stay_out_of_event_time_windows(spark, tmp_path):
    # Lines are made up for the test.
    lines = ["A_1000", "A_-9223372036854775808", "A_9223372036854775", "A_9223372036854775807", "A_9000000000000001",
             "A_8999999999999999"]
    at = dt.datetime(2024, 3, 1)
    spark.createDataFrame([(i, at + dt.timedelta(seconds=i), l) for i, l in enumerate(lines)],
                          "line_id long, arrived_at timestamp, line string").write.parquet(f"{tmp_path}/word_lines.parquet")
    base = str(tmp_path)
    times = {r.line_id: r.t for r in words.word_event_time(spark, base).selectExpr("line_id", "ts is not null t").collect()}
    assert times == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True}
    assert words.word_global_totals(spark, base).first().row_count == 6
    counts = words.word_tumbling_counts(spark, base).selectExpr("sum(row_count) n").first()
    assert counts.n == 2
    for job in (words.late_word_window_counts, words.word_sliding_counts, words.word_session_counts,
                words.watermark_delay, words.keep_last_duration):
        assert job(spark, base).selectExpr("count(*) n").first().n > 0
