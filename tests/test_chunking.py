"""Jobs built on chunked running aggregates give the same rows with tiny chunks.

Default chunks are large, so on small tables everything falls in one chunk;
here the chunk size is forced down so prefixes cross many chunk borders.
"""

import pytest

from tests.oracle import assert_same
from tidemark.operators import running as R
from tidemark.plans import orders_sql, state, words, words_sql


@pytest.fixture()
def tiny_chunks(monkeypatch):
    original = R.id_chunk
    monkeypatch.setattr(state, "id_chunk", lambda col, n=50: original(col, n))
    monkeypatch.setattr(R, "WHOLE_ROWS", 20)
    monkeypatch.setattr(words, "rate_chunk_seconds", lambda df, ts: 900.0)


@pytest.mark.parametrize("job,sql", [
    (state.rolling_reduce, orders_sql.FOLDED_PROVINCE_STATE_SQL),
    (state.rolling_sum, orders_sql.RUNNING_CITY_MONEY_SQL),
    (state.map_state_count, orders_sql.USER_CITY_TOUCHES_SQL),
    (words.state_ttl, words_sql.EXPIRING_COUNT_SQL),
    (words.word_count_windows, words_sql.PAIR_WINDOWS_SQL),
    (words.watermark_at_source, words_sql.SOURCE_WATERMARKS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_tiny_chunks(spark, small_dir, tiny_chunks, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)
