"""Landing texts into staging: each distinct text once, reruns and batches change nothing."""

import tempfile

from settlekit.operators import landing as L


def rows(df):
    return sorted((r.workflow_value, r.from_date, r.to_date) for r in df.collect())


def test_first_window_wins(spark):
    data = [(1, "s", __import__("datetime").datetime(2025, 7, 1), None, "w1", "w1", 0, "x"),
            (2, "s", __import__("datetime").datetime(2025, 6, 1), None, "w0", "w0", 0, "x")]
    feed = spark.createDataFrame(data, "fetch_id long, source string, polled_at timestamp_ntz, "
                                       "received_at timestamp_ntz, window_from string, "
                                       "window_to string, page_offset int, payload string")
    staged = spark.createDataFrame([], "id long, workflow_value string")
    out = L.new_payloads(feed, L.text_digests(staged)).collect()
    assert [(r.first_fetch_id, r.from_date, r.fetches) for r in out] == [(2, "w0", 2)]
