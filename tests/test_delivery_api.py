"""The API's deliveries as a data source: filters choose requests, and streams go on where they stopped."""

import datetime as dt
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F
from settlekit.sources import delivery_api, paged

# Made-up credentials.
HEADERS = paged.auth_headers("tester", "1", "not-a-real-key")


def made_up_api(log, sizes):
    """An API that notes each request in a file of ``log``. A month has as many deliveries as ``sizes`` says, or none."""
    class Api:
        def fetch(self, endpoint, params, headers):
            import os
            import uuid

            month, offset = params["from"][:7], int(params["offset"])
            with open(os.path.join(log, uuid.uuid4().hex), "w") as file:
                file.write(f"{month} {params['to'][:10]} {offset}")
            return [f"{month} {i}" for i in range(sizes.get(month, 0))][offset : offset + int(params["limit"])]

    return Api()


def asked(log):
    """The months asked for since the last call."""
    seen = [f for f in log.iterdir() if not f.name.endswith(".seen")]
    months = {f.read_text().split()[0] for f in seen}
    for f in seen:
        f.rename(f"{f}.seen")
    return months


SIZES = {"2025-01": 49, "2025-02": 50, "2025-03": 451, "2025-04": 1}


def texts(*months):
    return sorted(f"{m} {i}" for m in months for i in range(SIZES[m]))


def test_filters_on_the_window_choose_the_requests(spark, tmp_path):
    delivery_api.register(spark, made_up_api(str(tmp_path), SIZES), HEADERS)
    rows = (spark.read.format("delivery_api").option("first", "2025-02-01").option("until", "2025-05-31T23:00:00")
            .option("source", "gw").option("max_pages", 11).load())
    all_rows = rows.collect()
    assert sorted(r.payload for r in all_rows) == texts(*SIZES) and asked(tmp_path) == set(SIZES)
    assert len({r.fetch_id for r in all_rows}) == len(all_rows)
    march = F.col("window_from") == dt.datetime(2025, 3, 1)
    got = rows.where(march & F.col("payload").endswith("7")).collect()
    assert sorted(r.payload for r in got) == [t for t in texts("2025-03") if t.endswith("7")]
    assert {(r.source, r.window_to, r.polled_at) for r in got} == {("gw", dt.datetime(2025, 3, 31), dt.datetime(2025, 4, 30, 23))}
    assert asked(tmp_path) == {"2025-03"}
    between = (F.col("window_to") > dt.datetime(2025, 1, 31)) & (F.col("window_from") < dt.datetime(2025, 4, 1))
    assert sorted(r.payload for r in rows.where(between).collect()) == texts("2025-02", "2025-03")
    assert asked(tmp_path) == {"2025-02", "2025-03"}
    assert rows.where(march | F.col("window_from").isNull()).count() == 451


@pytest.mark.parametrize("max_pages,fails", [(9, True), (10, False), (11, False)])
def test_a_full_last_page_fails_whichever_task_reads_it(max_pages, fails):
    class Api:
        def fetch(self, endpoint, params, headers):
            return ["x"] * min(50, max(0, 451 - int(params["offset"])))

    polls = delivery_api.Polls(Api(), HEADERS, {"first": "2025-04-01", "until": "2025-04-01", "max_pages": max_pages})
    with pytest.raises(paged.PagingError, match="allowed pages") if fails else nullcontext():
        assert sorted(r[0] for part in polls.windows(0, polls.due()) for r in polls.read(part)) == list(range(451))


def test_a_window_of_any_size_is_read_to_its_end():
    class Api:
        def fetch(self, endpoint, params, headers):
            return ["x"] * min(50, max(0, 100_051 - int(params["offset"])))

    polls = delivery_api.Polls(Api(), HEADERS, {"first": "2025-04-30", "until": "2025-05-01", "minutes": "1440"})
    ids = [r[0] for part in polls.windows(0, polls.due()) for r in polls.read(part)]
    assert len(ids) == len(set(ids)) == 2 * 100_051
