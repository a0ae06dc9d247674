"""Reading a paged collection: every record once, early stop, budget and error handling."""

import json

import pytest
from pyspark.sql import functions as F
from settlekit.sources import documents, paged

# Made-up credentials.
HEADERS = paged.auth_headers("tester", "1", "not-a-real-key")


def made_up_api(collections, failing=None):
    """An API that serves lists of texts. Its class is local, so that it travels to Spark's workers."""
    class Api:
        calls = []

        def fetch(self, endpoint, params, headers):
            self.calls.append(params["offset"])
            if endpoint == failing or not all(headers.get(h) for h in paged.AUTH_HEADERS):
                raise paged.PagingError("HTTP 503")
            first = int(params["offset"])
            return collections.get(endpoint, [])[first : first + int(params["limit"])]

    return Api()


@pytest.mark.parametrize("n,requests", [(0, 1), (49, 1), (50, 2), (120, 3)])
def test_reading_stops_at_the_first_short_page(n, requests):
    api = made_up_api({"c": [str(i) for i in range(n)]})
    pages = list(paged.read_pages(api, "c", {}, 9, HEADERS))
    assert [r for _, records in pages for r in records] == [str(i) for i in range(n)] and len(api.calls) == requests


def test_every_record_of_every_collection_once(spark):
    texts = {"a": ["line\nbreak\r\n", "", " ", "{not json", None] * 30, "b": [], "c": ["x"] * 50}
    requests = spark.createDataFrame([(e, "kept") for e in texts], "endpoint string, note string").withColumn(
        "params", paged.id_order()).withColumn("max_pages", F.lit(5))
    rows = paged.fetch_collections(requests.withColumn("name", F.col("endpoint")), made_up_api(texts), HEADERS).collect()
    got = sorted((r.name, r.page_offset + r.position, r.record, r.note) for r in rows)
    assert got == [(e, i, t, "kept") for e, all_texts in texts.items() for i, t in enumerate(all_texts)]
    assert all(r.position < 50 and r.page_offset % 50 == 0 for r in rows)


def test_full_last_page_error_status_and_missing_headers_raise():
    with pytest.raises(paged.PagingError, match="allowed pages"):
        list(paged.read_pages(made_up_api({"c": ["x"] * 100}), "c", {}, 2, HEADERS))
    with pytest.raises(paged.PagingError):
        list(paged.read_pages(made_up_api({}, failing="c"), "c", {}, 2, HEADERS))
    with pytest.raises(paged.PagingError):
        list(paged.read_pages(made_up_api({}), "c", {}, 2, {}))


def test_order_export(spark, tmp_path):
    # A made-up export with a line that was cut off and one whose date is none.
    lines = ['{"doc_id": "a", "date": "2025-05-01T10:00:00", "final_status": "CLOSED", "more": 1}', '{"doc_id": "b"}',
             '{"doc_id": "c", "da', '{"doc_id": "d", "date": "soon"}']
    (tmp_path / "export.json").write_text("\n".join(lines))
    rows = documents.read_export(spark, str(tmp_path), skip_broken=True).collect()
    assert sorted((r.doc_id or "", r.final_status or "", r.broken_line or "") for r in rows) == [
        ("", "", lines[2]), ("", "", lines[3]), ("a", "CLOSED", ""), ("b", "", "")]
    with pytest.raises(Exception, match="broken line"):
        documents.read_export(spark, str(tmp_path)).collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        documents.read_export(spark, str(tmp_path / "none"))


def test_split_array_keeps_exact_texts():
    body = '[{"a": 1,  "b": "x"}, "s", [1, 2] , 3.50]'
    assert paged.split_array(body) == ['{"a": 1,  "b": "x"}', '"s"', "[1, 2]", "3.50"]


class FakeResponse:
    def __init__(self, body):
        self.body = body.encode("utf-8")

    def read(self):
        return self.body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_sends_headers_and_paging_parameters(monkeypatch):
    import urllib.error
    import urllib.parse
    import urllib.request

    seen = []
    # Canned pages made up for this test; no request leaves the process.
    pages = {0: [{"_id": f"x{i}", "name": "n"} for i in range(50)], 50: [{"_id": "y", "name": "m"}]}

    def fake_urlopen(request, timeout=None):
        url = urllib.parse.urlparse(request.full_url)
        params = dict(urllib.parse.parse_qsl(url.query))
        seen.append((url.path, params, dict(request.header_items())))
        return FakeResponse(json.dumps(pages.get(int(params["offset"]), [])))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = paged.HttpTransport("https://api.example.invalid")
    params = {"sort_field": "id", "sort_direction": "asc"}
    pages = list(paged.read_pages(transport, "couriers", params, 10, HEADERS))
    assert [len(records) for _, records in pages] == [50, 1] and pages[1][1] == ['{"_id": "y", "name": "m"}']
    assert [p["offset"] for _, p, _ in seen] == ["0", "50"]
    assert all(p["limit"] == "50" and p["sort_field"] == "id" for _, p, _ in seen)
    assert all(h.get("X-api-key") == "not-a-real-key" for _, _, h in seen)

    def failing(request, timeout=None):
        raise urllib.error.HTTPError(request.full_url, 500, "boom", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", failing)
    with pytest.raises(paged.PagingError):
        list(paged.read_pages(transport, "couriers", params, 10, HEADERS))
