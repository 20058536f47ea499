"""Tests for the web feed and file readers, using synthetic pages, URLs and malformed files."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql.datasource import InputPartition

from hopstrata.session import create_local_dataframe
from hopstrata.sources import rest_json
from hopstrata.sources.rest_json import PageFetcher, RestJsonReader
from hopstrata.sources.web_feed import TruncatedFeedError, WebFeed
from tests.support import assert_same_rows, responses, collect_tuples


def test_pages_are_fetched_once_and_read_as_one_table(spark, tmp_path):
    bodies = [
        '[{"id":"a","phone":5550100},{"id":"b"}]',
        '{"message":"busy"}',
        '[{"id":"ç"}]',
    ]
    pages = [tmp_path / f"{i}.json" for i in range(4)]
    for page, body in zip(pages, bodies, strict=False):
        page.write_text(body, encoding="utf-8")
    urls_df = create_local_dataframe(
        spark, enumerate(map(Path.as_uri, pages), 1), "page int, url string"
    )
    feed = WebFeed.fetch(spark, urls_df, attempts=1, connections=3)
    pages[0].write_text("[]")

    records_df = feed.table().select("page", "element_no", "id", "phone")
    assert_same_rows(
        records_df, [(1, 1, "a", "5550100"), (1, 2, "b", None), (3, 1, "ç", None)]
    )
    rejected_df = feed.rejected().select("page", "reason")
    assert_same_rows(
        rejected_df, [(2, "not a whole JSON array of objects"), (4, "HTTP status 404")]
    )


def test_page_is_retried_until_response_is_valid(monkeypatch):
    stub_responses = [
        TimeoutError(),
        HTTPError("", 503, "", {}, io.BytesIO(b"[]")),
        addinfourl(io.BytesIO(b'[{"id"'), {}, "", 200),
        addinfourl(io.BytesIO(b"[{}]"), {}, "", 200),
    ]
    calls, retry_delays = [], []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        if isinstance(response := stub_responses.pop(0), Exception):
            raise response
        return response

    monkeypatch.setattr(rest_json.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(rest_json, "sleep", retry_delays.append)
    options = {"url": "https://feed.example/?p={page}", "timeout": "2", "attempts": "9"}
    (batch,) = RestJsonReader(options | {"pages": "7"}).read(InputPartition(7))
    response_log = collect_tuples(batch.select(["attempt", "http_status", "body"]))
    assert response_log == [
        (1, None, None),
        (2, 503, "[]"),
        (3, 200, '[{"id"'),
        (4, 200, "[{}]"),
    ]
    assert calls == [("https://feed.example/?p=7", 2)] * 4
    assert retry_delays == [60] * 3


def test_failed_pages_are_retried_together_except_404s(monkeypatch):
    stub_responses = {
        "a": (503, ""),
        "b": (404, ""),
        "c": (None, None),
        "d": (200, "[]"),
    }
    calls = []
    monkeypatch.setattr(
        rest_json, "_get", lambda url, _: calls.append(url) or stub_responses[url]
    )
    monkeypatch.setattr(rest_json, "sleep", calls.append)
    list(
        PageFetcher(attempts=3, retry_delay=5).fetch_many(enumerate(stub_responses, 1))
    )
    assert calls == ["a", "b", "c", "d", 5, "a", "c", 5, "a", "c"]


def write_feed_pages(feed_dir, bodies):
    for page, body in enumerate(bodies, 1):
        if body is not None:
            (feed_dir / f"{page}.json").write_text(body)
    return feed_dir.as_uri() + "/{page}.json"


@pytest.mark.parametrize(
    ("bodies", "lost"),
    [
        (["[{}]"] * 3, []),
        (["[{}]"] * 3 + ["[]"] + ["[{}]"] * 2 + ["[]", "cut"], []),
        (["[{}]", None, "[{}]", "cut"], [2, 4]),
        ([], [1]),
    ],
    ids=["ends absent", "empty page in the middle", "holes", "no feed"],
)
def test_pagination_continues_to_end_of_feed(spark, tmp_path, bodies, lost):
    feed = WebFeed.fetch(
        spark, write_feed_pages(tmp_path, bodies), attempts=1, connections=2
    )
    non_empty_pages = [(page,) for page, body in enumerate(bodies, 1) if body == "[{}]"]
    assert_same_rows(feed.records().select("page"), non_empty_pages)
    assert_same_rows(feed.rejected().select("page"), [(page,) for page in lost])


def test_fetch_raises_when_page_limit_truncates_feed(spark, tmp_path):
    with pytest.raises(TruncatedFeedError, match="behind the 2 pages"):
        WebFeed.fetch(spark, write_feed_pages(tmp_path, ["[{}]"] * 3), pages=2)


@pytest.mark.parametrize(
    "options", [{}, {"url": ""}, {"url": "a", "pages": "2"}, {"url": "{page}"}]
)
def test_reader_rejects_invalid_url_options(options):
    with pytest.raises(ValueError):
        RestJsonReader(options)


def test_each_rejected_page_is_reported_with_its_reason(spark, tmp_path, caplog):
    response_log = [
        {"body": "[]"},
        {"http_status": 500, "body": "[]"},
        {"body": ""},
        {"http_status": None},
    ]
    report_path = str(tmp_path / "rejected")
    assert WebFeed(responses(spark, response_log)).report_rejected(report_path) == 3
    reasons_df = spark.read.parquet(report_path).select("response_id", "reason")
    assert_same_rows(
        reasons_df, [(2, "HTTP status 500"), (3, "empty body"), (4, "no answer")]
    )
    assert "Rejected 3 responses" in caplog.text
