"""Fetch the pages of a web feed on the executors.

The result is a log with one row per request. ``PageFetcher`` takes a DataFrame of URLs; the
``rest_json`` data source generates the page numbers itself and takes these options:

``url``
    The feed URL, where ``{page}`` is a placeholder for the page number.
``pages``, ``first_page``
    The number of pages to fetch and the page to start from. ``pages`` is required if the URL
    contains ``{page}``; ``WebFeed.fetch`` detects the end of a feed automatically.
``timeout``, ``attempts``, ``retry_delay``, ``connections``
    See ``PageFetcher``.

This module imports nothing else from the package and is pickled by value, so executors
do not need the package installed.
"""

import json
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, fields
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched
from time import monotonic, sleep
from urllib import request
from urllib.error import HTTPError

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_PLACEHOLDER = "{page}"

_LOG_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "page": pa.int64(),
        "attempt": pa.int32(),
        "requested_at": pa.timestamp("us", "UTC"),
        "elapsed_ms": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_RESPONSES_PER_BATCH = 64


def _get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Return the status and body of a GET request; both are None without a readable response."""
    try:
        try:
            response = request.urlopen(url, timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            # URL schemes such as file:// have no status code.
            return response.status or HTTPStatus.OK.value, response.read().decode(
                "utf-8-sig"
            )
    except (OSError, HTTPException, UnicodeDecodeError) as error:
        is_file_missing = isinstance(getattr(error, "reason", None), FileNotFoundError)
        return (HTTPStatus.NOT_FOUND.value, "") if is_file_missing else (None, None)


def _is_record_array(body: str) -> bool:
    try:
        value = json.loads(body)
    except (ValueError, RecursionError):
        return False
    return isinstance(value, list) and all(
        isinstance(element, dict) for element in value
    )


@dataclass(frozen=True)
class PageFetcher:
    """Fetch pages with retries and bounded concurrency.

    ``timeout`` is the connect and read timeout in seconds. Each page is requested up to
    ``attempts`` times, at least ``retry_delay`` seconds apart; a 404 is not retried.
    ``connections`` is the number of tasks, and therefore the limit on concurrent requests.
    """

    timeout: float = 30
    attempts: int = 4
    retry_delay: float = 60
    connections: int = 16

    def fetch_all(self, page_urls: DataFrame) -> DataFrame:
        """Fetch each ``url`` in ``page_urls``. ``page`` numbers must be distinct and positive."""

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            return self.fetch_many((row["page"], row["url"]) for row in rows)

        partitioned_df = page_urls.select("page", "url").repartition(
            self.connections, "page"
        )
        return partitioned_df.mapInArrow(fetch_batches, from_arrow_schema(_LOG_SCHEMA))

    def fetch_many(self, pages: Iterable[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
        for batch in batched(self._responses(pages), _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(batch), _LOG_SCHEMA)

    def _responses(self, pages: Iterable[tuple[int, str]]) -> Iterator[dict]:
        """Request all pages, then retry failures in rounds so retries do not block other pages."""
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                sleep(self.retry_delay)
            failed_pages = []
            for page, url in pages:
                yield (response := self._request(page, url, attempt))
                status = response["http_status"]
                body = response["body"]
                is_valid = status == HTTPStatus.OK and _is_record_array(body)
                if not is_valid and status != HTTPStatus.NOT_FOUND:
                    failed_pages.append((page, url))
            if not (pages := failed_pages):
                return

    def _request(self, page: int, url: str, attempt: int) -> dict:
        requested_at = datetime.now(UTC)
        start_time = monotonic()
        status, body = _get(url, self.timeout)
        return {
            "response_id": (page - 1) * self.attempts + attempt,
            "page": page,
            "attempt": attempt,
            "requested_at": requested_at,
            "elapsed_ms": round((monotonic() - start_time) * 1000) if status else None,
            "http_status": status,
            "body": body,
        }


class RestJsonReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self.url = options.get("url")
        page_count = int(options.get("pages", 1))
        if not self.url or (page_count > 1 and PAGE_PLACEHOLDER not in self.url):
            raise ValueError(
                "Give the option url, with {page} in it if there are several pages"
            )
        if PAGE_PLACEHOLDER in self.url and "pages" not in options:
            raise ValueError(
                "Give the option pages, or let WebFeed.fetch find the end of the feed"
            )
        first_page = int(options.get("first_page", 1))
        self.pages = range(first_page, first_page + page_count)
        kwargs = {
            f.name: f.type(options[f.name])
            for f in fields(PageFetcher)
            if f.name in options
        }
        self.fetcher = PageFetcher(**kwargs)
        self.tasks = max(1, min(page_count, self.fetcher.connections))

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(first_page) for first_page in self.pages[: self.tasks]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        pages = range(partition.value, self.pages.stop, self.tasks)
        return self.fetcher.fetch_many(
            (n, self.url.replace(PAGE_PLACEHOLDER, str(n))) for n in pages
        )


class RestJsonSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rest_json"

    def schema(self) -> StructType:
        return from_arrow_schema(_LOG_SCHEMA)

    def reader(self, schema: StructType) -> RestJsonReader:
        return RestJsonReader(self.options)
