"""Read the paginated web feed as a table, either live or replayed from a response log."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from http import HTTPStatus
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, greatest, lit, when

from hopstrata.feed import FEED_FIELDS
from hopstrata.functions.json_text import object_count
from hopstrata.operators.partitioning import repartition_for_parallelism
from hopstrata.sources.records import explode_array, with_fields
from hopstrata.sources.rest_json import PAGE_PLACEHOLDER, PageFetcher, RestJsonSource
from hopstrata.storage.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

HTTP_OK = HTTPStatus.OK.value

# Pagination stops after this many consecutive pages without records.
LOOKAHEAD_PAGES = 4


class TruncatedFeedError(RuntimeError):
    """The feed has records beyond the last requested page."""


@dataclass(frozen=True)
class WebFeed:
    """Feed responses with at least ``response_id``, ``page``, ``http_status`` and ``body``.

    A response is valid if its status is 200 and its body is a complete JSON array of objects.
    """

    responses: DataFrame

    @classmethod
    def fetch(
        cls,
        spark: SparkSession,
        source: str | DataFrame,
        timeout: float = 30,
        pages: int | None = None,
        **options: float,
    ) -> Self:
        """Fetch the feed from a URL or a DataFrame of ``page`` and ``url``.

        A URL containing ``{page}`` is paginated to the end. If ``pages`` is given, each of those
        pages needs a response, and records on the next page raise ``TruncatedFeedError``. Other
        ``options`` are passed to ``PageFetcher``. Page contents can shift between requests, so
        responses are materialized before they are read.
        """
        fetcher = PageFetcher(timeout, **options)
        if not isinstance(source, str):
            return cls(materialize_to_parquet(fetcher.fetch_all(source)))

        def fetch_batch(first_page: int, page_count: int) -> DataFrame:
            reader = spark.read.format(RestJsonSource.name()).options(
                timeout=timeout, **options
            )
            return materialize_to_parquet(
                reader.load(url=source, first_page=first_page, pages=page_count)
            )

        spark.dataSource.register(RestJsonSource)
        if PAGE_PLACEHOLDER not in source:
            return cls(fetch_batch(1, pages or 1))
        if pages is None:
            return cls(_fetch_all_pages(fetch_batch, fetcher.connections))
        responses = fetch_batch(1, pages + 1)
        if _last_page_with_records(responses) > pages:
            raise TruncatedFeedError(
                f"the feed goes on behind the {pages} pages that were asked for"
            )
        return cls(responses.filter(col("page") <= pages))

    def checked(self) -> DataFrame:
        """Validate the responses, replacing ``body`` with a rejection ``reason``; null if valid."""
        status, body = col("http_status"), col("body")
        reason = (
            when(status.isNull(), "no answer")
            .when(status != HTTP_OK, concat(lit("HTTP status "), status))
            .when(body.isNull() | (body == ""), "empty body")
            .when(object_count(body).isNull(), "not a whole JSON array of objects")
        )
        # Use a generator expression so the check is not re-evaluated in downstream filters.
        return (
            repartition_for_parallelism(self.responses)
            .withColumn("reason", explode(array(reason)))
            .drop("body")
        )

    def rejected(self) -> DataFrame:
        """Return the invalid responses, each with its rejection ``reason``."""
        return self.checked().filter(col("reason").isNotNull())

    def report_rejected(self, path: str) -> int:
        """Write the rejected responses as Parquet to a new ``path``; log and return their count."""
        rejected_df = self.rejected()
        rejected_df.hint("rebalance").write.parquet(path)
        if (
            count := rejected_df.sparkSession.read.schema(rejected_df.schema)
            .parquet(path)
            .count()
        ):
            log.warning(
                "Rejected %d responses; %s lists each with its reason", count, path
            )
        return count

    def records(self) -> DataFrame:
        """Explode valid responses into one ``element_no`` and raw JSON ``record`` per element."""
        return explode_array(
            self.responses.filter(col("http_status") == HTTP_OK), "body"
        )

    def table(self) -> DataFrame:
        """Return each record's feed fields as strings, with its response id, page and position."""
        records = self.records().select("response_id", "page", "element_no", "record")
        return with_fields(records, FEED_FIELDS)


def _last_page_with_records(responses: DataFrame) -> int:
    has_records = (col("http_status") == HTTP_OK) & (object_count(col("body")) > 0)
    return responses.filter(has_records).agg(F.max("page")).first()[0] or 0


def _fetch_all_pages(
    fetch_batch: Callable[[int, int], DataFrame], connections: int
) -> DataFrame:
    """Fetch pages in growing batches, up to the first empty or 404 page after the last record.

    All earlier pages stay in the log, so a failed page leaves the run incomplete.
    """
    batches, pages_fetched, last_data_page = [], 0, 0
    while pages_fetched < last_data_page + LOOKAHEAD_PAGES:
        batch_size = max(connections, LOOKAHEAD_PAGES, pages_fetched // 4)
        batches.append(fetch_batch(pages_fetched + 1, batch_size))
        pages_fetched = pages_fetched + batch_size
        last_data_page = _last_page_with_records(batches[-1]) or last_data_page

    responses = reduce(DataFrame.union, batches)
    page = col("page")
    status = col("http_status")
    end_candidate = when(
        (status == HTTP_OK) & (object_count(col("body")) == 0), page
    ).when(status == HTTPStatus.NOT_FOUND.value, greatest(page - 1, lit(1)))
    (end_page,) = (
        responses.filter(page > last_data_page).agg(F.min(end_candidate)).first()
    )
    return responses.filter(page <= (end_page or pages_fetched))
