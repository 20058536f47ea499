"""Column expressions for parsing URLs and extracting canonical link and redirect targets."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    translate,
    when,
)

from hopstrata.llm.rows import text_or_empty

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)(?:^|&)(?:utm_\w+|gclid|fbclid)=[^&]*"

# Also match comments and scripts so that any tags inside them are skipped.
_CANONICAL_OR_REFRESH_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|((?:link(?=[^<>]*\srel\s*=\s*[\"']?\s*canonical\b)"
    r"|meta(?=[^<>]*\shttp-equiv\s*=\s*[\"']?refresh\b))[^<>]*)>)"
)
_TAG_TARGET_PATTERN = r"(?is)\s(?:href\s*=|content\s*=\s*[\"']?[\d.\s]*[;,]\s*(?:url\s*=)?)\s*[\"']?\s*([^\s\"']+)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(text_or_empty(url), r"://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if ``://`` is missing."""
    return regexp_extract(text_or_empty(url), r"://[^/?#]*([^?#]*)", 1)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, fragment and tracking parameters. Return null if the URL has no host."""
    query = regexp_extract(text_or_empty(url), r"://[^?#]*\??([^#]*)", 1)
    clean_query = nullif(
        btrim(regexp_replace(query, _TRACKING_PARAM_PATTERN, ""), lit("&")), lit("")
    )
    host_and_path = concat(
        extract_host(url), lit("/"), substr(extract_path(url), lit(2))
    )
    return when(extract_host(url) != "", concat_ws("?", host_and_path, clean_query))


def extract_declared_targets(url: Column, html: Column) -> Column:
    """Extract the absolute target URLs of a page's canonical links and ``refresh`` redirects."""
    tags = regexp_extract_all(
        coalesce(html, lit("")), lit(_CANONICAL_OR_REFRESH_TAG_PATTERN)
    )
    targets = transform(
        array_remove(tags, ""), lambda tag: regexp_extract(tag, _TAG_TARGET_PATTERN, 1)
    )
    return transform(
        array_distinct(array_remove(targets, "")),
        lambda target: resolve_url(url, replace(target, lit("&amp;"), lit("&"))),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative ``reference`` against ``base`` to get an absolute URL."""

    def prepend_base_prefix(prefix_pattern: str) -> Column:
        return concat(regexp_extract(base, f"^{prefix_pattern}", 0), reference)

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    relative_path = regexp_extract(reference, r"^[^?#]*", 0)
    base_dir = regexp_replace(extract_path(base), r"/[^/]*\z", "")
    segments = split(concat_ws("/", base_dir, relative_path), r"/|(?<=/\.\.?)\z")
    resolved_relative = concat(
        regexp_extract(base, r"^.*?://[^/?#]*", 0),
        array_join(
            aggregate(segments, array().cast("array<string>"), apply_segment), "/"
        ),
        substr(reference, length(relative_path) + 1),
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), prepend_base_prefix(r"[^/]*"))
        .when(reference.startswith("/"), prepend_base_prefix(r".*?://[^/?#]*"))
        .when(reference.startswith("?"), prepend_base_prefix(r"[^?#]*"))
        .when(reference.startswith("#"), prepend_base_prefix(r"[^#]*"))
        .otherwise(resolved_relative)
    )
