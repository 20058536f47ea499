"""Allow or block pages using rules on their URLs and aliases, with built-in DataFrame functions only.

Redirects and canonical links identify URLs that refer to the same page. A block propagates to all
aliases in the same connected component, unless a rule explicitly allows one of them.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    octet_length,
    size,
    split,
    struct,
    substring_index,
    when,
)

from hopstrata.llm.graph import find_connected_components, with_root
from hopstrata.llm.rows import literal_dataframe
from hopstrata.llm.urls import (
    normalize_url,
    extract_declared_targets,
    extract_host,
    extract_path,
)
from hopstrata.operators.joins import salted_join
from hopstrata.storage.workspace import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_RULE_BYTES = 48 * 2**20
_BYTES_PER_ENTRY = 150


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a small rule list. Larger lists can use any table with this schema."""
    return literal_dataframe(spark, rules, "action string, host string, path string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the ``host``, ``path`` and ``verdict`` for each (``page_id``, ``url``, ``html``) row.

    A rule matches its host and all subdomains if its path is a prefix of the page's path. The
    longest match is the page's ``rule`` and sets the verdict; allow takes precedence on ties. A
    page with no matching rule is blocked if an alias is blocked (reported in ``alias_rule``) and no
    alias is explicitly allowed. Otherwise it is allowed. Aliases come from the pages' HTML and from
    the crawler's ``redirects`` (``url``, ``target``), and need not appear in ``pages``.

    A null URL or one without ``://`` has an empty host and path, no rule and no alias. Null HTML
    declares no aliases. Duplicate rows are preserved, and other columns are ignored.
    """
    url = col("url")
    targets = extract_declared_targets(url, col("html"))
    parsed_pages = materialize_to_parquet(
        pages.select(
            "page_id", _parse_host_and_path(url).alias("at"), targets.alias("urls")
        )
    )
    aliases = parsed_pages.select("at", explode("urls").alias("target"))
    if redirects is not None:
        aliases = aliases.union(redirects.select(_parse_host_and_path(url), "target"))
    edges = aliases.select("at", _parse_host_and_path(col("target")).alias("to"))
    roots = find_connected_components(
        edges.selectExpr("at.address AS a", "to.address AS b")
    )

    urls = parsed_pages.select("at.*").union(edges.select(inline(array("at", "to"))))
    rule_matches = materialize_to_parquet(_match_longest_rules(urls, rules))
    blocked_roots = (
        with_root(rule_matches, "address", roots)
        .groupBy("root")
        .agg(F.max("allows").alias("allowed"), F.min("rule").alias("alias_rule"))
        .filter("NOT allowed")
    )
    with_rules = salted_join(
        parsed_pages.select("page_id", "at.*"), rule_matches, urls.columns, "left"
    )
    with_alias_rules = salted_join(
        with_root(with_rules, "address", roots), blocked_roots, ["root"], "left"
    )
    is_allowed = coalesce("allows", isnull("alias_rule"))
    return with_alias_rules.select(
        "page_id",
        "host",
        "path",
        "rule",
        when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        when(isnull("rule"), col("alias_rule")).alias("alias_rule"),
    )


def _parse_host_and_path(url: Column) -> Column:
    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "address": normalize_url(url),
    }
    return struct(*(part.alias(name) for name, part in parts.items()))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct matched URL with its longest matching ``rule`` and ``allows`` flag.

    Each path is looked up once per distinct prefix length in its domain's rules, not once per rule.
    """
    rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        lower("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        (col("action") == ALLOW).alias("allows"),
    )
    rule = concat("domain", "prefix")
    label_count = size(split("domain", r"\."))
    rule_count, max_depth, rule_bytes = rules.agg(
        count("*"), F.max(label_count), F.sum(octet_length(rule))
    ).first()
    domains = (
        substring_index("host", ".", -depth) for depth in range(1, (max_depth or 1) + 1)
    )

    def join_lookup(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
        if (
            rule_bytes or 0
        ) + rule_count * _BYTES_PER_ENTRY <= MAX_BROADCAST_RULE_BYTES:
            return df.join(broadcast(lookup), list(keys))
        return salted_join(df, lookup, keys)

    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    by_domain = urls.withColumn("domain", explode(array_distinct(array(*domains))))
    prefixes = join_lookup(by_domain, prefix_lengths, "domain").withColumn(
        "prefix", left("path", "length")
    )
    longest = F.max(struct(length(rule), "allows", rule.alias("rule"))).alias("longest")
    matches = (
        join_lookup(prefixes, rules, "domain", "prefix")
        .groupBy(*urls.columns)
        .agg(longest)
    )
    return matches.select(*urls.columns, "longest.rule", "longest.allows")
