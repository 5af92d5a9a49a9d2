"""Rule-based URL filtering that propagates blocks to aliases connected by redirects or canonical links.

Uses only DataFrame and SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.runtime import stored
from tillbook.operators.components import connected_components
from tillbook.operators.frames import with_columns, summarize
from tillbook.operators.joins import lookup

_OUTPUT_COLUMNS = ("host", "path", "rule", "alias_group", "blocked_by", "verdict")

_IGNORED_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
_ATTR_ASSIGNMENT_PATTERN = r"""\s*=\s*["']?\s*"""
_TARGET_URL_PATTERN = r"""([^"'\s<>]+)"""
_CANONICAL_LINK_PATTERN = rf"(?i)<link(?=[^<>]*\srel{_ATTR_ASSIGNMENT_PATTERN}canonical\b)[^<>]*\shref{_ATTR_ASSIGNMENT_PATTERN}{_TARGET_URL_PATTERN}"
_META_REFRESH_PATTERN = rf"(?i)<meta(?=[^<>]*\shttp-equiv{_ATTR_ASSIGNMENT_PATTERN}refresh\b)[^<>]*\scontent{_ATTR_ASSIGNMENT_PATTERN}[\d.]*\s*[;,]\s*url{_ATTR_ASSIGNMENT_PATTERN}{_TARGET_URL_PATTERN}"


def create_rule_table(
    spark: SparkSession, *, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a rules DataFrame for ``filter_urls`` from short lists. Prefer reading large rule sets from files."""
    rules = [(rule, "allow") for rule in allow] + [(rule, "block") for rule in block]
    rule_array = F.array(
        *(F.array(F.lit(rule), F.lit(action)) for rule, action in rules)
    ).cast("array<array<string>>")
    pairs = spark.range(1, numPartitions=1).select(F.explode(rule_array).alias("pair"))
    return pairs.selectExpr("pair[0] AS rule", "pair[1] AS action")


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Label each page as allowed or blocked based on its ``url``.

    ``rules`` has a ``rule`` column (e.g. ``example.org/shop/``) and an ``action`` column (allow or block). A rule
    matches its host and all subdomains by path prefix. The longest match takes precedence, and allow wins ties.
    Canonical links and meta refreshes in ``html``, along with ``redirects`` (``url`` to ``target``), connect URLs
    into alias groups, transitively and in both directions. If a rule blocks any URL in a group, crawled or not,
    the whole group is blocked except for URLs allowed by their own rule. Allow rules do not propagate; otherwise
    a page could unblock its group by declaring a trusted URL as canonical.

    Adds these columns, overwriting any of the same name: ``host``, ``path``, ``rule`` (the page's own match),
    ``alias_group`` (the group's smallest normalized URL), ``blocked_by`` (the page's own blocking rule, or else
    the group's first in sort order) and ``verdict``. URLs that are null or lack ``://`` get an empty host and path
    and are allowed. Null HTML, rules and link endpoints are ignored. Duplicate rows are preserved.
    """
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = stored(links, "url-links")
    edges = links.select(
        _normalize_url(F.col("url")).alias("one"),
        _normalize_url(F.col("target")).alias("other"),
    )
    groups = connected_components(edges, "one", "other").selectExpr(
        "node AS address", "component AS alias_group"
    )
    groups = stored(groups, "alias-groups")

    all_urls = pages.select("url").unionByName(
        links.selectExpr("explode(array(url, target)) AS url")
    )
    rule_matches = stored(_find_best_matching_rules(all_urls, rules), "ruled-urls")
    blocked_urls = rule_matches.where("action = 'block'").select(
        _normalize_url(F.col("url")).alias("address"), "rule"
    )
    blocked_groups = summarize(
        blocked_urls.join(groups, "address"), ["alias_group"], group_rule="min(rule)"
    )
    aliases = lookup(
        groups,
        stored(blocked_groups, "blocked-groups"),
        on=["alias_group"],
        spread_by=["address"],
    )

    scalar_cols = [
        F.col(f"`{name}`")
        for name, dtype in pages.dtypes
        if name != "html" and "<" not in dtype
    ]
    keyed_pages = pages.select(
        *(
            F.col(f"`{name}`").alias(f"given_{i}")
            for i, name in enumerate(pages.columns)
        ),
        "url",
        _normalize_url(F.col("url")).alias("address"),
        F.xxhash64(*scalar_cols).alias("spread"),
    )
    joined = lookup(keyed_pages, rule_matches, on=["url"], spread_by=["spread"])
    joined = lookup(
        joined,
        stored(aliases, "aliases"),
        on=["address"],
        spread_by=["spread"],
        keys_from=keyed_pages,
    )
    blocked_by_expr = (
        "CASE action WHEN 'allow' THEN NULL WHEN 'block' THEN rule ELSE group_rule END"
    )
    joined = with_columns(
        joined,
        blocked_by=blocked_by_expr,
        verdict=f"if({blocked_by_expr} IS NULL, 'allow', 'block')",
    )
    original_names = {
        f"given_{i}": name
        for i, name in enumerate(pages.columns)
        if name.lower() not in _OUTPUT_COLUMNS
    }
    result = joined.withColumns(
        {"host": _extract_host(F.col("url")), "path": _extract_path(F.col("url"))}
    )
    return result.select(
        *(F.col(tmp_name).alias(name) for tmp_name, name in original_names.items()),
        *_OUTPUT_COLUMNS,
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return each page's ``url`` with the absolute ``target`` of its canonical link and of its meta refresh.

    Only markup before the body is searched; comments and scripts are ignored.
    """
    head = F.regexp_replace(
        F.split("html", r"(?i)<body[\s>]", 2)[0], _IGNORED_MARKUP_PATTERN, ""
    )
    hrefs = F.array(
        *(
            F.regexp_extract("head", pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    links = pages.select("url", head.alias("head")).select(
        "url", F.explode(hrefs).alias("href")
    )
    target = _resolve(F.col("url"), F.replace("href", F.lit("&amp;"), F.lit("&")))
    return links.where("href != ''").select("url", target.alias("target"))


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``action`` for each distinct ``url`` that matches a rule.

    Two equi-joins avoid a per-host cross join of URLs and rules: the first looks up the rule prefix lengths for
    each domain suffix of the URL, and the second matches the path, truncated to each length, against the rules.
    """
    rules = rules.where("rule IS NOT NULL AND action IN ('allow', 'block')").select(
        _ascii_lower(F.substring_index("rule", "/", 1)).alias("domain"),
        F.regexp_extract("rule", "(?s)/.*", 0).alias("prefix"),
        "action",
    )
    rules = stored(
        summarize(
            rules.where("domain != ''"), ["domain", "prefix"], action="min(action)"
        ),
        "url-rules",
    )
    prefix_lengths = summarize(rules, ["domain"], lengths="collect_set(length(prefix))")

    url_parts = urls.select(
        "url",
        F.split(_extract_host(F.col("url")), r"\.").alias("labels"),
        _extract_path(F.col("url")).alias("path"),
    )
    suffixes = "transform(labels, (label, before) -> array_join(slice(labels, before + 1, size(labels)), '.'))"
    domains = url_parts.selectExpr("url", "path", f"explode({suffixes}) AS domain")
    candidates = lookup(
        domains, prefix_lengths, on=["domain"], spread_by=["url"], how="inner"
    )
    prefixes = candidates.selectExpr(
        "url",
        "domain",
        "explode(transform(lengths, length -> left(path, length))) AS prefix",
    )
    matches = lookup(
        prefixes, rules, on=["domain", "prefix"], spread_by=["url"], how="inner"
    )
    precedence = "struct(-length(domain || prefix), action, domain || prefix AS rule)"
    return summarize(matches, ["url"], winner=f"min({precedence})").select(
        "url", "winner.rule", "winner.action"
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_url_part(url, "://([^/?#]*)"))


def _extract_path(url: Column) -> Column:
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to host, path and query, dropping the scheme and fragment. Return null if it has no host."""
    return F.concat(
        F.nullif(_extract_host(url), F.lit("")),
        F.lit("/"),
        _extract_url_part(url, "://[^/?#]*/?([^#]*)"),
    )


def _resolve(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL, following RFC 3986 section 5.2."""
    href_path = _extract_url_part(href, "^([^?#]*)")
    base_dir = F.concat(
        F.lit("/"), _extract_url_part(_extract_path(base), "(?s)^/(.*/)")
    )
    path = F.when(href_path == "", _extract_path(base)).when(
        href_path.startswith("/"), href_path
    )
    path = _remove_dot_segments(path.otherwise(F.concat(base_dir, href_path)))
    return (
        F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(
            href.startswith("//"), F.concat(_extract_url_part(base, "^(.*?:)//"), href)
        )
        .when(href.startswith("#"), base)
        .otherwise(
            F.concat(
                _extract_url_part(base, "^(.*?://[^/?#]*)"),
                path,
                _extract_url_part(href, "([?#].*)"),
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
