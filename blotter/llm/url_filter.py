"""Allow or block pages using site-level rules and a URL blocklist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.bloom import MAX_FILTER_BYTES, bloom_join
from blotter.llm.text import ascii_lower, null_to_empty
from blotter.operators.joins import lookup_join
from blotter.sources.scratch import materialise

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"^(utm_\w*|ref|fbclid|gclid|msclkid)(=|$)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_PATH_QUERY, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return F.regexp_extract(null_to_empty(url), _HOST_PATH_QUERY, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, `www.`, default port, trailing dot and slash, tracking parameters
    and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    params = F.split(F.regexp_extract(null_to_empty(url), _HOST_PATH_QUERY, 3), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.sort_array(non_tracking_params), "&"), F.lit(""))
    return F.when(
        host != "",
        F.concat_ws("?", F.concat(host, F.rtrim(url_path(url), F.lit("/"))), query),
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the `page_id`, `host`, `path`, `rule`, `verdict` and `listed` of each row of `pages` (`page_id`, `url`).

    A rule (`host`, `path`, `verdict` allow or block) matches pages on its host or any subdomain whose
    path starts with the rule's path. The longest match wins; ties go to the longer host, then to block.
    If no rule matches, a page is blocked when its canonical URL is `listed` in `blocked_urls` (`url`),
    and allowed otherwise. The rules and the blocklist may be of any size, or empty.

    A null or malformed URL has an empty host and path and is allowed. Rows are classified independently,
    regardless of their ids. Rules and blocklist entries with nulls are ignored, and duplicates have no
    effect. URLs are never truncated. Other columns of `pages` are neither read nor returned.
    """
    url_cols = [
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        canonical_url("url").alias("canonical"),
    ]
    urls = materialise(pages.select("page_id", *url_cols))

    blocklist = materialise(
        blocked_urls.select(canonical_url("url").alias("canonical")).distinct()
    )
    blocklist_matches = bloom_join(
        urls.select("canonical"), blocklist, "canonical", max_filter_bytes
    ).distinct()
    flagged = lookup_join(
        urls,
        materialise(blocklist_matches.withColumn("listed", F.lit(True))),
        ["canonical"],
    )
    with_rule = lookup_join(
        flagged,
        materialise(_match_longest_rules(urls, rules, max_filter_bytes)),
        ["host", "path"],
    )

    is_listed = F.isnotnull("listed")
    verdict = F.coalesce("verdict", F.when(is_listed, "block").otherwise("allow"))
    return with_rule.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        is_listed.alias("listed"),
    )


def _match_longest_rules(
    urls: DataFrame, rules: DataFrame, max_filter_bytes: int
) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each `host` and `path` that has a match.

    Each URL is exploded into join keys from its host suffixes and path prefixes, using only lengths that
    occur in the rules. This makes the match an equi-join, whose cost does not depend on the number of rules.
    """
    valid_rules = rules.dropna(subset=["host", "path"]).filter(
        "host <> '' AND verdict IN ('allow', 'block')"
    )
    scope = F.struct(ascii_lower("host").alias("host"), "path").alias("scope")
    scopes = materialise(
        valid_rules.groupBy(scope).agg(F.max("verdict").alias("verdict"))
    )
    depths, lengths = scopes.agg(
        F.collect_set(_host_depth("scope.host")), F.collect_set(F.length("scope.path"))
    ).first()

    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.explode(
            F.filter(F.lit(sizes).cast("array<int>"), lambda size: size <= max_size)
        )

    with_depth = urls.select(
        "host", "path", explode_sizes(depths, _host_depth("host")).alias("depth")
    )
    candidates = with_depth.withColumn(
        "length", explode_sizes(lengths, F.length("path"))
    ).selectExpr(
        "host",
        "path",
        "struct(substring_index(host, '.', -depth) AS host, left(path, length) AS path) AS scope",
    )
    rule = F.concat("scope.host", "scope.path")
    best_match = F.max(
        F.struct(F.length(rule), F.length("scope.host"), rule.alias("rule"), "verdict")
    ).alias("best")
    matches = bloom_join(candidates, scopes, "scope", max_filter_bytes)
    return (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "best.rule", "best.verdict")
    )


def _host_depth(host: str) -> Column:
    return F.size(F.split(host, r"\."))
