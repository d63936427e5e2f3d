"""URL filters: block and allow rules, carried over to the aliases of each page.

A rule names a host and the start of a path; it fits the host and its subdomains, and the longest
fitting rule decides. Redirects and canonical links connect URLs that serve the same page. A URL that
no rule fits takes over the decision of its connected component: allowed if a rule allows any member,
else blocked if a rule blocks one, else allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """The form that aliases of a page share: https, without fragment, ending and tracking parameters."""
    path = F.regexp_replace(path_of(url), r"(/index\.html?|\.html?|/)$", "")
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]+)", 1), "&")
    told = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|ref|gclid|fbclid)(=|$)")))
    return F.concat(F.lit("https://"), host_of(url), path, F.when(F.size(told) > 0, F.concat(F.lit("?"), F.array_join(told, "&"))).otherwise(""))


def alias_links(pages: DataFrame) -> DataFrame:
    """Each URL that isn't in its canonical form, linked to it: source, target."""
    links = pages.where("url like '%://%'").select(F.col("url").alias("source"), canonical_url(F.col("url")).alias("target"))
    return links.where("source != target").distinct()


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and immediate redirects that the ``html`` of pages states: source, target.

    Relative targets are left out; pages without such tags give no rows.
    """
    tag = F.explode(F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0)))
    canonical = F.when(F.col("tag").rlike(r"(?i)\brel=[\"']?canonical\b"),
                       F.regexp_extract("tag", r"(?i)\bhref=[\"']?([^\"'\s>]+)", 1))
    refresh = F.when(F.col("tag").rlike(r"(?i)\bhttp-equiv=[\"']?refresh\b"),
                     F.regexp_extract("tag", r"(?i)\burl=[\"']?([^\"'\s>]+)", 1))
    return (pages.select(F.col("url").alias("source"), tag.alias("tag"))
            .select("source", F.coalesce(canonical, refresh).alias("target")).where("target like '%://%'"))


def _fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each URL, for those that have one: id, rule, action."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = urls.select("id", "path", F.explode(suffixes).alias("rule_host"))
    named = named.join(rules.withColumnsRenamed({"host": "rule_host", "path": "rule_path"}), "rule_host")
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "action")).alias("best")
    return named.where(F.startswith("path", "rule_path")).groupBy("id").agg(best).select("id", "best.rule", "best.action")


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict (allow or block).

    ``links`` (source, target) are redirects and canonical links; ``rules`` (host, path, action) hold
    each host and path once. A null URL, or one without ``://``, has an empty host and path; only a
    link can block it. Null ends of links connect nothing.
    """
    ends = links.select(F.col("source").alias("url")).union(links.select("target"))
    urls = (pages.select("url").union(ends).where("url is not null").distinct()
            .select(F.xxhash64("url").alias("id"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    fitting = _fitting_rules(urls, rules)
    edges = links.dropna(subset=["source", "target"]).select(F.xxhash64("source").alias("a"), F.xxhash64("target").alias("b"))
    groups = connected_components(edges).withColumnRenamed("node", "id")
    # "allow" is the lesser word, so it takes precedence in a component
    decided = groups.join(fitting, "id").groupBy("component").agg(F.min("action").alias("inherited"))
    inherited = groups.join(decided, "component").select("id", "inherited")
    return (pages.select("page_id", F.xxhash64("url").alias("id"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .join(fitting, "id", "left").join(inherited, "id", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("action", "inherited", F.lit("allow")).alias("verdict")))
