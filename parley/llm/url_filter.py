"""URL filter whose block decisions reach the aliases of a blocked page.

Pages name other addresses of themselves by canonical links and refresh
redirects. The connected components of these links are one page each, and a
rule that fits one address decides for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.common import stored
from parley.llm.components import connected_components

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK_TAG = r"(?is)<(?:link|meta)\b[^>]*>"
CANONICAL = r"(?is)\brel\s*=\s*[\"']?canonical\b"
REFRESH = r"(?is)\bhttp-equiv\s*=\s*[\"']?refresh\b"
HREF = r"(?is)\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
REFRESH_URL = r"(?is)\burl\s*=\s*['\"]?([^'\">\s]+)"


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, group), F.lit(""))


def host_of(url: Column) -> Column:
    """What follows ``://`` up to the path, with A-Z lower-cased; empty without ``://``."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return _part(url, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null. The list is part of the plan."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def linked_addresses(url: Column, html: Column) -> Column:
    """Absolute addresses that a page names as its canonical address or redirects to."""
    tags = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(LINK_TAG), F.lit(0))
    canonical = F.transform(
        F.filter(tags, lambda t: t.rlike(CANONICAL)),
        lambda t: F.concat(*[F.regexp_extract(t, HREF, group) for group in (1, 2, 3)]),
    )
    refresh = F.transform(F.filter(tags, lambda t: t.rlike(REFRESH)), lambda t: F.regexp_extract(t, REFRESH_URL, 1))
    folder = F.regexp_replace(path_of(url), "[^/]*$", "")

    def absolute(link: Column) -> Column:
        link = F.replace(F.trim(link), F.lit("&amp;"), F.lit("&"))
        return (
            F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(F.lit("http://"), host_of(url), link))
            .otherwise(F.concat(F.lit("http://"), host_of(url), F.when(folder == "", "/").otherwise(folder), link))
        )

    return F.transform(F.filter(F.concat(canonical, refresh), lambda link: F.trim(link) != ""), absolute)


def address(url: Column) -> Column:
    """What tells pages apart: host, path and query, whatever the scheme and fragment."""
    return F.concat(host_of(url), F.lit("/"), F.ltrim(path_of(url), F.lit("/")), _part(url, 3))


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judge every page (page_id, url, html): page_id, host, path, rule, verdict and ``alias_of``.

    The longest fitting rule decides. Without one, a page is allowed if a rule
    allows an alias, else blocked if a rule blocks an alias, else allowed.
    ``alias_of`` is the smallest address that links reach, or null. A null
    address, or one without ``://``, has an empty host and path and no aliases.
    """
    url = F.col("url")
    judged = stored(
        pages.select(
            "page_id",
            host_of(url).alias("host"),
            path_of(url).alias("path"),
            F.when(host_of(url) != "", address(url)).alias("address"),
            linked_addresses(url, F.col("html")).alias("links"),
        ),
        "url_filter",
    )
    links = judged.filter("address is not null").select("address", F.explode("links").alias("link"))
    parts = connected_components(links.select("address", address(F.col("link")).alias("link")))
    known = F.concat(F.lit("http://"), F.col("node"))
    decided = parts.withColumn("verdict", fitting_rule(host_of(known), path_of(known), rules)["verdict"])
    by_component = decided.groupBy("component").agg(F.min("verdict").alias("alias_verdict"))  # allow sorts before block
    aliases = parts.join(by_component, "component")
    own = fitting_rule(F.col("host"), F.col("path"), rules)
    return judged.join(aliases, judged["address"] == aliases["node"], "left").select(
        "page_id",
        "host",
        "path",
        own["rule"].alias("rule"),
        F.coalesce(own["verdict"], "alias_verdict", F.lit("allow")).alias("verdict"),
        F.col("component").alias("alias_of"),
    )
