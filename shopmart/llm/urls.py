"""URL filters that follow redirects and canonical links.

A rule names a host and a path prefix and holds for subdomains too.  URLs that
lead to one another by redirect, canonical link or the usual spellings of one
address (scheme, ``www.`` or ``m.``, tracking parameters, a closing slash) form
a component, and a block of one of them holds for those without a rule of
their own, unless another of them is explicitly allowed.
"""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.text import ascii_lower
from shopmart.operators.components import connected_components
from shopmart.session import reliable_checkpoint

ALLOW, BLOCK = "allow", "block"


def _address(url: Column) -> Column:
    """What follows the first ``://``; empty if there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")


def host_of(url: Column) -> Column:
    return F.coalesce(ascii_lower(F.regexp_extract(_address(url), r"^[^/?#]*", 0)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_address(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def usual_form(url: Column) -> Column:
    """One spelling for addresses that servers commonly redirect to each other."""
    query = F.regexp_extract(_address(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda x: ~x.rlike(r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)")), "&")
    return F.concat(
        F.regexp_replace(host_of(url), r"^(www|m)\.", ""), F.regexp_replace(path_of(url), r"(/index\.html?|/)$", ""),
        F.lit("?"), kept,
    )


def _resolved(page, target):
    """``target`` as seen from the address ``page``; null if they make no address."""
    try:
        return urljoin(page, target) if page else None
    except ValueError:
        return None


def declared_links(pages: DataFrame) -> DataFrame:
    """(url, target): canonical links and immediate refreshes named in the pages' ``html``, relative ones resolved."""
    tag = F.regexp_extract("html", r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>""", 0)
    canonical = F.regexp_extract(tag, r"""(?i)\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(
        "html", r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh["']?[^>]*?\burl=["']?([^"'\s>]+)""", 1
    )
    named = pages.select("url", F.explode(F.array(canonical, refresh)).alias("target")).where("target != ''")
    absolute = F.col("target").rlike(r"(?i)^[a-z][a-z0-9+.-]*://")
    relative = named.where(~absolute).select("url", F.udf(_resolved, "string")("url", "target").alias("target"))
    return named.where(absolute).union(relative.where("target like '%://%'"))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for each distinct URL that a rule (host, path, verdict) fits; the longest wins.

    Of rules for the same host and path, allow wins.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rule = F.concat("rule_host", "rule_path")
    return (
        urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .where("host != ''")
        .select("url", "path", F.explode(suffixes).alias("rule_host"))
        .join(named, "rule_host")
        .where(F.startswith("path", "rule_path"))
        .groupBy("url")
        .agg(F.max(F.struct(F.char_length(rule).alias("n"), rule.alias("rule"), (F.col("verdict") == ALLOW).alias("ok"))).alias("best"))
        .select("url", "best.rule", F.when(F.col("best.ok"), ALLOW).otherwise(BLOCK).alias("verdict"))
    )


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, followed) for every row of ``pages`` (page_id, url, ...).

    ``links`` has (url, target) redirects and canonical links, those that the
    pages declare if left out and ``pages`` has html.  ``followed`` tells that
    a block came over a link.  A URL that nothing is known about is allowed, as
    is a null URL or one without ``://``; these have an empty host and path.
    """
    if links is None and "html" in pages.columns:
        links = declared_links(pages)
    known = pages.select("url")
    edges = known
    if links is not None:
        links = reliable_checkpoint(links.select("url", "target").distinct())
        edges = known.union(links.select("target"))
    urls = reliable_checkpoint(edges.where("url like '%://%'").distinct())
    ruled = reliable_checkpoint(matching_rules(urls, rules))
    edges = urls.select(F.col("url").alias("a"), usual_form(F.col("url")).alias("b"))
    if links is not None:
        edges = edges.union(links)
    members = connected_components(edges)
    blocked = reliable_checkpoint(
        members.join(ruled, F.col("node") == F.col("url"))
        .groupBy("root")
        .agg(F.bool_or(F.col("verdict") == ALLOW).alias("allowed"))
        .where("not allowed")
    )
    followed = members.join(blocked, "root", "left_semi").select(F.col("node").alias("url"), F.lit(True).alias("followed"))
    decided = reliable_checkpoint(
        urls.join(ruled, "url", "left").join(followed, "url", "left").select(
            F.col("url").alias("known_url"), "rule", "verdict", F.expr("followed is not null and rule is null").alias("followed")
        )
    )
    return pages.select("page_id", "url").join(decided, F.col("url") == F.col("known_url"), "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.when(F.col("followed"), BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.coalesce("followed", F.lit(False)).alias("followed"),
    )
