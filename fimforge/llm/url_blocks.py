"""URL filters that see through redirects and canonical links.

Rules block or allow a host with its subdomains, below a path. A page that no rule names takes its
verdict from its aliases: URLs joined by redirects and canonical links form one component, and a
component with a blocked URL and no explicitly allowed one is blocked as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimforge.llm.components import connected_components


@dataclass(frozen=True)
class Rule:
    """``target`` is a host and a path, such as ``example.com/de/``."""

    target: str
    verdict: str


DEFAULT_RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
                 Rule("org/fr/", "allow")]
# Query fields that only track where a visitor came from.
TRACKING_FIELDS = "utm_[a-z]+|gclid|fbclid|ref"
MOBILE_HOSTS = "www|m|mobile|amp"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.coalesce(_lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    table = F.array(*[F.struct(F.lit(f".{r.target.partition('/')[0]}").alias("host"),
                               F.lit(f"/{r.target.partition('/')[2]}").alias("path"),
                               F.lit(r.target).alias("rule"), F.lit(r.verdict).alias("verdict"))
                      for r in sorted(rules, key=lambda r: (-len(r.target), r.target))])
    fits = F.filter(table, lambda r: F.concat(F.lit("."), host).endswith(r["host"]) & path.startswith(r["path"]))
    first = F.get(fits, F.lit(0))
    return F.when(first.isNotNull(), F.struct(first["rule"].alias("rule"), first["verdict"].alias("verdict")))


def _ruled(table: DataFrame, url: str, rules: list[Rule]) -> DataFrame:
    """Add the URL's host, path and longest rule."""
    return (table.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
            .withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)))


def standard_redirect(url: Column) -> Column:
    """Where common servers send a URL's variants: https, the bare host, no tracking fields, no
    fragment, no ``.html`` and no closing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, rf"(^|&)({TRACKING_FIELDS})=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    host = F.regexp_replace(url_host(url), rf"^({MOBILE_HOSTS})\.(?=[^.]+\.)", "")
    path = F.regexp_replace(url_path(url), r"(\.html?|/)$", "")
    return F.concat(F.lit("https://"), host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))


def _without_dots(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` steps of a path that begins with a slash."""
    def step(kept: Column, part: Column) -> Column:
        return (F.when(part == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1))))
                .when(part == ".", kept).otherwise(F.concat(kept, F.array(part))))

    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step)
    return F.when(path.contains("/."), F.array_join(steps, "/")).otherwise(path)


def _resolved(url: Column, to: Column) -> Column:
    """The URL that a link target on the page ``url`` means; targets such as ``mailto:`` stay as they are."""
    path = F.regexp_extract(to, r"(?s)^([^?#]*)", 1)
    folder = F.concat(F.regexp_extract(url_path(url), r"(?s)^(.*)/", 1), F.lit("/"))
    whole = F.when(path == "", url_path(url)).when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    site = F.concat(F.regexp_extract(url, r"(?s)^(.*?://)", 1), url_host(url))
    return (F.when(to.startswith("//"), F.concat(F.lit("https:"), to)).when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), to)
            .otherwise(F.concat(site, _without_dots(whole), F.substr(to, F.length(path) + 1))))


def page_links(pages: DataFrame) -> DataFrame:
    """Alias links ``(a, b)`` of ``pages(url, html)``: standard redirects, canonical links and refreshes.

    Relative targets are resolved against the page's URL.
    """
    head = F.regexp_extract(F.col("html"), r"(?is)^(.*?)(?:</head|<body|\z)", 1)
    attributes = r"(?is)<{0}\b(?=[^>]*\b{1}\s*=\s*[\"']?{2}\b)[^>]*?\b{3}[^>\"']*?[\"']?([^\"'>\s]+)"
    canonical = F.regexp_extract(head, attributes.format("link", "rel", "canonical", r"href\s*="), 1)
    refresh = F.regexp_extract(head, attributes.format("meta", "http-equiv", "refresh", r"url\s*="), 1)
    known = pages.where(F.col("url").contains("://")).select(
        "url", F.explode(F.array(F.lit(""), canonical, refresh)).alias("to"))
    target = _resolved(F.col("url"), F.col("to"))
    named = known.where((F.col("to") != "") & target.contains("://")).select(
        standard_redirect(F.col("url")).alias("a"), standard_redirect(target).alias("b"))
    return known.select(F.col("url").alias("a"), standard_redirect(F.col("url")).alias("b")).union(named).distinct()


def judge_pages(pages: DataFrame, links: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict, component)`` for every row of ``pages(page_id, url)``.

    ``links(a, b)`` join URLs that lead to the same page. A fitting rule decides; otherwise the page
    is blocked if some URL of its component is blocked by a rule and none is allowed by one. A null URL
    or one without ``://`` has an empty host and path, fits no rule and is allowed. Rows with equal
    URLs are all returned.
    """
    rules = DEFAULT_RULES if rules is None else rules
    found = connected_components(links)
    verdicts = (_ruled(found, "node", rules).where("found is not null").groupBy("component")
                .agg(F.max(F.col("found.verdict") == "allow").alias("allowed"),
                     F.max(F.col("found.verdict") == "block").alias("blocked")))
    aliases = found.join(verdicts, "component", "left").select(
        F.col("node").alias("url"), "component", F.coalesce(F.col("blocked") & ~F.col("allowed"), F.lit(False)).alias("block"))
    alias_verdict = F.when(F.col("block"), F.lit("block")).otherwise(F.lit("allow"))
    return (_ruled(pages.select("page_id", "url").join(aliases, "url", "left"), "url", rules)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", alias_verdict).alias("verdict"), "component"))
