"""Allow and block rules for page addresses, carried over to their aliases.

Pages that redirect to each other or name a common canonical address are one page
under several addresses. A page without a rule of its own is blocked if any of its
aliases is blocked and none is explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.components import connected_components
from tallystream.session import materialize

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\bcontent\s*=\s*["']?[^"'>;]*;\s*url\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A to Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule (verdict, host, path) fits its host and all subdomains if the path starts with
    the rule's. Of equally long rules, allow comes first.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0] != ALLOW, r))
    fits = [
        F.when(
            ((host == F.lit(h)) | F.endswith(host, F.lit(f".{h}"))) & F.startswith(path, F.lit(p)),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in ordered
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def address(url: Column) -> Column:
    """An address without scheme and fragment, its host in lower case; null if it has no host."""
    host = host_of(url)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host != "", F.concat(host, F.when(rest == "", F.lit("/")).otherwise(rest)))


def without_dots(path: Column) -> Column:
    """A path that starts with ``/``, its ``.`` and ``..`` segments resolved."""
    # a last dot segment names a folder
    closed = F.regexp_replace(F.substr(path, F.lit(2)), r"(^|/)(\.\.?)\z", "$1$2/")

    def step(kept: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))).when(segment == ".", kept)
            .otherwise(F.concat(kept, F.array(segment)))
        )

    segments = F.aggregate(F.split(closed, "/"), F.array().cast("array<string>"), step)
    return F.when(F.contains(path, F.lit("/.")), F.concat(F.lit("/"), F.array_join(segments, "/"))).otherwise(path)


def resolved(target: Column, url: Column) -> Column:
    """The absolute address of a link ``target`` on the page ``url``; null for a place on the page itself."""
    scheme, origin = F.regexp_extract(url, r"(?s)^(.*?:)//", 1), F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    own = F.when(path_of(url) == "", F.lit("/")).otherwise(path_of(url))
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    beside = F.concat(F.regexp_extract(own, r"(?s)^(.*/)", 1), path)
    return (
        F.when(F.startswith(target, F.lit("#")), F.lit(None)).when(F.startswith(target, F.lit("//")), F.concat(scheme, target))
        .when(F.rlike(target, F.lit(r"^[A-Za-z][A-Za-z0-9+.-]*:")), target)
        .when(path == "", F.concat(origin, own, rest))
        .otherwise(F.concat(origin, without_dots(F.when(F.startswith(path, F.lit("/")), path).otherwise(beside)), rest))
    )


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links (address, alias) from each page to its canonical and its redirect address.

    Relative targets are resolved against the page's own address.
    """
    # most pages have neither tag: a plain search spares them the patterns
    lower = F.lower(html)
    targets = F.array(
        F.when(F.contains(lower, F.lit("canonical")), F.regexp_extract(html, CANONICAL_LINK, 1)),
        F.when(F.contains(lower, F.lit("http-equiv")), F.regexp_extract(html, REFRESH, 1)),
    )
    target = F.replace(F.col("target"), F.lit("&amp;"), F.lit("&"))
    return (
        pages.select(address(F.col(url)).alias("address"), F.col(url).alias("page"), F.explode(targets).alias("target"))
        .where("address IS NOT NULL AND target != ''")
        .select("address", address(resolved(target, F.col("page"))).alias("alias"))
        .where("alias IS NOT NULL AND alias != address")
    )


def judge_addresses(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]], links: DataFrame | None = None,
    key: str = "page_id", url: str = "url", html: str = "html",
) -> DataFrame:
    """Verdict for the address of every page.

    Returns page_id, host, path, rule, verdict (allow or block) and inherited, whether an
    alias decided. ``links`` may hold further (address, alias) pairs, such as a crawler's
    log of redirects; addresses are written as ``address`` gives them. A page's own
    rule always holds; without one, an allowed alias outweighs blocked ones, and a
    page with neither is allowed. A null or malformed url has an empty host and path,
    which no rule fits.
    """
    known = alias_links(pages, url, html)
    known = materialize(known.unionByName(links.toDF("address", "alias")) if links else known, "alias-links")
    members = connected_components(known)
    # aliases count even where no page was fetched: their own address is judged
    full = F.concat(F.lit("http://"), F.col("node"))
    ruled = matching_rule(host_of(full), path_of(full), rules)
    groups = (
        members.select("component", ruled["verdict"].alias("verdict")).groupBy("component")
        .agg(F.bool_or(F.col("verdict") == ALLOW).alias("allowed"), F.bool_or(F.col("verdict") == BLOCK).alias("blocked"))
        .where("blocked AND NOT coalesce(allowed, false)")
    )
    blocked = materialize(members.join(groups, "component").select(F.col("node").alias("address")), "blocked-aliases")
    judged = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url")).select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address(F.col("url")).alias("address")
    )
    judged = judged.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    joined = judged.join(blocked.withColumn("alias_blocked", F.lit(True)), "address", "left")
    inherited = F.col("own").isNull() & F.coalesce("alias_blocked", F.lit(False))
    return joined.select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(inherited, BLOCK).otherwise(ALLOW)).alias("verdict"), inherited.alias("inherited"),
    )
