"""URL filtering by host rules and by patterns indexed on literal tokens.

Pattern rules are regular expressions together with literal tokens that every
matching URL contains as whole runs of letters and digits. Each rule is filed
under the token that is rarest in the URLs at hand. A URL's tokens fetch
candidate rules from that index, and only candidates run their regular
expression. Host rules are looked up by the URL's host and the domains above it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class PatternRule(NamedTuple):
    """Block URLs that match ``pattern``; all ``tokens`` occur in each of them, with no letter or digit next to them."""

    name: str
    tokens: tuple[str, ...]
    pattern: str


class HostRule(NamedTuple):
    """Verdict for a host, its subdomains and the paths below ``prefix``."""

    host: str
    prefix: str
    verdict: str


HOST_RULES = (
    HostRule("net", "/", "block"),
    HostRule("example.net", "/en/", "allow"),
    HostRule("example.com", "/de/", "block"),
    HostRule("org", "/fr/", "allow"),
)

# Words that name a junk site when they stand alone in its host.
JUNK_WORDS = {
    "betting host": ("bets", "betting", "gambling", "jackpot", "poker"),
    "pill shop host": ("pills", "viagra", "cialis"),
    "spam host": ("spam", "spammer"),
    "adult host": ("adult", "porn", "porno", "sex"),
}
# What makes such a host an ordinary one, right behind the word.
_HARMLESS = "(?!(education|learning|literacy|care|health|filter|assassin|ed)[.-])"

PATTERN_RULES = (
    *(
        PatternRule(name, (word,), rf"^[a-z0-9+.-]+://([^/?#]*[.-])?{word}[.-]{_HARMLESS}")
        for name, words in JUNK_WORDS.items() for word in words
    ),
    PatternRule("ad tracker host", ("ads", "track"), r"^[a-z0-9+.-]+://([^/?#]*\.)?ads-track\."),
    PatternRule("ad server host", ("adserver",), r"^[a-z0-9+.-]+://([^/?#]*\.)?adserver\."),
    PatternRule("banner path", ("banner", "ads"), r"/ads/(.*/)?banner([/._-]|$)"),
    PatternRule("click redirect", ("redirect",), r"[?&/]click[^#]*[?&]redirect="),
    PatternRule("casino host", ("casino",), r"^[a-z0-9+.-]+://([^/?#]*[.-])?casino[.-]"),
    PatternRule("adult host", ("xxx",), r"^[a-z0-9+.-]+://([^/?#]*\.)?xxx([./?#:]|$)"),
    PatternRule("session copy", ("sessionid",), r"[?&;]sessionid="),
    PatternRule("calendar trap", ("calendar",), r"/calendar[/?].*month=.*year="),
)

# Most rules of a kind that are broadcast; larger tables are joined by shuffle.
BROADCAST_RULES = 10_000


def url_host(url: Column) -> Column:
    """Host part of a URL with A-Z lower-cased; empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct lower-case runs of letters and digits."""
    return F.array_distinct(F.split(F.lower(url), "[^a-z0-9]+"))


def _rule_table(spark: SparkSession, rules: Sequence[NamedTuple] | DataFrame, schema: str) -> DataFrame:
    """``rules`` as a table, broadcast when there are few enough of them."""
    if not isinstance(rules, DataFrame):
        table, few = spark.createDataFrame(list(rules), schema), len(rules) <= BROADCAST_RULES
    else:
        table, few = rules, rules.limit(BROADCAST_RULES + 1).count() <= BROADCAST_RULES
    return F.broadcast(table) if few else table


def parent_domains(host: Column) -> Column:
    """``host`` and every domain above it."""
    labels = F.sequence(F.lit(1), F.size(F.split(host, r"\.")))
    return F.transform(labels, lambda last: F.call_function("substring_index", host, F.lit("."), -last))


def host_matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Every host rule that fits a URL of ``urls``: url, and ``found`` with the rule's length, text and verdict."""
    longest = F.coalesce(rules.select(F.max(F.length("host"))).scalar(), F.lit(0))
    # No rule reaches further back. What remains of a cut domain is longer than any rule's.
    ends = urls.select("url", url_path(F.col("url")).alias("path"), F.right(url_host(F.col("url")), longest + 1).alias("end"))
    domains = ends.select("url", "path", F.explode(parent_domains(F.col("end"))).alias("host"))
    rule = F.concat("host", "prefix")
    return domains.join(rules, "host").where(F.col("path").startswith(F.col("prefix"))).select(
        "url", F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict").alias("found")
    )


def pattern_matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Every pattern that matches a URL of ``urls``: url and the pattern's ``name``.

    Each pattern is filed under whichever of its tokens fewest URLs contain,
    and runs only on URLs with that token.
    """
    tokens = urls.select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    wanted = rules.select("name", "pattern", F.explode("tokens").alias("token"))
    counts = tokens.join(wanted, "token", "left_semi").groupBy("token").count()
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token"))
    index = wanted.join(counts, "token", "left").groupBy("name", "pattern").agg(rarest.alias("token"))
    return tokens.join(index, "token").where(F.expr("regexp_like(lower(url), pattern)")).select("url", "name")


def filter_urls(
    pages: DataFrame,
    host_rules: Sequence[HostRule] | DataFrame = HOST_RULES,
    pattern_rules: Sequence[PatternRule] | DataFrame = PATTERN_RULES,
) -> DataFrame:
    """Judge every URL of ``pages``.

    Returns per row: ``page_id``, ``host``, ``path``, ``rule`` (the longest
    host rule that fits, else null), ``patterns`` (names of the matching
    pattern rules, sorted) and ``verdict``. A host rule decides when there is one;
    otherwise a URL is blocked when a pattern matches. Of equally long rules
    the last in alphabetical order decides. A null or malformed URL has an
    empty host and is allowed. Columns other than ``page_id`` and ``url`` are
    not read, and ``page_id`` may be null or repeated.

    Rules may be tables of any size with the columns of :class:`HostRule` and
    :class:`PatternRule`.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", "url")
    by_host = host_matches(urls, _rule_table(spark, host_rules, "host string, prefix string, verdict string"))
    by_pattern = pattern_matches(urls, _rule_table(spark, pattern_rules, "name string, tokens array<string>, pattern string"))
    found = by_host.unionByName(by_pattern, allowMissingColumns=True).groupBy("url").agg(
        F.max("found").alias("found"), F.array_sort(F.collect_set("name")).alias("patterns")
    )
    blocked = F.when(F.size("patterns") > 0, "block").otherwise("allow")
    return urls.join(found, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", blocked).alias("verdict"),
        F.coalesce("patterns", F.array().cast("array<string>")).alias("patterns"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return filter_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))
