"""Allowing and blocking pages by rules on hosts and paths.

A rule names a host and the beginning of a path, and fits that host and all its subdomains.
Comparing every page with every rule is out of the question for long lists, so each URL is
expanded into the few expressions that a fitting rule could have: endings of its host, each
with beginnings of its path. Expressions meet rules in an equi-join on a short prefix of
their SHA-256 digest; the full digests then confirm the hit, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkeep.llm.rows import sized
from netkeep.sources.storage import stored

DEFAULT_VERDICT = "allow"
# Hexadecimal digits of a digest on which expressions and rules are joined.
PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    host = _after_scheme(url)
    for end in "/?#":
        host = F.substring_index(host, end, 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    path = F.substring(_after_scheme(url), F.char_length(host_of(url)) + 1, F.char_length(url))
    return F.coalesce(F.substring_index(F.substring_index(path, "?", 1), "#", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")


def _usable(rules: DataFrame) -> DataFrame:
    """Rules that can fit any URL: hosts hold none of ``/?#``, paths hold no ``?#`` and are empty or begin with ``/``."""
    return rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").where(
        r"host != '' and verdict is not null and host not rlike '[/?#]' and path rlike '\\A(/[^?#]*)?\\z'"
    )


def _expressions(longest_host: int, longest_path: int, lengths: list[int]) -> Column:
    """Host endings at a dot, with the path's beginnings that end in ``/`` or have one of the given lengths.

    Nothing longer than the longest rule is made, however long the URL is.
    """
    tail = F.when(F.char_length("host") <= longest_host, F.col("host")).otherwise(F.right("host", F.lit(longest_host + 1)))
    # Of a longer host, the first label in the tail is cut off or follows a dot; either way it is no ending by itself.
    skipped = F.when(F.char_length("host") <= longest_host, 0).otherwise(1)
    endings = lambda labels: F.transform(
        F.filter(F.sequence(F.lit(1), F.size(labels)), lambda i: i > skipped), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    folders = F.split(F.left("path", F.lit(longest_path)), "/")
    beginnings = F.transform(
        F.filter(F.sequence(F.lit(1), F.size(folders)), lambda i: i < F.size(folders)),
        lambda i: F.concat(F.array_join(F.slice(folders, F.lit(1), i), "/"), F.lit("/")),
    )
    for length in lengths:
        stub = F.when(F.char_length("path") >= length, F.array(F.left("path", F.lit(length)))).otherwise(F.array().cast("array<string>"))
        beginnings = F.array_union(beginnings, stub)
    return F.flatten(
        F.transform(
            endings(F.split(tail, r"\.")),
            lambda host: F.transform(beginnings, lambda path: F.struct(F.concat(host, path).alias("text"), F.char_length(host).alias("host_chars"))),
        )
    )


def judge(pages: DataFrame, rules: DataFrame, keep: list[str], url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """For every row of pages: the columns in keep, host, path, rule (host and path in one) and verdict.

    rules has columns host, path and verdict (allow or block). A rule fits its host and all
    subdomains if the URL's path begins with the rule's. The rule with the most characters
    wins, then the one with the longer host; if the same rule both blocks and allows, it
    blocks. Without a fitting rule, rule is null and verdict the default. A null URL, or one
    without ``://``, has an empty host and path and fits no rule. Repeated pages are judged
    each. Rules with a null, or that no URL can fit, are ignored.
    """
    usable = _usable(rules).distinct()
    longest = usable.agg(
        F.max(F.char_length("host")).alias("host"), F.max(F.char_length("path")).alias("path"),
        F.collect_set(F.when(~F.endswith("path", F.lit("/")), F.char_length("path"))).alias("lengths"),
    ).first()
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("given"), F.monotonically_increasing_id().alias("row"),
        host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
    )
    rows = rows.withColumns({"host": F.coalesce("host", F.lit(""))})
    if longest.host is None:  # no rules
        return rows.select("given.*", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    rows = stored(rows, "urls")

    prefix = lambda digest: F.left(digest, F.lit(PREFIX_DIGITS))
    # Rules go by digest from here on: a row is 80 bytes, whatever the rule's length.
    digests = usable.select(F.sha2(F.concat("host", "path"), 256).alias("rule_digest"), (F.col("verdict") == "block").alias("blocks"))
    digests = sized(digests.select(prefix(F.col("rule_digest")).alias("prefix"), "rule_digest", "blocks"), "url_rules")
    made = rows.where("host != ''").select("row", F.explode(_expressions(longest.host, longest.path, sorted(longest.lengths))).alias("e"))
    made = made.withColumn("digest", F.sha2("e.text", 256)).withColumn("prefix", prefix(F.col("digest")))
    hits = made.join(digests, "prefix").where("digest = rule_digest")
    best = hits.groupBy("row").agg(F.max(F.struct(F.char_length("e.text").alias("chars"), "e.host_chars", "blocks", "e.text")).alias("best"))
    return rows.join(best, "row", "left").select(
        "given.*", "host", "path", F.col("best.text").alias("rule"),
        F.when(F.col("best.blocks"), "block").when(~F.col("best.blocks"), "allow").otherwise(default).alias("verdict"),
    )
