"""Allow and block lists for URLs, matched by hashes of host suffixes and path prefixes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of a digest that the join compares first.
PREFIX_DIGITS = 8


def url_host(url: str) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; empty without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digested(table: DataFrame) -> DataFrame:
    digest = F.sha2("expression", 256)
    return table.withColumn("digest", digest).withColumn("prefix", F.substring(digest, 1, PREFIX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule, verdict for each row of `pages` (page_id, url).

    `rules` holds host, path and verdict (allow or block). A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest rule wins, of equally
    long ones that with the longer host, then the blocking one. Where none fits, rule is
    null and the verdict is `otherwise`.

    Each URL is expanded into its host suffixes times its path prefixes that end in `/`,
    as many as any rule has. Rules and URLs meet on the first digits of the expressions'
    digests; full digests and the rest of the rule's path then confirm. Equal URLs are
    judged once. Null URLs and those without `://` have an empty host, which no rule fits.
    Rules with a null part or an empty host fit nothing. Further columns are ignored.
    """
    folder = F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)
    known = _digested(
        rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
        .filter("rule_host <> '' and rule_path is not null and verdict is not null")
        .withColumn("expression", F.concat("rule_host", folder))
    )
    most = known.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split(folder, "/")) - 1)
    ).first()
    most_labels, most_folders = most[0] or 0, most[1] or 0

    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    labels, folders = F.split("host", r"\."), F.size(F.split("path", "/")) - 1
    suffixes = F.transform(
        F.filter(F.sequence(F.lit(0), F.least(F.lit(most_labels), F.size(labels))), lambda k: k > 0),
        lambda k: F.array_join(F.slice(labels, -k, k), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.lit(most_folders), folders)),
        lambda k: F.when(k == 0, "").otherwise(F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), k), F.lit("/"))),
    )
    expressions = F.flatten(F.transform(suffixes, lambda host: F.transform(prefixes, lambda path: F.concat(host, path))))
    expanded = _digested(
        parts.filter("host <> ''").select("host", "path").distinct().select("host", "path", F.explode(expressions).alias("expression"))
    )
    fitting = expanded.join(known.drop("expression").withColumnRenamed("digest", "rule_digest"), "prefix").filter(
        "digest = rule_digest and startswith(path, rule_path)"
    )
    rule = F.concat("rule_host", "rule_path")
    strength = F.struct(F.length(rule), F.length("rule_host"), F.col("verdict") == "block", rule.alias("rule"), "verdict")
    decided = fitting.groupBy("host", "path").agg(F.max(strength).alias("best"))
    return parts.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
