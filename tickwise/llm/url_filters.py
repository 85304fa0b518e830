"""URL filters: host and path rules matched by joining on short hash prefixes.

Every URL is expanded into the expressions a rule could be written as: a suffix of its host
followed by a prefix of its path. Rules and expressions meet on the first 32 bits of their
SHA-256 digests, the full digests confirm each meeting, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.columns import ascii_lower

RULE_SCHEMA = "host string, path string, action string"
PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """One row per page: ``id_column, host, path, rule, verdict``.

    A rule (``host, path, action``, the action being ``allow`` or ``block``) fits its host
    and all subdomains where the URL's path starts with the rule's path. The longest fitting
    rule decides; of two equally long ones the one with the longer host, and ``block`` where
    the same rule is given both ways. ``rule`` is its host and path, null where none fits,
    and the verdict is then ``default``. Rules without host or action are ignored; a rule
    without path covers the whole host.

    A null URL, or one without ``://``, has an empty host and path and fits no rule. Repeated
    rows and null ids each keep their own row; other columns of ``pages`` are not read.

    A URL yields only expressions with a number of host labels and a path length that some
    rule has, so odd URLs of thousands of labels stay cheap. Spark broadcasts the rules only
    while their measured size is below its threshold, and joins by shuffle beyond it.
    """
    rules = (
        rules.filter(F.col("host").isNotNull() & (F.col("host") != "") & F.col("action").isNotNull())
        .select(ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "action")
    )
    shapes = rules.agg(
        F.sort_array(F.collect_set(_labels(F.col("host")))).alias("labels"),
        F.sort_array(F.collect_set(F.length("path"))).alias("lengths"),
    ).first()
    rule_text = F.concat("host", "path")
    indexed = rules.select(
        F.sha2(rule_text, 256).alias("rule_digest"),
        # Digests confirm that the texts agree, so lengths are enough to tell the rule again.
        (
            F.shiftleft(F.length(rule_text).cast("long"), 32)
            + F.length("host") * 2
            + (F.col("action") == "block").cast("int")
        ).alias("precedence"),
    ).withColumn("rule_prefix", F.substring("rule_digest", 1, PREFIX_HEX_DIGITS))

    rows = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        url_host(F.col(url_column)).alias("host"),
        url_path(F.col(url_column)).alias("path"),
    )
    hosts = F.transform(
        F.filter(F.lit(shapes["labels"] or []).cast("array<int>"), lambda n: n <= _labels(F.col("host"))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    paths = F.transform(
        F.filter(F.lit(shapes["lengths"] or []).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    digests = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.sha2(F.concat(h, p), 256))))
    expressions = rows.select("*", F.explode_outer(digests).alias("digest")).withColumn(
        "prefix", F.substring("digest", 1, PREFIX_HEX_DIGITS)
    )
    met = expressions.join(
        indexed,
        (F.col("prefix") == F.col("rule_prefix")) & (F.col("digest") == F.col("rule_digest")),
        "left",
    )
    best = met.groupBy("row", "id", "host", "path").agg(F.max("precedence").alias("best"))
    host_length = F.shiftright(F.col("best").bitwiseAND(0xFFFFFFFF), 1).cast("int")
    path_length = F.shiftright("best", 32).cast("int") - host_length
    return best.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.when(
            F.col("best").isNotNull(),
            F.concat(F.right("host", host_length), F.substring(F.col("path"), F.lit(1), path_length)),
        ).alias("rule"),
        F.when(F.col("best").isNull(), default)
        .when(F.col("best").bitwiseAND(1) == 1, "block")
        .otherwise("allow")
        .alias("verdict"),
    )
