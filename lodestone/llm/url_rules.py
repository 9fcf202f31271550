"""Allow and block rules for URLs, by host and path.

Each distinct URL is expanded into expressions: every suffix of its host with every
prefix of its path that ends in a slash. These meet the rules in an equi-join on the
first digits of their SHA-256 digests; whole digests and paths then decide which rules
really fit, and the longest one wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.common import fresh_name, join_by_size, materialise

#: Hexadecimal digits of a digest that the join compares.
SHORT_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#`` with A-Z in lower case, and the rest up to ``?`` or ``#``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    none = F.lit("")
    return F.coalesce(F.translate(host, capitals, capitals.lower()), none), F.coalesce(path, none)


def _up_to_slash(path: Column) -> Column:
    return F.regexp_extract(path, "(?s)^.*/", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages``.

    ``rules`` has ``host`` (lower case), ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains where the URL's path starts with the rule's.
    Of several the longest (host and path together) wins, then the longer host, then
    ``block``. URLs without a rule get ``default``; null URLs and those without ``://`` have
    an empty host and path. Repeated URLs are judged once. Columns of ``pages`` that have
    one of the added names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    expression = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    rules = rules.withColumn("digest", expression(F.col("rule_host"), _up_to_slash(F.col("rule_path"))))
    rules = rules.withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    # No rule fits more labels or slashes than the deepest rule has.
    depth = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)).first()
    labels, slashes = depth[0] or 1, depth[1] or 0

    host, path = host_and_path(F.col("url"))
    urls = materialise(pages.select(F.col(url_col).alias("url")).distinct(), host=host, path=path)
    hosts = F.array(*(F.substring_index("host", ".", -n) for n in range(1, labels + 1)))
    paths = F.array(*(F.regexp_extract("path", f"^([^/]*/){{{n}}}", 0) for n in range(slashes + 1)))
    cells = (urls.where("host <> ''").select("*", F.explode(F.array_distinct(hosts)).alias("suffix"))
             .select("*", F.explode(F.array_distinct(paths)).alias("prefix")))
    cells = materialise(cells, digest=expression(F.col("suffix"), F.col("prefix"))).withColumn(
        "short", F.substring("digest", 1, SHORT_DIGITS))
    fits = (join_by_size(cells.drop("host"), rules.withColumnRenamed("digest", "rule_digest"), "short")
            .where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))))
    rank = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
                    (F.col("verdict") == "block").alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"), "verdict")
    best = fits.groupBy("url").agg(F.max(rank).alias("best"))
    key, chosen = fresh_name(pages, "judged_url"), fresh_name(pages, "best_rule")
    kept = pages.select(*(c for c in pages.columns if c.lower() not in added or c == url_col))
    out = kept.join(best.select(F.col("url").alias(key), F.col("best").alias(chosen)), F.col(url_col) == F.col(key), "left").drop(key)
    host, path = host_and_path(F.col(url_col))
    return out.withColumns({"host": host, "path": path, "rule": F.col(chosen)["rule"],
                            "verdict": F.coalesce(F.col(chosen)["verdict"], F.lit(default))}).drop(chosen)
