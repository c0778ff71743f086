"""Allow and block rules for URLs, matched by host suffix and path prefix.

A rule names a host and the beginning of a path.  It fits the host itself and all its subdomains.  Each
URL is expanded into the expressions a rule could have been written as: every suffix of its host with
every folder of its path.  Short hash prefixes of these expressions are joined with those of the rules;
a full digest then confirms each pair, and the longest fitting rule decides.  Everything runs as built-in
SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderclean.llm.common import free_name, read, written

ALLOW, BLOCK = "allow", "block"
HASH_PREFIX_DIGITS = 8

# Host and path of the rules for crawled pages, with their verdicts.
PAGE_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

# Host: after the first "://" up to "/", "?", "#" or the end; path: from there up to "?", "#" or the end.
_URL = "://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The verdict of every page's URL, for DuckDB over the table of pages.
PAGE_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), cut AS (
    SELECT page_id, strpos(url, '://') AS scheme_end, substr(url, strpos(url, '://') + 3) AS rest FROM pages
), split AS (
    SELECT page_id, CASE WHEN scheme_end > 0 THEN regexp_extract(rest, '^[^/?#]*') ELSE '' END AS raw_host,
           CASE WHEN scheme_end > 0 THEN regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) ELSE '' END AS path
    FROM cut
), urls AS (
    SELECT page_id, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM split
)
SELECT page_id, u.host, u.path,
       (SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
        WHERE (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)) AS rule,
       coalesce((SELECT arg_max(r.verdict, length(r.host || r.path)) FROM rules r
        WHERE (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)), 'allow') AS verdict
FROM urls u
"""


def _parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in small letters, and path; both empty for a null URL or one without "://"."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, _URL, 1), _CAPITALS, _SMALL), F.regexp_extract(text, _URL, 2)


def _folder(path: Column) -> Column:
    """``path`` up to and with its last slash."""
    return F.regexp_extract(path, "(?s)^.*/", 0)


def _short_hash(host: Column, folder: Column) -> Column:
    return F.substring(F.sha2(F.concat(host, folder), 256), 1, HASH_PREFIX_DIGITS)


def prepared_rules(rules: DataFrame) -> DataFrame:
    """``rules`` (host, path, verdict) with what the search needs, one row per host and path.

    Hosts are compared in small letters.  Rules with a null host or verdict never fit; a null path is
    an empty one.  Where one host and path has several verdicts, block wins.
    """
    host = F.translate("host", _CAPITALS, _SMALL)
    rows = rules.filter("host is not null and verdict is not null").select(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rows = rows.groupBy("host", "path").agg(F.min(F.struct(F.col("verdict") != BLOCK, "verdict"))["verdict"].alias("verdict"))
    return rows.select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.sha2(F.concat("host", "path"), 256).alias("digest"),
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.size(F.split(_folder(F.col("path")), "/")).alias("folders"),
        _short_hash(F.col("host"), _folder(F.col("path"))).alias("short_hash"),
    )


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Suffixes of the host, of ``labels`` labels at most, each with the first folders of the path.

    No rule has more labels or folders than these, so nothing that could match is left out.
    """
    names = F.split(host, r"\.")
    steps = F.split(_folder(path), "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, -n, n), "."))
    # Splitting "/a/b/" at slashes gives "", "a", "b", "": the first n parts joined, and a slash, are its folders.
    prefixes = F.transform(F.sequence(F.lit(1), F.least(F.size(steps), F.lit(folders))), lambda n: F.array_join(F.concat(F.slice(steps, 1, n - 1), F.array(F.lit(""))), "/"))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.struct(s.alias("suffix"), _short_hash(s, p).alias("short_hash")))))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for each distinct host and path of ``urls`` that a rule fits.

    ``rules`` are prepared rules in a written table, so Spark knows their size and sends them to all
    tasks only if they are few.  Equal hosts and paths are judged once.  Of several fitting rules the
    longest wins, and of equally long ones that with the longer host.
    """
    deepest = rules.agg(F.max("labels"), F.max("folders")).first()
    found = urls.select("host", "path").distinct()
    expanded = found.select("host", "path", F.inline(_expressions(F.col("host"), F.col("path"), deepest[0] or 1, deepest[1] or 1)))
    pairs = expanded.join(rules, "short_hash")
    # The path a rule names ends inside the folder that was hashed, or in the name behind it.
    fits = (F.length("suffix") == F.col("host_length")) & (F.sha2(F.concat("suffix", F.expr("left(path, path_length)")), 256) == F.col("digest"))
    longest = F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict"))
    best = pairs.filter(fits).groupBy("host", "path").agg(longest.alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with the host, path, rule and verdict of each URL in one column ``judged``.

    ``rules`` has the columns host, path and verdict.  URLs that no rule fits, null ones and those
    without a host included, get no rule and the verdict ``default``.  Every row is kept, repeated ones
    too, and columns of any other name stay as they are; an existing ``judged`` is left alone, and the new
    column gets an underscore in front.
    """
    known = written(prepared_rules(rules), "url-rules")
    name = free_name(pages, "judged")
    host, path = _parts(F.col(url))
    rows = pages.withColumn(name, F.struct(host.alias("host"), path.alias("path")))
    found, best = free_name(rows, "found"), free_name(rows, "best")
    verdicts = written(matching_rules(rows.select(f"{name}.*"), known), "url-verdicts")
    verdicts = verdicts.select(F.struct("host", "path").alias(found), F.struct("rule", "verdict").alias(best))
    verdict = F.coalesce(F.col(best)["verdict"], F.lit(default))
    judged = F.struct(F.col(name)["host"].alias("host"), F.col(name)["path"].alias("path"), F.col(best)["rule"].alias("rule"), verdict.alias("verdict"))
    return rows.join(verdicts, F.col(name) == F.col(found), "left").withColumn(name, judged).drop(found, best)


def page_rules(spark: SparkSession) -> DataFrame:
    """The rules for crawled pages as a table of host, path and verdict."""
    return spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, page_rules(spark)).select("page_id", "judged.*")
