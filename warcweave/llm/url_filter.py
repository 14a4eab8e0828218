"""Allow and block verdicts for URLs, by host rules and by a list of blocked URLs of any length.

A Bloom filter over the listed URLs clears most rows without moving them. Only possible
hits are joined with the list, which removes the filter's false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warcweave.llm import bloom
from warcweave.llm.scratch import written

#: Query parameters that name a visit and not a page.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid|msclkid|sessionid"

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for a page's URLs: no scheme, ``www``, default port, tracking parameter, fragment or last slash."""
    host = F.regexp_replace(host_of(url), r"^[^@]*@|^www\.|:(?:80|443)?$", "")
    path = F.regexp_replace(path_of(url), r"(?:/index\.html?)?/*$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), f"(?:^|&)(?:{TRACKING})=[^&]*", "")
    query = F.regexp_replace(query, "^&+|&+$", "")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def judged_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, listed)`` for every row of ``pages``.

    The longest fitting rule decides. Without one, a URL is blocked if ``listed`` (column ``url``) has
    it in any spelling, which ``listed`` says. Rows with a null URL or one without ``://`` have an empty
    host and path, fit no rule, are on no list and are allowed.
    """
    url = F.col(url_col)
    df = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"), F.when(host_of(url) != "", canonical(url)).alias("key"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for x in sorted(rules, key=lambda x: len(str(x))):
        fits = ((F.col("host") == x.host) | F.col("host").endswith(f".{x.host}")) & F.col("path").startswith(x.path)
        rule, verdict = F.when(fits, str(x)).otherwise(rule), F.when(fits, x.verdict).otherwise(verdict)
    df = df.withColumn("rule", rule).withColumn("verdict", verdict)

    keys = written(listed.where(F.col("url").contains("://")).select(canonical(F.col("url")).alias("key")).distinct(), "listed-urls")
    words = bloom.filter_words(keys, F.xxhash64("key")).scalar()
    df = df.withColumn("possible", F.col("rule").isNull() & F.col("key").isNotNull() & bloom.may_contain(words, F.xxhash64("key")))
    clear = df.where(~F.col("possible")).withColumn("listed", F.lit(False))
    hits = df.where("possible").join(keys.withColumn("listed", F.lit(True)).hint("shuffle_hash"), "key", "left")
    both = clear.unionByName(hits.withColumn("listed", F.coalesce("listed", F.lit(False))))
    return both.select(id_col, "host", "path", "rule", F.coalesce("verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
