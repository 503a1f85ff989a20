"""Web address filters: fixed rules first, then the reputation of the host.

Pages with a known outcome (good or bad) give each host a beta-binomial record.
Few pages say little, so a host's share of good pages is shrunk towards that of its
registered domain, the domain's towards that of its suffix, and the suffix's
towards that of all pages.  How strongly is estimated from the data at each level:
the less the shares of one level differ beyond chance, the stronger, as far as there
are enough pages to tell.  What is uncertain about a domain or suffix stays uncertain
for its hosts.  A host is blocked if even the upper bound of its share of good pages
is too low.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.llm.tables import read_table, stored

#: (host and path, verdict).  A rule fits its host and all subdomains where the path starts with the rule's.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Suffixes of several labels under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


def host_of(url: str | Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: str, path: str, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    cases = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        own = (F.col(host) == name) | F.col(host).endswith("." + name)
        fits = own & F.col(path).startswith(slash + start)
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases)


def registered_parts(host: str, suffixes: Collection[str], most_labels: int) -> tuple[str, str]:
    """(registered domain, suffix) of a host; ``most_labels`` is the length of the longest suffix."""
    labels = host.split(".")
    start = len(labels) - 1
    for k in range(max(0, len(labels) - most_labels), len(labels)):
        name, above = ".".join(labels[k:]), ".".join(labels[k + 1 :])
        if "!" + name in suffixes:
            start = k + 1
            break
        if name in suffixes or (above and "*." + above in suffixes):
            start = k
            break
    return ".".join(labels[max(0, start - 1) :]), ".".join(labels[start:])


def _registered(suffixes: Collection[str]):
    known = frozenset(suffixes)
    most_labels = max((s.count(".") + 1 for s in known), default=1)

    @F.pandas_udf("domain string, suffix string")
    def parts(hosts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([registered_parts(h, known, most_labels) for h in hosts], columns=["domain", "suffix"])

    return parts


def _likeness(level: DataFrame) -> Column:
    """How alike two pages of one member are beyond chance, from 0 to 0.5.

    By the method of moments, from the squared distances of the members' shares from
    their ``prior``.  Two standard errors are added, so few pages never prove that the
    members of a level are the same.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    pairs = F.col("pages") * (F.col("pages") - 1)
    moments = level.where("pages > 1").agg(
        F.sum((F.col("good") - F.col("pages") * F.col("prior")) ** 2 - F.col("pages") * chance).alias("beyond"),
        F.sum(pairs * chance).alias("possible"), F.sqrt(2 * F.sum(pairs * chance**2)).alias("error"),
    )
    found = (F.greatest(F.col("beyond"), F.lit(0.0)) + 2 * F.col("error")) / F.col("possible")
    return F.coalesce(moments.select(F.least(F.lit(0.5), found)).scalar(), F.lit(0.5))


def _posterior(level: DataFrame) -> DataFrame:
    """``level`` (good, pages, prior, doubt) with the mean and variance of each member's share.

    ``prior`` and ``doubt`` are the mean and variance of the share one level up.  The
    doubt and the spread of the level's own shares together make a beta prior.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    strength = F.greatest(F.lit(1e-3), chance / (_likeness(level) * chance + F.col("doubt")) - 1)
    mean = (F.col("prior") * F.col("strength") + F.col("good")) / (F.col("strength") + F.col("pages"))
    return level.withColumn("strength", strength).withColumn("mean", mean).withColumn(
        "variance", F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + F.col("pages") + 1)
    )


def host_reputations(
    hosts: DataFrame, outcomes: DataFrame, errors: float = 2.0, suffixes: Collection[str] = LONG_SUFFIXES
) -> DataFrame:
    """(host, pages, expected, upper): the share of good pages of every host asked for.

    ``hosts`` has a column ``host``, ``outcomes`` has ``host`` and ``good`` (1 or 0;
    rows with nulls are passed over).  ``upper`` lies ``errors`` standard deviations
    of the posterior above ``expected``.  Hosts without outcomes get their domain's
    share, or what that is shrunk towards.

    ``suffixes`` takes the rules of the public suffix list, ``*.`` and ``!`` rules
    included, spelt as the hosts are.  Where none fits, the last label is the suffix.
    """
    known = outcomes.where("host is not null and good is not null").groupBy("host").agg(
        F.sum(F.col("good").cast("double")).alias("good"), F.count("*").alias("pages")
    )
    every = stored(
        hosts.select("host").distinct().join(known, "host", "full_outer").na.fill(0, ["good", "pages"])
        .withColumn("parts", _registered(suffixes)("host")).select("host", "good", "pages", "parts.*"),
        "host-records",
    )
    sums = [F.sum("good").alias("good"), F.sum("pages").alias("pages")]
    total = every.agg(*sums).first()
    good, pages = total.good or 0.0, total.pages or 0
    mean = (good + 1) / (pages + 2)
    top = {"prior": F.lit(mean), "doubt": F.lit(mean * (1 - mean) / (pages + 3))}
    above = [F.col("mean").alias("prior"), F.col("variance").alias("doubt")]
    likeness = _likeness(every.withColumns(top))

    def as_evidence(level: DataFrame) -> DataFrame:
        """Many pages of one member are alike, so they say less about the level above than as many members would."""
        weight = 1 / (1 + F.greatest(F.col("pages") - 1, F.lit(0.0)) * likeness)
        return level.withColumns({"good": F.col("good") * weight, "pages": F.col("pages") * weight})

    by_domain = stored(as_evidence(every).groupBy("suffix", "domain").agg(*sums), "domain-records")
    suffixes = stored(_posterior(as_evidence(by_domain).groupBy("suffix").agg(*sums).withColumns(top)).select("suffix", *above), "suffix-shares")
    domains = stored(_posterior(by_domain.join(suffixes, "suffix")).select("domain", *above), "domain-shares")
    upper = F.col("mean") + errors * F.sqrt("variance")
    return _posterior(every.join(domains, "domain")).select(
        "host", "pages", F.col("mean").alias("expected"), F.least(F.lit(1.0), upper).alias("upper")
    )


def judged_pages(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, least_good: float = 0.5, url_column: str = "url",
    suffixes: Collection[str] = LONG_SUFFIXES,
) -> DataFrame:
    """(page, host, path, rule, verdict, expected): one row for each row of ``pages``, held in ``page``.

    The longest fitting rule decides; without one, a host is blocked if the upper
    bound of its share of good pages is below ``least_good``.  ``outcomes`` has
    ``url`` and ``good``.  Null addresses and those without ``://`` have an empty
    host, judged like any other.  ``suffixes`` are those of ``host_reputations``.
    """
    seen = pages.select(F.struct("*").alias("page"), host_of(url_column).alias("host"), path_of(url_column).alias("path"))
    labelled = outcomes.select(host_of("url").alias("host"), "good")
    reputations = host_reputations(seen.select("host"), labelled, suffixes=suffixes)
    own = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return seen.join(reputations, "host").withColumn("fit", fitting_rule("host", "path", rules)).select(
        "page", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), "expected"
    )


def run_host_reputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's address.

    A page's address ends in the number of the document it shows; the quality label
    of that document, where there is one, is the page's outcome.
    """
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    number = F.regexp_extract(path_of("url"), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    outcomes = (
        pages.where(number != "").withColumn("doc_id", number.cast("long")).join(labels, "doc_id").select("url", "good")
    )
    return judged_pages(pages, outcomes).select(F.col("page.page_id").alias("page_id"), "host", "path", "rule", "verdict", "expected")
