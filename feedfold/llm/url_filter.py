"""URL verdicts from rules, and for the rest from a tree of path templates.

The paths of each host form a tree.  The pages that a rule decides are the labels: each branch and
each template has a share of blocked pages.  Segments that vary become wildcards: numbers, segments
that few pages take, and those at places where many different ones stand, whatever their size.  A
branch whose share differs clearly from that of all branches beside it is never merged.  Where a host's share for a template doesn't differ clearly from that of all hosts,
the branches merge and share their counts.  The smoothed share then decides the pages no rule
covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedfold.llm.crowds import join_spread

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A rule fits its host with all subdomains, where the path begins with the rule's.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
VARIED = 20  # with so many different segments at one place of a host, the segment is a variable
BRANCH_PAGES = 5  # and so is one that fewer pages take
PRIOR_PAGES = 5.0  # weight of the wider share in a template's smoothed one
CLEAR = 2.0  # standard errors by which a host's or a branch's share must differ to stand alone
REJECT_SHARE = 0.5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, with its verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _apart(blocked: Column, pages: Column, share: Column) -> Column:
    """Whether the blocked ones of some pages differ clearly from what a share leads to expect."""
    return F.abs(blocked - pages * share) > CLEAR * F.sqrt(pages * share * (1 - share))


def _branches(shape: str) -> Column:
    """A hash of each beginning of a path, from the empty one to the whole."""
    first = F.array(F.lit(0).cast("long"))
    return F.aggregate(shape, first, lambda found, s: F.concat(found, F.array(F.xxhash64(F.element_at(found, -1), s))))


def path_templates(paths: DataFrame) -> DataFrame:
    """``template`` for each distinct ``host`` and ``shape``, given the numbers of ``pages`` of each and
    of ``blocked`` ones among these.

    A shape is the array of a path's segments, numbers already being wildcards.  Pages without a
    rule count as not blocked when a branch is compared with all that leave the same place.
    """
    node = ["host", "depth", "branch"]
    places = (paths.select("host", "shape", "pages", "blocked", F.posexplode(_branches("shape")).alias("depth", "branch"))
              .withColumn("next", F.get("shape", F.col("depth"))))
    counts = places.groupBy(*node).agg(F.sum("pages").alias("taken"), F.sum("blocked").alias("b"),
                                       F.count_distinct("next").alias("kinds"), F.count("*").alias("met"))
    along = (join_spread(places.select("shape", *node), counts, node, ["shape"]).groupBy("host", "shape")
             .agg(F.sort_array(F.collect_list(F.struct("depth", "taken", "b", "kinds"))).alias("s")))

    def merges(x: Column, parent: Column) -> Column:
        varies = (x["taken"] < BRANCH_PAGES) | (parent["kinds"] >= VARIED)
        return varies & ~_apart(x["b"], x["taken"], parent["b"] / parent["taken"])

    kept = F.transform("shape", lambda segment, i: F.when(merges(F.get("s", i + 1), F.get("s", i)), "*").otherwise(segment))
    return along.select("host", "shape", F.concat(F.lit("/"), F.array_join(kept, "/")).alias("template"))


def template_verdicts(pages: DataFrame) -> DataFrame:
    """``template``, ``blocked_share`` and its verdict for each distinct ``host`` and ``shape``."""
    ruled = F.count("rule").alias("ruled"), F.count_if(F.col("ruled_as") == "block").alias("blocked")
    paths = pages.groupBy("host", "shape").agg(F.count("*").alias("pages"), *ruled)
    paths = paths.join(path_templates(paths), ["host", "shape"])
    own = paths.groupBy("host", "template").agg(
        F.sum("pages").alias("pages"), F.sum("ruled").alias("n"), F.sum("blocked").alias("b"))
    wide = own.groupBy("template").agg(F.sum("pages").alias("pages"), F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    # Pages without a rule count too: rules gather where pages are bad and say little of all others.
    total = wide.agg(((F.sum("all_b") + 1) / (F.sum("pages") + 2)).alias("base"))
    wide = (wide.join(F.broadcast(total))  # one row
            .withColumn("wide", (F.col("all_b") + PRIOR_PAGES * F.col("base")) / (F.col("all_n") + PRIOR_PAGES)))
    share = (F.col("b") + PRIOR_PAGES * F.col("wide")) / (F.col("n") + PRIOR_PAGES)
    apart = _apart(F.col("b"), F.col("n"), F.col("wide"))
    judged = own.join(wide, "template").select(
        "host", "template", F.when(apart, share).otherwise(F.col("wide")).alias("blocked_share"))
    return (paths.select("host", "shape", "template").join(judged, ["host", "template"])
            .withColumn("learned", F.when(F.col("blocked_share") >= REJECT_SHARE, "block").otherwise("allow")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """A verdict for each row's ``url``: the longest fitting rule's, else that of its template.

    Null urls and those without ``://`` have an empty host and path and share one template.
    Repeated rows are judged alike, each for itself.
    """
    host, path = split_url(F.col("url"))
    segments = F.filter(F.split("path", "/", -1), lambda s: s != "")
    shape = F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    parsed = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
              .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                      F.col("match.verdict").alias("ruled_as"), shape.alias("shape")))
    return (parsed.join(template_verdicts(parsed), ["host", "shape"])
            .select("page_id", "host", "path", "rule", F.coalesce("ruled_as", "learned").alias("verdict"),
                    "template", "blocked_share"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's url."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
