"""URL filters: rules for hosts and folders, and path templates learned from the urls that rules decide.

Each host's paths form a tree.  Level by level, segments that few urls share (numbers, titles) become a wildcard,
and branches that are labelled alike become one.  What is left are path templates; a template is rejected when
enough of its labelled urls are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from migrascope.sources.tables import load, scratch_dir

#: A segment with fewer urls than this is variable, and becomes a wildcard.
BRANCH_URLS = 10
#: Branches whose smoothed shares of rejected and of accepted urls agree in steps of this size are merged.
ALIKE = 0.25
#: Levels of a path that are told apart; all that follows is one wildcard.
LEVELS = 8
#: Labelled urls added to each template, one in four of them rejected; a template without labels is never rejected.
PRIOR_URLS, PRIOR_REJECTED = 4, 1
#: Smoothed share of rejected urls from which a template is rejected.
REJECT = 0.7
#: Parts that the rows of one key are dealt over in a join.
PARTS = 16


@dataclass(frozen=True)
class UrlRule:
    """Verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both are empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[UrlRule] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _joined(rows: DataFrame, few: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with a smaller table of unique keys; the rows of a frequent key are dealt over several tasks."""
    dealt = rows.withColumn("deal", F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int"))
    copies = few.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(copies, [*keys, "deal"], "left").drop("deal")


def _label_counts(rows: DataFrame, *keys: str) -> DataFrame:
    counts = [F.count("*").alias("urls"), F.count_if(F.col("label")).alias("rejected"), F.count_if(~F.col("label")).alias("accepted")]
    return rows.groupBy(*keys).agg(*counts)


def path_templates(urls: DataFrame) -> DataFrame:
    """``urls`` (row, host, path, label) with the ``template`` of each path.

    ``row`` tells rows apart and may be of any type; ``label`` is true for rejected urls, false for accepted
    ones and null for the others.  In a template ``*`` stands for variable segments and ``{a~c}`` for branches
    from a to c that are labelled alike.
    """
    spark = urls.sparkSession
    root = scratch_dir(spark, "templates")
    pieces = F.split(F.regexp_replace("path", "^/", ""), "/", LEVELS + 1)
    state = urls.select("row", "host", "path", "label", F.when(F.col("path") != "", pieces).alias("rest"), F.lit("").alias("template"))
    for level in range(LEVELS):
        here = state.withColumn("segment", F.get("rest", F.lit(level)))
        found = _label_counts(here.where("segment is not null"), "host", "template", "segment").where(F.col("urls") >= BRANCH_URLS)
        share = lambda c: F.round(F.col(c) / (F.col("urls") + 1) / ALIKE).cast("int")
        kinds = found.withColumn("alike", F.struct(share("rejected").alias("r"), share("accepted").alias("a")))
        named = kinds.groupBy("host", "template", "alike").agg(F.min("segment").alias("low"), F.max("segment").alias("high"))
        name = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.concat(F.lit("{"), "low", F.lit("~"), "high", F.lit("}")))
        branches = kinds.join(named.withColumn("branch", name), ["host", "template", "alike"]).select("host", "template", "segment", "branch")
        step = F.when(F.col("segment").isNull(), F.lit("")).otherwise(F.concat(F.lit("/"), F.coalesce("branch", F.lit("*"))))
        state = _joined(here, branches, ["host", "template", "segment"]).withColumn("template", F.concat("template", step)).drop("segment", "branch")
        state.write.parquet(f"{root}/level-{level}")
        state = spark.read.parquet(f"{root}/level-{level}")
        if state.where(F.size("rest") > level + 1).isEmpty():
            return state.drop("rest")
    return state.withColumn("template", F.when(F.size("rest") > LEVELS, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("rest")


def judge_urls(pages: DataFrame, rules: list[UrlRule] = RULES, url: str = "url", key: str = "page_id") -> DataFrame:
    """(key, host, path, rule, verdict, template, purity) of every row: ``allow`` or ``block``.

    The longest rule that fits decides.  Other urls are judged by their path template: ``purity`` is the smoothed
    share of rejected urls among those of the template that rules decide.  Null urls and those without ``://``
    have an empty host and path, fit no rule and are allowed.  Repeated rows are all returned, an empty table
    gives no rows, other columns play no part.
    """
    host, path = url_parts(F.coalesce(F.col(url), F.lit("")))
    parts = pages.select(F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    rows = ruled.select(F.struct("key", "url", "found").alias("row"), "host", "path", (F.col("found.verdict") == "block").alias("label"))
    placed = path_templates(rows)
    purity = (F.col("rejected") + PRIOR_REJECTED) / (F.col("rejected") + F.col("accepted") + PRIOR_URLS)
    judged = _label_counts(placed, "host", "template").select("host", "template", purity.alias("purity"))
    verdict = F.coalesce("row.found.verdict", F.when(F.col("purity") >= REJECT, "block").otherwise("allow"))
    return _joined(placed, judged, ["host", "template"]).select(
        F.col("row.key").alias(key), "host", "path", F.col("row.found.rule").alias("rule"), verdict.alias("verdict"), "template", "purity"
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on the url of every page."""
    return judge_urls(load(spark, tables, "pages").select("page_id", "url"))
