"""Allow and block rules on URLs, matched by a sorted sweep.

A rule names a host and a beginning of the path; it holds for the host and all
its subdomains, and the longest rule that fits decides. Written with its labels
reversed ("org.example" and then the path), a rule is a prefix, and everything
below it one interval of the sorted keys. Two such intervals are nested or
apart, so a sweep over the sorted keys would keep a stack of the rules it is
inside. Here what lies on top of that stack after each interval's start and
end is worked out from the rules alone; sorted in among the URLs, the last
boundary before a URL then names its rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SWEEP = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path; both empty for a null URL or one without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"^(?s).*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def sort_key(host: Column, path: Column) -> Column:
    """Labels from last to first, a zero byte, and the path, as bytes."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("\0"), path).cast("binary")


def boundaries(rules: DataFrame) -> DataFrame:
    """(labels, host, key, top): where the keys of URLs under each rule begin and end,
    and the rule on top of the stack from there on, if any. ``rules`` has
    ``host``, ``path`` and ``verdict``; of equal rules a blocking one counts."""
    host = F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER)
    rule = (
        rules.select(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            F.size(F.split("host", r"\.")).alias("labels"),
            "host",
            "path",
            F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("top"),
        )
    )
    shorter = rule.select("labels", "host", "path", F.explode(F.sequence(F.lit(0), F.length("path"))).alias("n")).where(
        F.col("n") < F.length("path")
    )
    outer = shorter.select("host", F.col("path"), F.expr("left(path, n)").alias("outer_path"), "n").join(
        rule.select("host", F.col("path").alias("outer_path"), F.col("top").alias("outer")), ["host", "outer_path"]
    )
    below = outer.groupBy("host", "path").agg(F.max_by("outer", "n").alias("outer"))
    key = sort_key(F.col("host"), F.col("path"))
    nested = rule.join(below, ["host", "path"], "left").withColumn("key", key)
    # No UTF-8 text holds the byte FF, so this sorts right after all keys that the rule begins.
    end = F.concat("key", F.unhex(F.lit("FF")))
    return nested.select("labels", "host", "key", "top").union(nested.select("labels", "host", end, "outer"))


def last_labels(host: Column, labels: int) -> Column:
    """The domain of that many labels which ``host`` is or lies under, else null."""
    return F.when(F.size(F.split(host, r"\.")) >= labels, F.substring_index(host, ".", -labels))


def split_sites(hosts: DataFrame, edges: DataFrame, depths: list[int], rows_per_sweep: int) -> DataFrame:
    """(labels, site, parts) of the domains with too many pages for one sweep.

    Each part holds ``rows_per_sweep`` pages, or as many as the domain has
    boundaries where those are more; so repeating the boundaries for every part
    never adds more rows than there are pages. At most one domain for every
    ``rows_per_sweep`` pages is listed for each number of labels, so the list is
    short enough for the driver and for a broadcast."""
    counted = hosts.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    each = F.array(*[F.struct(F.lit(d).alias("labels"), last_labels(F.col("host"), d).alias("site")) for d in depths])
    sites = counted.select("n", F.inline(each)).groupBy("labels", "site").agg(F.sum("n").alias("n")).where(F.col("n") > rows_per_sweep)
    sizes = edges.groupBy("labels", F.col("host").alias("site")).agg(F.count(F.lit(1)).alias("n_edges"))
    part_size = F.greatest(F.lit(rows_per_sweep), F.coalesce("n_edges", F.lit(0)))
    found = sites.join(sizes, ["labels", "site"], "left").select("labels", "site", F.ceil(F.col("n") / part_size).cast("int").alias("parts"))
    return hosts.sparkSession.createDataFrame(found.collect(), "labels int, site string, parts int")


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` (host and path
    of the longest rule that fits, else null) and ``verdict`` (the rule's, else ``default``).

    URLs without a host fit no rule. Repeated rows are judged each. One sweep is
    made for each number of labels that rules' hosts have, over each domain of
    that many labels by itself, since only the domain's own rules can hold there.
    A domain with very many pages is split by hash, see :func:`split_sites`.
    """
    host, path = host_and_path(F.col(url_col))
    spark = pages.sparkSession
    rows_per_sweep = min(ROWS_PER_SWEEP, pages.count() // spark.sparkContext.defaultParallelism + 1)
    judged = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).withColumn(
        "best", F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    columns = judged.columns
    edges = boundaries(rules)
    depths = sorted(r["labels"] for r in edges.select("labels").distinct().collect())
    if depths:
        split = split_sites(judged, edges, depths, rows_per_sweep)
    order = Window.partitionBy("site", "part").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    for labels in depths:
        parts = F.broadcast(split.where(F.col("labels") == labels).select(F.col("site").alias("split_site"), "parts"))
        n_parts = F.coalesce("parts", F.lit(1))
        site = last_labels(F.col("host"), labels)
        page = judged.withColumn("site", site).join(parts, F.col("site").eqNullSafe(F.col("split_site")), "left").select(
            *columns,
            "site",
            F.pmod(F.xxhash64("page_id", "path"), n_parts).cast("int").alias("part"),
            sort_key(F.col("site"), F.col("path")).alias("key"),
            F.lit(True).alias("is_page"),
            F.lit(None).cast("struct<at: struct<rule: string, verdict: string>>").alias("top"),
        )
        edge = edges.where(F.col("labels") == labels).join(parts, F.col("host") == F.col("split_site"), "left").select(
            F.col("host").alias("site"),
            F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part"),
            "key",
            F.lit(False).alias("is_page"),
            F.struct(F.col("top").alias("at")).alias("top"),
        )
        swept = page.unionByName(edge, allowMissingColumns=True).withColumn("top", F.last("top", ignorenulls=True).over(order)["at"])
        longer = F.length("top.rule") >= F.coalesce(F.length("best.rule"), F.lit(0))
        judged = swept.where("is_page").withColumn(
            "best", F.when(F.col("key").isNotNull() & (F.col("host") != "") & longer, F.col("top")).otherwise(F.col("best"))
        ).select(columns)
    return judged.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
