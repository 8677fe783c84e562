"""Allow or block web pages by URL: fixed rules, then a tree of path templates learned per host.

Path segments that vary (numbers, long slugs, names that few pages share) become wildcards. Sibling
branches whose pages were blocked and allowed to a similar share are merged, and a template is
rejected when enough of its labelled pages are blocked. DataFrame operations only.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.tables import stored

COUNTS = ["pages", "blocked", "allowed"]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ?, # or the end, A-Z in lower case; else ''."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (verdict, 'host/path') that fits, as a struct of rule and verdict, or null.

    A rule fits its host and all subdomains if the path starts with the rule's, its slash included. Of
    two equally long ones the later in code point order counts.
    """
    fits = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        at_host = (host == name) | F.endswith(host, F.lit(f".{name}"))
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(at_host & F.startswith(path, F.lit(slash + rest)), found).otherwise(fits)
    return fits


def _segments(path: Column) -> Column:
    """The path's segments, with * for numbers, names with digits and slugs of four or more words."""
    variable = r"[^/]*\d[^/.]*|[^/._-]+(?:[_-][^/._-]+){3,}"
    shape = F.regexp_replace(path, rf"(?<=/)(?:{variable})(?=[/.]|$)", "*")
    return F.array_remove(F.split(shape, "/"), "")


def _merged(siblings: DataFrame, deviations: float) -> DataFrame:
    """Siblings (host, branch, name and counts) with ``to``, the branch they become once similar ones are merged.

    Siblings are ordered by their mean verdict (blocked 1, unknown 0, allowed -1). A new branch starts where
    two neighbours differ by more than ``deviations`` standard errors.
    """
    mean = (F.col("blocked") - F.col("allowed")) / F.col("pages")
    spread = (F.col("blocked") + F.col("allowed") + 1) / F.col("pages") - mean * mean
    in_order = Window.partitionBy("host", "branch").orderBy("mean", "name")
    gap = F.col("mean") - F.lag("mean").over(in_order)
    error = F.sqrt(F.col("variance") + F.lag("variance").over(in_order))
    apart = F.coalesce((gap > deviations * error).cast("int"), F.lit(0))
    grouped = (
        siblings.withColumn("mean", mean).withColumn("variance", spread / F.col("pages"))
        .withColumn("apart", apart).withColumn("group", F.sum("apart").over(in_order)))
    names = F.array_join(F.array_sort(F.collect_set("name").over(Window.partitionBy("host", "branch", "group"))), "|")
    return grouped.select("host", "branch", "name", F.concat("branch", F.lit("/"), names).alias("to"))


def path_templates(
    labelled: DataFrame, depth: int = 3, least_share: float = 0.05, deviations: float = 2.0
) -> DataFrame:
    """The path template of every host and path shape in ``labelled`` (url host, path and verdict or null).

    Returns host, shape (segments joined by /), branch (the template) and the counts pages, blocked and allowed
    of the shape. A name stays in a template if it has ``least_share`` of its parent's pages, so no node has
    more than 1 / ``least_share`` named children. Segments after ``depth`` do not split a template.
    """
    verdict = lambda value: F.sum(F.when(F.col("verdict") == value, 1).otherwise(0))
    shapes = (
        labelled.select("host", F.array_join(_segments(F.col("path")), "/").alias("shape"), "verdict").groupBy("host", "shape")
        .agg(F.count("*").alias("pages"), verdict("block").alias("blocked"), verdict("allow").alias("allowed"))
        .withColumn("branch", F.lit("")))
    sums = [F.sum(c).alias(c) for c in COUNTS]
    for level in range(depth):
        shapes = stored(shapes.withColumn("segment", F.coalesce(F.get(F.split("shape", "/"), F.lit(level)), F.lit(""))), "path-shapes")
        segments = shapes.groupBy("host", "branch", "segment").agg(*sums)
        parents = segments.groupBy("host", "branch").agg(F.sum("pages").alias("all"))
        name = F.when(F.col("pages") >= least_share * F.col("all"), F.col("segment")).otherwise(F.lit("*"))
        named = segments.join(parents, ["host", "branch"]).withColumn("name", name)
        merged = _merged(named.groupBy("host", "branch", "name").agg(*sums), deviations)
        places = named.select("host", "branch", "segment", "name").join(merged, ["host", "branch", "name"])
        shapes = shapes.join(places, ["host", "branch", "segment"]).select("host", "shape", *COUNTS, F.col("to").alias("branch"))
    return shapes


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], examples: DataFrame | None = None,
    prior: float = 0.2, weight: float = 4.0, reject: float = 0.5,
) -> DataFrame:
    """``pages`` with host, path, rule (the fixed rule that decides, or null) and verdict (allow or block).

    Pages without a rule go by their template. It is rejected if (blocked + prior * weight) / (labelled + weight)
    reaches ``reject``; labelled are its pages that a rule decides and the ``examples`` (url, verdict) it fits.
    Templates without labelled pages are allowed. Null urls and those without ``://`` have an empty host and
    path. Columns of ``pages`` named like the new ones are replaced.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    known = parts.select("host", "path", fit["verdict"].alias("verdict"))
    if examples is not None:
        known = known.unionByName(examples.select(host.alias("host"), path.alias("path"), "verdict"))
    shapes = stored(path_templates(known), "path-templates")
    labelled = F.sum("blocked") + F.sum("allowed")
    purity = (F.sum("blocked") + prior * weight) / (labelled + weight)
    bad = shapes.groupBy("host", "branch").agg(purity.alias("purity")).filter(F.col("purity") >= reject)
    bad = shapes.join(bad, ["host", "branch"], "left_semi").select(F.col("host").alias("_host"), F.col("shape").alias("_shape"))
    shape = F.array_join(_segments(F.col("path")), "/")
    judged = parts.join(bad, (F.col("host") == F.col("_host")) & (shape == F.col("_shape")), "left")
    learned = F.when(F.col("_host").isNull(), "allow").otherwise("block")
    return judged.withColumns({"rule": fit["rule"], "verdict": F.coalesce(fit["verdict"], learned)}).drop("_host", "_shape")
