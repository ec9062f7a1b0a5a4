"""Accept or refuse web pages by address: given rules first, else what the rules imply.

A rule names a host and the start of a path; it holds for that host and its subdomains,
and the longest fitting rule decides.  The addresses that rules decide are the labels of
the rest.  Paths become templates: digits give way to a wildcard, and so do segments
that nearly always differ below the same parent.  The templates of a host form a tree,
as do those of all hosts together.  Walking down from the root, the share of blocked
labels moves towards that of each branch, unless the branch does not differ from what
lies above it by more than chance; such branches count as merged.  A page is blocked
when the share at its template reaches ``MIN_BLOCKED``.

A null address, or one without ``://``, has an empty host and path and follows the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: (verdict, host, start of the path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

MIN_BLOCKED = 0.5      # share of blocked labels from which a template is refused
PRIOR_LABELS = 10.0    # labels that the share above a branch counts for
CHANCE = 2.0           # standard errors within which a branch is merged with its parent
VARIABLE = 0.5         # distinct values per page from which a segment is a wildcard
VARIABLE_VALUES = 10   # and the least number of such values

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path of an address; both empty where it has none."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER),
            F.regexp_extract(url, _ADDRESS, 2))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]],
                 value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _with_wildcards(paths: DataFrame) -> DataFrame:
    """Adds ``template``: segments with many different values below one parent become ``*``."""
    steps = paths.select("host", "segments", "n", F.posexplode("segments").alias("depth", "segment"))
    steps = steps.withColumn("parent", F.slice("segments", F.lit(1), F.col("depth")))
    variable = (steps.groupBy("host", "parent", "segment").agg(F.sum("n").alias("n"))
                .groupBy("host", "parent").agg(F.count("*").alias("values"), F.sum("n").alias("n"))
                .filter((F.col("values") >= VARIABLE_VALUES)
                        & (F.col("values") >= VARIABLE * F.col("n")))
                .select("host", "parent", F.lit(True).alias("variable")))
    template = (steps.join(variable, ["host", "parent"], "left")
                .groupBy("host", "segments")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "depth", F.when(F.col("variable"), "*").otherwise(F.col("segment"))
                    .alias("segment")))).alias("steps"))
                .select("host", "segments", F.col("steps.segment").alias("template")))
    return paths.join(template, ["host", "segments"])


def _share(walk: Column, start: Column) -> Column:
    """Share of blocked labels after the branches of ``walk`` (depth, blocked, labels)."""

    def down(share: Column, branch: Column) -> Column:
        labels = branch["labels"]
        error = F.sqrt(share * (1 - share) / labels)
        differs = F.abs(branch["blocked"] / labels - share) > CHANCE * error
        nearer = (branch["blocked"] + PRIOR_LABELS * share) / (labels + PRIOR_LABELS)
        return F.when((labels > 0) & differs, nearer).otherwise(share)

    return F.aggregate(walk, start, down)


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (replacing columns of these names)."""
    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    host, path = F.col("host"), F.col("path")
    judged = judged.withColumns({
        "rule": fitting_rule(host, path, rules, lambda r: r[1] + r[2]),
        "verdict": fitting_rule(host, path, rules, lambda r: r[0]),
        "_segments": F.split(F.regexp_replace(path, "[0-9]+", "*"), "/")})

    paths = _with_wildcards(
        judged.groupBy("host", F.col("_segments").alias("segments"))
        .agg(F.count("*").alias("n"), F.count("verdict").alias("labels"),
             F.count_if(F.col("verdict") == "block").alias("blocked")))
    branches = paths.select(
        "host", "segments", "labels", "blocked",
        F.explode(F.transform(F.sequence(F.lit(0), F.size("template")),
                              lambda k: F.slice("template", F.lit(1), k))).alias("branch"))
    sums = [F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked")]
    of_host = branches.groupBy("host", "branch").agg(*sums)
    of_all = of_host.groupBy("branch").agg(*sums)
    places = branches.select("host", "segments", "branch")

    def walk(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy("host", "segments").agg(F.array_sort(F.collect_list(F.struct(
            F.size("branch").alias("depth"), "blocked", "labels"))).alias(name))

    shares = (walk(places.join(of_all, "branch"), "everywhere")
              .join(walk(places.join(of_host, ["host", "branch"]), "here"), ["host", "segments"])
              .select(F.col("host").alias("_host"), F.col("segments").alias("_segments"),
                      _share(F.col("here"), _share(F.col("everywhere"), F.lit(0.5)))
                      .alias("_blocked")))
    implied = F.when(F.col("_blocked") >= MIN_BLOCKED, "block").otherwise("allow")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (judged.join(shares, (judged["host"] == shares["_host"])
                        & (judged["_segments"] == shares["_segments"]), "left")
            .select(*kept, "host", "path", "rule",
                    F.coalesce("verdict", implied).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or refuse every crawled page."""
    return judge_pages(read_table(spark, tables_dir, "pages").select("page_id", "url"))


#: Host, path and rule of every page, and the verdict where a rule decides (DuckDB).
RULED_PAGES_SQL = r"""
WITH parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 1, 's'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 2, 's') AS path
  FROM pages),
rules(verdict, h, p) AS (VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
  ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/'))
SELECT page_id, host, path, h || p AS rule, verdict
FROM parts LEFT JOIN rules
  ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(h || p) DESC) = 1
"""
