"""The kinds of page that each host has, and how often reviewers refused them.

Segments of a path that few pages of a host share in their position are names or numbers; they
become ``*``, and pages with equal templates are counted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import saved
from tessera.operators.cleaning import one_per_key
from tessera.operators.skew import salted_join
from tessera.sources.tables import read_table

FEW_PAGES = 20  # a segment on fewer pages of its host, in its position, is a name or number

_SPACE = r"[\x20\x09-\x0D]*"
_ADDRESS = rf"(?s)^{_SPACE}[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)([^?#]*)"


def _address(url: Column) -> tuple[Column, Column]:
    """Host in lower case without its port, and the segments of the path; an empty host if there is none."""
    url = F.regexp_replace(F.coalesce(url, F.lit("")), rf"{_SPACE}\z", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _ADDRESS, 1)), ":[0-9]*$", "")
    return host, F.filter(F.split(F.regexp_extract(url, _ADDRESS, 2), "/"), lambda s: s != "")


def templates_of_hosts(pages: DataFrame, few: int = FEW_PAGES) -> DataFrame:
    """Pages, labels and share of refused labels of every host and path template.

    ``pages`` has page_id, url and refused; repeated rows count once.  Rows whose url is null or
    no web address are left out.  ``refused_share`` is null where no page has a label.
    """
    host, segments = _address(F.col("url"))
    once = one_per_key(pages.select("page_id", "url", "refused"), "page_id")
    paths = saved(once.select(host.alias("host"), segments.alias("segments"), "refused").filter("host <> ''")
                  .groupBy("host", "segments").agg(F.count("*").alias("pages"), F.count("refused").alias("labelled"),
                                                   F.count_if("refused").alias("refused")))
    steps = paths.select("host", "segments", "pages", F.posexplode("segments").alias("place", "segment"))
    key = ["host", "place", "segment"]
    common = steps.groupBy(*key).agg(F.sum("pages").alias("n")).filter(F.col("n") >= few).drop("n")
    kept = (salted_join(steps.drop("pages"), common, key, ["segments"], key, how="left_semi")
            .groupBy("host", "segments").agg(F.collect_list("place").alias("kept")))
    # Places that are missing from ``kept`` hold rare segments.
    parts = F.transform("segments", lambda s, i: F.when(F.array_contains("kept", i), s).otherwise("*"))
    return (paths.join(kept, ["host", "segments"], "left").withColumn("kept", F.coalesce("kept", F.array().cast("array<int>")))
            .select("host", F.concat(F.lit("/"), F.array_join(parts, "/")).alias("template"), "pages", "labelled", "refused")
            .groupBy("host", "template").agg(*(F.sum(c).alias(c) for c in ("pages", "labelled", "refused")))
            .select("host", "template", "pages", "labelled",
                    F.when(F.col("labelled") > 0, F.col("refused") / F.col("labelled")).alias("refused_share")))


def path_template_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The path templates of every host among the reviewed pages."""
    return templates_of_hosts(read_table(spark, tables_dir, "reviewed_pages"))


#: What the report returns (DuckDB).
TEMPLATES_OF_HOSTS_SQL = r"""
WITH once AS (SELECT DISTINCT page_id, url, refused FROM reviewed_pages),
found AS (
  SELECT page_id, refused, regexp_extract(trim(url, E' \t\n\x0b\f\r'),
    '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)([^?#]*)', ['host', 'path'], 's') AS a
  FROM once WHERE url IS NOT NULL),
paths AS (
  SELECT page_id, refused, regexp_replace(lower(a.host), ':[0-9]*$', '') AS host,
    list_filter(string_split(a.path, '/'), lambda s: s <> '') AS segments FROM found),
steps AS (
  SELECT page_id, host, unnest(segments) AS segment, generate_subscripts(segments, 1) AS place FROM paths WHERE host <> ''),
marked AS (
  SELECT page_id, place, CASE WHEN count(*) OVER (PARTITION BY host, place, segment) < 20 THEN '*' ELSE segment END AS part
  FROM steps),
templates AS (SELECT page_id, '/' || string_agg(part, '/' ORDER BY place) AS template FROM marked GROUP BY page_id)
SELECT host, coalesce(template, '/') AS template, count(*) AS pages, count(refused) AS labelled,
  avg(refused::INT) AS refused_share
FROM paths LEFT JOIN templates USING (page_id) WHERE host <> '' GROUP BY ALL
"""
