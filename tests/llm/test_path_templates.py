"""Path templates of hosts, against SQL and on made-up addresses."""

import os

import duckdb
import pytest

from tessera.llm import path_templates


def by_template(rows):
    return {(h, t): (n, m, None if s is None else round(s, 9)) for h, t, n, m, s in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_equals_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder next to the scale folders")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW reviewed_pages AS SELECT * FROM '{folder}/reviewed_pages.parquet'")
    got = path_templates.path_template_report(spark, folder).collect()
    want = by_template(con.sql(path_templates.TEMPLATES_OF_HOSTS_SQL).fetchall())
    assert len(got) == len(want) and by_template(got) == want


def test_rare_segments_become_wildcards(spark):
    urls = ["http://A.com:80/news/1", "https://a.com//news/2/?q=/x", " http://a.com/news/3#/y\n", "http://a.com/News/4",
            "http://a.com", "http://a.com/", "http://a.com?x", "a.com/news/5", "http:///news/6", "http://:80/x", "", None]
    rows = [(i, u, (True, None, False)[i % 3], "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows + rows[:2], "page_id long, url string, refused boolean, host string")
    assert by_template(path_templates.templates_of_hosts(pages, few=3).collect()) == {
        ("a.com", "/news/*"): (3, 2, 0.5), ("a.com", "/*/*"): (1, 1, 1.0), ("a.com", "/"): (3, 2, 0.5)}
    assert path_templates.templates_of_hosts(pages.limit(0)).count() == 0
