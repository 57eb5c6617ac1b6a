import re

from pyspark.sql import functions as F

from tallyhouse.llm import boilerplate, jobs, sql
from tests.llm.corpus import database
from tests.support import (
    assert_matches_sql,
    executed_plan,
    frame,
    records,
    to_sorted_tuples,
)

PAGES_SCHEMA = "id long, site string, text string"


def run_boilerplate_removal(spark, pages, **options):
    df = frame(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    result = boilerplate.remove_boilerplate(df, F.col("site"), **options)
    return [
        (row["text"], row["n_lines"], row["n_dropped_lines"])
        for row in records(result.orderBy("id"))
    ]


def test_removes_lines_by_per_site_document_frequency(spark):
    small_site = [
        ("a", "menu\none\n\nhalf"),
        ("a", "half\n\n menu\t\r"),
        ("a", "menu\n\ntwo\nmenu"),
        ("a", "x\nx\nx"),
    ]
    large_site = [("b", "menu")] * 3 + [("b", f"page {i}") for i in range(4)]
    result = run_boilerplate_removal(
        spark, small_site + large_site, max_ratio=0.5, min_pages=2
    )
    assert result[:4] == [
        ("one\n\nhalf", 4, 1),
        ("half\n", 3, 1),
        ("\ntwo", 4, 2),
        ("x\nx\nx", 3, 0),
    ]
    assert result[4:] == [(text, 1, 0) for _, text in large_site]


def test_handles_nulls_duplicates_small_sites_and_long_pages(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    pages = [
        (None, "menu"),
        (None, "menu"),
        (None, "\nmenu\n".join(unique_lines)),
        (None, None),
        (None, ""),
        ("lone", "menu"),
    ]
    expected = [
        ("", 1, 1),
        ("", 1, 1),
        ("\n".join(unique_lines), 99_999, 49_999),
        (None, 0, 0),
        ("", 1, 0),
        ("menu", 1, 0),
    ]
    assert run_boilerplate_removal(spark, pages, max_ratio=0.5) == expected


def test_groups_by_url_host_and_preserves_columns_with_conflicting_names(spark):
    urls = [
        "https://WWW.Example.org/a",
        "http://user@example.org:80?b",
        "//example.org",
        "https://b.example.org",
        "/c",
    ]
    df = frame(spark, "url string, text string", [(url, "menu") for url in urls])
    df = df.selectExpr("*", "1 AS site", "2 AS line", "3 AS places", "'old' AS n_lines")
    result = boilerplate.remove_boilerplate(df, boilerplate.extract_host(F.col("url")))
    assert to_sorted_tuples(result.where("text = ''").drop("text")) == to_sorted_tuples(
        (url, 1, 2, 3, 1, 1) for url in urls[:3]
    )
    assert not re.search("Python|Arrow|Window", executed_plan(result))


def test_empty_input_returns_no_rows(spark):
    assert run_boilerplate_removal(spark, []) == []


def test_job_matches_reference_sql(spark, medium_dir):
    result = jobs.without_boilerplate(spark, medium_dir).toArrow()
    assert any(result["n_dropped_lines"].to_pylist())
    assert_matches_sql(
        result, database(medium_dir), sql.load_job_sql("without_boilerplate")
    )
