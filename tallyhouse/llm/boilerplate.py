"""Remove boilerplate lines repeated across a site's pages, using only native Spark expressions.

Detection shuffles only line hashes and positions, and each page's text is shuffled once. Counts are partially
aggregated before the shuffle, so a site's rows are never collected in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.llm.expressions import let, array_indices
from tallyhouse.llm.frames import stored, with_lookup_fields
from tallyhouse.operators.joins import broadcast_if_small, lookup
from tallyhouse.session import run_with_metrics

# Characters trimmed from both ends of a line before comparison.
LINE_WHITESPACE = " \t\r"


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL, without ``www.``. Returns null if there is no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return F.nullif(host, F.lit(""))


def find_boilerplate_lines(
    pages: DataFrame, site: Column, text: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each boilerplate line's ``site`` and ``line`` hashes, and the ``ratio`` of the site's pages containing it."""
    page_counts = pages.groupBy(F.xxhash64(site).alias("site")).agg(
        F.count("*").alias("site_pages")
    )
    lines = pages.select(
        F.xxhash64(site).alias("site"),
        F.explode(F.array_distinct(_hash_lines(text))).alias("line"),
    )
    frequent_lines = (
        lines.dropna()
        .groupBy("site", "line")
        .count()
        .where(F.col("count") >= min_pages)
    )
    ratios = lookup(frequent_lines, page_counts, ["site"]).selectExpr(
        "site", "line", "count / site_pages AS ratio"
    )
    return ratios.where(F.col("ratio") > max_ratio)


def remove_boilerplate(
    pages: DataFrame,
    site: Column,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their site's pages and on at least ``min_pages`` of them.

    Adds ``n_lines`` and ``n_dropped_lines``, replacing any existing columns with those names. Lines are split on line
    feeds and trimmed for comparison. Blank lines and line order are preserved.

    Every row counts as a page and is returned, even if it is a duplicate or all its lines are removed. A line counts
    once per page. Null text stays null and has zero lines, and pages with a null site are grouped as one site. A line
    at exactly ``max_ratio`` is kept. Long pages are never truncated, and empty input returns no rows.
    """
    text = column(text_column)
    boilerplate_df, metrics = run_with_metrics(
        stored,
        find_boilerplate_lines(pages, site, text, max_ratio, min_pages),
        lines=F.count("*"),
    )
    join_keys = {
        "site": F.xxhash64(site),
        "page": F.xxhash64(text),
        "size": F.octet_length(text),
    }
    lines = (
        pages.select(*join_keys.values(), F.posexplode(_hash_lines(text)))
        .toDF(*join_keys, "place", "line")
        .dropna()
    )
    lines_to_drop = lookup(
        lines,
        broadcast_if_small(boilerplate_df, metrics["lines"]),
        ["site", "line"],
        "left_semi",
    )
    lines_to_drop = lines_to_drop.groupBy(*join_keys).agg(
        F.collect_set("place").alias("places")
    )

    def drop_lines(all_lines: Column, drop_indices: Column) -> Column:
        remaining_lines = F.transform(
            F.array_except(array_indices(all_lines), drop_indices),
            lambda index: all_lines[index],
        )
        return F.struct(
            F.when(drop_indices.isNull(), text)
            .otherwise(F.concat_ws("\n", remaining_lines))
            .alias(text_column),
            F.coalesce(F.array_size(all_lines), F.lit(0)).alias("n_lines"),
            F.coalesce(F.array_size(drop_indices), F.lit(0)).alias("n_dropped_lines"),
        )

    return with_lookup_fields(
        pages,
        lines_to_drop,
        join_keys,
        lambda match: let(
            _split_lines(text),
            lambda page_lines: drop_lines(page_lines, match["places"]),
        ),
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_lines(text: Column) -> Column:
    """Hash each trimmed line, returning null for blank lines."""
    trimmed_lines = F.transform(
        _split_lines(text), lambda line: F.btrim(line, F.lit(LINE_WHITESPACE))
    )
    return F.transform(trimmed_lines, lambda line: F.when(line != "", F.xxhash64(line)))
