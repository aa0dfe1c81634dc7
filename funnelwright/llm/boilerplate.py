"""Line deduplication based on per-site document frequency.

Menus, footers and notices appear on a large fraction of a site's pages, even if they are rare in the overall corpus.
For each host, the number of pages containing a line is divided by the total page count, and lines above the threshold
are removed from that host only. Counting shuffles line hashes rather than text and uses only built-in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    isnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    transform,
    try_parse_url,
    xxhash64,
)

from funnelwright.functions.columns import unique_column_name
from funnelwright.operators.skew import HotKeys, lookup
from funnelwright.storage.scratch import materialize


def url_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _site(host: Column | str) -> Column:
    """Build a non-null join key from the host, so that pages with a null host are grouped as a separate site."""
    host = col(host) if isinstance(host, str) else host
    return concat_ws("/", lit(""), host.cast("string"))


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r")))


def _find_frequent_lines(
    pages: DataFrame, text_column: str, hot: HotKeys, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return one row per site that has boilerplate, with the boilerplate line hashes in ``hashes``.

    The array size is bounded by the site's mean lines per page divided by ``max_ratio``, regardless of page count.
    """
    site_col = hot.column
    lines = pages.select(
        site_col,
        explode(array_distinct(transform(split(text_column, "\n"), _hash_line))).alias(
            "line"
        ),
    )
    line_counts = (
        lines.filter(col("line") != _hash_line(lit("")))
        .groupBy(site_col, "line")
        .count()
    )
    page_counts = pages.groupBy(site_col).agg(count("*").alias("site_pages"))
    repeated_lines = lookup(
        line_counts.filter(col("count") >= min_pages), page_counts, hot, "inner"
    )
    frequent_lines = repeated_lines.filter(col("count") / col("site_pages") > max_ratio)
    return frequent_lines.groupBy(site_col).agg(collect_list("line").alias("hashes"))


def _bucket_hashes(hashes: Column) -> Column:
    """Split n hashes into about sqrt(n) buckets, because Spark searches arrays with a linear scan."""
    num_buckets = ceil(sqrt(size(hashes)))
    bucket_ids = sequence(lit(0), num_buckets - 1)
    return transform(
        bucket_ids,
        lambda bucket_id: F.filter(hashes, lambda h: pmod(h, num_buckets) == bucket_id),
    )


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` of them.

    All rows are kept, with the text rewritten and the ``n_lines`` and ``n_dropped`` columns added or replaced. Lines
    are split on line feeds and compared by 64-bit hash after trimming spaces, tabs and carriage returns.
    ``min_pages`` protects small sites, where every line exceeds the ratio.

    Blank lines and lines exactly at the threshold are kept. A line counts once per page, and duplicate rows count as
    separate pages. Null hosts are grouped as one site. A null text stays null and counts as a page with no lines.
    A page containing only boilerplate becomes an empty string. Empty input produces empty output.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("The ratio must lie in (0, 1]")
    site_col, buckets_col, lines_col, kept_col = (
        unique_column_name(pages, name) for name in ("site", "buckets", "lines", "kept")
    )
    keyed_pages = pages.withColumn(site_col, _site(host))
    hot_keys = HotKeys.find(keyed_pages, site_col)
    frequent_lines = _find_frequent_lines(
        keyed_pages, text_column, hot_keys, max_ratio, min_pages
    )
    # Materialize so that Spark knows the table size and can broadcast it if small, which avoids shuffling the text.
    boilerplate = materialize(
        frequent_lines.select(
            site_col, _bucket_hashes(col("hashes")).alias(buckets_col)
        ),
        "boilerplate",
    )

    def is_content(line: Column) -> Column:
        bucket = get(buckets_col, pmod(_hash_line(line), size(buckets_col)).cast("int"))
        return isnull(buckets_col) | ~array_contains(bucket, _hash_line(line))

    joined = lookup(
        keyed_pages, boilerplate, hot_keys, spread_by=[text_column]
    ).withColumn(lines_col, split(text_column, "\n"))
    output_columns = {
        text_column: array_join(kept_col, "\n"),
        "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
        "n_dropped": coalesce(
            array_size(lines_col) - array_size(kept_col), lit(0)
        ).cast("long"),
    }
    return (
        joined.withColumn(kept_col, F.filter(lines_col, is_content))
        .withColumns(output_columns)
        .drop(site_col, buckets_col, lines_col, kept_col)
    )
