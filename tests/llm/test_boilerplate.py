from funnelwright.llm import jobs
from funnelwright.llm.boilerplate import remove_boilerplate, url_host
from funnelwright.llm.definitions import TEXTS_WITHOUT_BOILERPLATE_SQL
from funnelwright.session import temporary_settings
from tests.comparison import assert_same_rows, query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_executed_plan,
    with_conflicting_columns,
)


def collect_texts(df):
    return [text for _, text in collect_sorted(df, "doc_id", "text")]


def test_job_matches_reference_sql_without_python_udfs_or_text_shuffle(
    spark, typical_data
):
    cleaned = jobs.texts_without_boilerplate(spark, typical_data)
    assert "Python" not in get_executed_plan(
        cleaned
    ) and "hashpartitioning" not in get_executed_plan(cleaned)
    assert_same_rows(cleaned, query(typical_data, TEXTS_WITHOUT_BOILERPLATE_SQL))
    assert cleaned.where("n_dropped > 0").count() > 0


def test_removes_line_only_from_sites_where_it_exceeds_max_ratio(spark):
    # Two synthetic sites. The line appears on 6 of 10 pages of the first and 10 of 20 pages of the second.
    urls = [f"https://WWW.small.example/{page}" for page in range(5)] + [
        "http://small.example/x"
    ] * 5
    urls += ["https://large.example/"] * 20
    texts = [
        f"Sign in\nstory {page}" if page < 6 or page >= 20 else f"story {page}"
        for page in range(30)
    ]
    cleaned = remove_boilerplate(
        documents(spark, texts, url=urls), url_host("url"), max_ratio=0.5
    )
    assert (
        collect_texts(cleaned) == [f"story {page}" for page in range(10)] + texts[10:]
    )


def test_handles_blank_lines_whitespace_duplicate_lines_and_missing_hosts(spark):
    pages = [
        (None, "menu\r\n\r\none\r\n", "\r\none\r\n", 1),
        (None, "  menu\n\ntwo\ntwo\ntwo\nmenu", "\ntwo\ntwo\ntwo", 2),
        (None, "menu\n", "", 1),
        (None, "menu", "", 1),
        (None, "Menu", "Menu", 0),
        (None, None, None, 0),
        ("", "menu", "menu", 0),
    ]
    hosts, texts, expected_texts, drop_counts = zip(*pages, strict=True)
    df = with_conflicting_columns(
        documents(spark, texts, source=hosts),
        "_site",
        "_lines",
        "line",
        "count",
        "n_dropped",
    )
    cleaned = remove_boilerplate(df)
    assert collect_sorted(cleaned, "doc_id", "text", "n_dropped") == list(
        zip(range(len(pages)), expected_texts, drop_counts, strict=True)
    )
    assert cleaned.columns == [*df.columns, "n_lines"]


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark):
    df = documents(spark, EDGE_CASE_TEXTS, source=["site"] * len(EDGE_CASE_TEXTS))
    assert collect_texts(remove_boilerplate(df)) == EDGE_CASE_TEXTS
    assert remove_boilerplate(df.limit(0)).count() == 0
    long_page = "\n".join(f"line {number}" for number in range(50_000))
    duplicates = documents(spark, [long_page] * 3, [None, 1, 1], source=["site"] * 3)
    assert (
        collect_sorted(remove_boilerplate(duplicates), "text", "n_lines", "n_dropped")
        == [("", 50_000, 50_000)] * 3
    )


def test_spreads_skewed_host_across_partitions_when_broadcast_is_disabled(spark):
    df = spark.range(9000).selectExpr(
        "id AS doc_id",
        "'footer\n' || id AS text",
        "if(id % 3 = 0, 'hot', string(id)) AS source",
        "0 AS _slice",
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        result = (
            remove_boilerplate(df)
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
        )
    assert (result.n_dropped == (result.source == "hot")).all()
    assert result.task.value_counts().max() < 0.25 * len(result)
