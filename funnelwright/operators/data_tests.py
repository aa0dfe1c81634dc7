"""Run the source column data tests defined in ``declarations`` and find the failing rows.
Tests run on raw strings: they are case- and whitespace-sensitive, and empty strings are not null.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    stack,
    when,
)

from funnelwright.declarations import (
    AcceptedValues,
    DataTest,
    NotNull,
    Relationship,
    Source,
    Unique,
)
from funnelwright.operators.joins import create_indexed_df, union_all
from funnelwright.operators.skew import HotKeys, lookup


def count_unaccepted_values(
    raw: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` of each non-null value of ``column`` that is not in ``accepted_values``."""
    return (
        raw.filter(~col(column).isin(*accepted_values))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def duplicate_ids(raw: DataFrame, source: Source) -> DataFrame:
    """Find duplicate ids. A ``version_count`` of 1 means exact duplicates; more means conflicting rows."""
    return (
        raw.filter(col(source.id_column).isNotNull())
        .groupBy(*source.columns)
        .agg(
            count("*").alias("rows"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
        .groupBy(col(source.id_column).alias("id_value"))
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("version_count"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
        .filter("row_count > 1")
    )


def null_violations(raw: DataFrame, source: Source) -> DataFrame:
    """Return one row per record and column that violates a ``NotNull`` test."""
    required = [field.name for field in source.fields if NotNull() in field.tests]
    null_columns = array_compact(
        array(*[when(col(column).isNull(), column) for column in required])
    )
    return raw.filter(" OR ".join(f"{column} IS NULL" for column in required)).select(
        explode(null_columns).alias("column_name"),
        col(source.id_column).alias("record_id"),
        "loaded_at",
    )


def get_distinct_ids(raw: DataFrame, source: Source, output_column: str) -> DataFrame:
    """Return the source's distinct ids in ``output_column``."""
    return raw.select(col(source.id_column).alias(output_column)).distinct()


def find_orphan_rows(
    raw: DataFrame, foreign_key: str, parent_ids: DataFrame
) -> DataFrame:
    """Return rows whose non-null ``foreign_key`` has no match in ``parent_ids``."""
    non_null_rows = raw.filter(col(foreign_key).isNotNull())
    return lookup(
        non_null_rows, parent_ids, HotKeys.find(non_null_rows, foreign_key), "left_anti"
    ).select(*raw.columns)


def _compile_test(test: DataTest, value: Column) -> tuple[Column, str]:
    """Return a predicate selecting the values to test, and a SQL expression that computes each value's
    failure count from its ``rows`` and ``parent_rows`` counts."""
    match test:
        case NotNull():
            return value.isNull(), "rows"
        case Unique():
            return value.isNotNull(), "if(rows > 1, 1, 0)"
        case AcceptedValues(accepted):
            return ~value.isin(*accepted), "1"
        case Relationship():
            return value.isNotNull(), "if(parent_rows = 0, rows, 0)"
    raise TypeError(f"Unknown data test {test!r}")


def _unpivot_test_values(df: DataFrame, entries: list[tuple[Column, ...]]) -> DataFrame:
    stack_expr = stack(
        lit(len(entries)), *[column for entry in entries for column in entry]
    )
    return df.select(
        stack_expr.alias("test", "value", "is_parent", "is_evidence")
    ).filter("is_evidence")


def run_declared_tests(tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Return one row per declared test with its ``failures`` count and ``status`` (``pass`` or ``fail``).

    ``unique`` and ``accepted_values`` count distinct failing values; the other tests count failing rows.
    All tests share one scan per source and one value count, so adding a test adds no scan or aggregation.
    """
    tests = [
        (source, field.name, test)
        for source in tables
        for field in source.fields
        for test in field.tests
    ]
    entries_by_source = defaultdict(list)
    when_clauses = []
    for test_id, (source, column, test) in enumerate(tests):
        predicate, failures_sql = _compile_test(test, col(column))
        entries_by_source[source].append(
            (lit(test_id), col(column), lit(False), predicate)
        )
        if isinstance(test, Relationship):
            entries_by_source[test.parent].append(
                (lit(test_id), col(test.parent.id_column), lit(True), lit(True))
            )
        when_clauses.append(f"WHEN {test_id} THEN {failures_sql}")
    results = (
        union_all(
            _unpivot_test_values(tables[source], entries)
            for source, entries in entries_by_source.items()
        )
        .groupBy("test", "value")
        .agg(
            expr("count_if(NOT is_parent) AS rows"),
            expr("count_if(is_parent) AS parent_rows"),
        )
        .groupBy("test")
        .agg(expr(f"sum(CASE test {' '.join(when_clauses)} END) AS failures"))
    )
    test_metadata = [(source.name, column, test.name) for source, column, test in tests]
    all_tests = create_indexed_df(
        results.sparkSession,
        test_metadata,
        "test",
        "source_table",
        "column_name",
        "test_name",
    )
    return (
        all_tests.join(results, "test", "left")
        .fillna(0)
        .drop("test")
        .withColumn("status", expr("if(failures = 0, 'pass', 'fail')"))
    )
