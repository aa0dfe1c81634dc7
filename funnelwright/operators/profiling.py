"""Post-load profiling of raw sources: column statistics and ingestion lag."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, length, to_date

from funnelwright.declarations import Source
from funnelwright.functions.parsing import DATE
from funnelwright.functions.periods import month_of
from funnelwright.operators.joins import create_indexed_df, union_all


def _count_rows_where(condition: str) -> Column:
    return expr(f"coalesce(sum(rows) FILTER (WHERE {condition}), 0)")


def profile_columns(tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Compute exact statistics on each column's raw strings. Ties for ``top_value`` resolve to the smallest value."""
    # Each distinct value is shuffled with its column label, so use an integer index and join the names back last.
    columns = [(source.name, column) for source in tables for column in source.columns]
    unpivoted_dfs = []
    for source, raw in tables.items():
        stack_args = ", ".join(
            f"{columns.index((source.name, column))}, {column}"
            for column in source.columns
        )
        unpivoted_dfs.append(
            raw.selectExpr(
                f"stack({len(source.columns)}, {stack_args}) AS (label, value)"
            )
        )
    stats = (
        union_all(unpivoted_dfs)
        .groupBy("label", "value")
        .agg(count("*").alias("rows"))
        .groupBy("label")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where("value IS NULL").alias("null_count"),
            _count_rows_where("value = ''").alias("empty_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
            expr(
                "(min(struct(-rows, value)) FILTER (WHERE value IS NOT NULL)).value AS top_value"
            ),
            expr("max(rows) FILTER (WHERE value IS NOT NULL) AS top_count"),
        )
    )
    all_columns = create_indexed_df(
        stats.sparkSession, columns, "label", "source_table", "column_name"
    )
    count_columns = [name for name in stats.columns if name.endswith("_count")]
    return (
        all_columns.join(stats, "label", "left").fillna(0, count_columns).drop("label")
    )


def profile_ingestion_lag(
    tables: Mapping[Source, DataFrame], late_after_days: int = 14
) -> DataFrame:
    """Summarize the lag in days between event date and load date, per source and load month.

    Quantiles are exact and derived from a histogram of whole-day lags, which avoids sorting each month's rows.
    """
    events = union_all(
        raw.selectExpr(
            f"'{source.name}' AS source_table",
            f"{DATE.sql(source.date_column)} AS own_date",
            "loaded_at",
        )
        for source, raw in tables.items()
    )
    load_date = to_date("loaded_at")
    window = Window.partitionBy("source_table", "load_month")
    dated_count = expr("sum(if(delay IS NULL, 0, rows))")

    def quantile(percent: int) -> Column:
        return expr(f"min(delay) FILTER (WHERE 100 * up_to_here >= {percent} * dated)")

    return (
        events.withColumns(
            {
                "load_month": month_of(load_date),
                "delay": datediff(load_date, "own_date"),
            }
        )
        .groupBy("source_table", "load_month", "delay")
        .agg(count("*").alias("rows"), F.max("loaded_at").alias("loaded_at"))
        .withColumns(
            {
                "up_to_here": dated_count.over(window.orderBy("delay")),
                "dated": dated_count.over(window),
            }
        )
        .groupBy("source_table", "load_month")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where("delay IS NULL").alias("undated_rows"),
            _count_rows_where(f"delay > {late_after_days}").alias("late_rows"),
            quantile(50).alias("median_delay_days"),
            quantile(99).alias("p99_delay_days"),
            F.max("delay").alias("max_delay_days"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
