"""Staging: parse raw strings into typed columns without dropping rows or failing on malformed values."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from funnelwright.declarations import Source


def build_staging_exprs(source: Source) -> list[str]:
    """Build one SQL expression per source column that converts it to its declared type."""
    return [f"{field.type.sql(field.name)} AS {field.name}" for field in source.fields]


def stage(raw: DataFrame, source: Source, *extra_columns: str) -> DataFrame:
    """Select the source's columns converted to their declared types, followed by ``extra_columns``."""
    return raw.selectExpr(*build_staging_exprs(source), *extra_columns)


def find_unparseable_rows(raw: DataFrame, source: Source) -> DataFrame:
    """Return each raw row once per unparseable value that staging turns into null, identified by
    ``column_name``, ``expected_type`` and ``raw_value``."""
    parse_errors = [
        when(
            field.type.is_unreadable(field.name),
            struct(
                lit(field.name).alias("column_name"),
                lit(field.type.name).alias("expected_type"),
                col(field.name).alias("raw_value"),
            ),
        )
        for field in source.typed_fields
    ]
    malformed_rows = raw.filter(
        reduce(
            or_, [field.type.is_unreadable(field.name) for field in source.typed_fields]
        )
    )
    return malformed_rows.select("*", inline(array_compact(array(*parse_errors))))
