"""Helpers for column naming and default values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return expr(column) if isinstance(column, str) else column


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace nulls with 0, such as those from an outer join or an empty sum."""
    return coalesce(column, lit(0))


def cast_money(column: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for all published totals."""
    return as_column(column).cast("decimal(38,2)")
