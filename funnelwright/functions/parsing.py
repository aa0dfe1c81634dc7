"""Strict parsers for raw string columns.

Spark's built-in casts are lenient: they trim whitespace and accept ``2024`` as a date and ``yes`` as true.
These parsers return null unless the string matches the declared format exactly, so a malformed export
is quarantined instead of producing plausible numbers. The rules are SQL strings so that catalog views
and DataFrames can share one definition.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class TextType:
    """A string-encoded data type and the SQL template that parses it, with ``$text`` as the column placeholder."""

    name: str
    rule: str

    def sql(self, column_name: str) -> str:
        return self.rule.replace("$text", f"`{column_name}`")

    def parse(self, column_name: str) -> Column:
        return expr(self.sql(column_name))

    def is_unreadable(self, column_name: str) -> Column:
        """Flag non-null values that fail to parse. Nulls count as missing rather than malformed."""
        return expr(f"`{column_name}` IS NOT NULL AND {self.sql(column_name)} IS NULL")


def _cast_if_matches(pattern: str, sql_type: str) -> str:
    # Anchor with \z because $ would also accept a trailing newline.
    return rf"CASE WHEN $text RLIKE r'\A{pattern}\z' THEN try_cast($text AS {sql_type}) END"


TEXT = TextType("text", "$text")
FLAG = TextType("flag", "CASE $text WHEN 'true' THEN true WHEN 'false' THEN false END")
DATE = TextType("date", _cast_if_matches(r"(?!0000)\d\d\d\d-\d\d-\d\d", "date"))
COUNT = TextType("count", _cast_if_matches(r"-?\d+", "int"))
AMOUNT = TextType("amount", _cast_if_matches(r"-?\d+(\.\d+)?", "decimal(12,2)"))
