"""Input table declarations: columns, parsing rules and data quality tests."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from funnelwright.functions.parsing import AMOUNT, COUNT, DATE, FLAG, TEXT, TextType

# Valid marketing channels for therapist acquisition.
ACCEPTED_CHANNELS = ("paid_search", "organic", "referral", "partner", "social")


@dataclass(frozen=True)
class Unique:
    """Checks that a column has no duplicate values. Nulls are checked separately by ``NotNull``."""

    name: ClassVar[str] = "unique"


@dataclass(frozen=True)
class NotNull:
    """Checks that a column has no nulls. Empty and unparseable strings count as non-null."""

    name: ClassVar[str] = "not_null"


@dataclass(frozen=True)
class AcceptedValues:
    """Checks that every value is in ``values``."""

    name: ClassVar[str] = "accepted_values"
    values: tuple[str, ...]


@dataclass(frozen=True)
class Relationship:
    """Checks referential integrity: every value must match an id in ``parent``."""

    name: ClassVar[str] = "relationships"
    parent: "Source"


DataTest = Unique | NotNull | AcceptedValues | Relationship


@dataclass(frozen=True)
class Field:
    name: str
    type: TextType = TEXT
    tests: tuple[DataTest, ...] = ()


@dataclass(frozen=True)
class Source:
    """A raw table of strings, keyed by its first field. The loader adds the ingestion timestamp ``loaded_at``."""

    name: str
    staged_name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def value_columns(self) -> list[str]:
        return self.columns[1:]

    @property
    def date_column(self) -> str:
        return next(field.name for field in self.fields if field.type is DATE)

    @property
    def typed_fields(self) -> list[Field]:
        return [field for field in self.fields if field.type is not TEXT]

    @property
    def schema(self) -> StructType:
        string_fields = [StructField(column, StringType()) for column in self.columns]
        return StructType(
            [*string_fields, StructField("loaded_at", TimestampNTZType())]
        )


@dataclass(frozen=True)
class SupportingTable:
    """An input table that arrives from an upstream system with its own typed schema."""

    name: str
    schema: StructType


InputTable = Source | SupportingTable

SIGNUPS = Source(
    "therapist_signups",
    "stg_signups",
    (
        Field("therapist_id", tests=(Unique(), NotNull())),
        Field("signup_date", DATE),
        Field("referral_source", tests=(NotNull(), AcceptedValues(ACCEPTED_CHANNELS))),
        Field("state"),
        Field("insurance_accepted", FLAG, tests=(NotNull(),)),
        Field("active_6m", FLAG),
    ),
)

SESSIONS = Source(
    "directory_sessions",
    "stg_sessions",
    (
        Field("session_id", tests=(Unique(), NotNull())),
        Field("therapist_id", tests=(NotNull(), Relationship(SIGNUPS))),
        Field("session_date", DATE),
        Field("channel"),
        Field("page_views", COUNT),
    ),
)

CONTACTS = Source(
    "contact_requests",
    "stg_contacts",
    (
        Field("request_id", tests=(Unique(), NotNull())),
        Field("therapist_id"),
        Field("session_id"),
        Field("request_date", DATE),
        Field("converted", FLAG),
    ),
)

SPEND = Source(
    "marketing_spend",
    "stg_spend",
    (
        Field("spend_id", tests=(Unique(), NotNull())),
        Field("channel"),
        Field("spend_date", DATE),
        Field("spend_usd", AMOUNT, tests=(NotNull(),)),
        Field("campaign"),
    ),
)

SOURCES = (SIGNUPS, SESSIONS, CONTACTS, SPEND)

# One row per campaign, with its scheduled first and last week (null if unbounded) and weekly budget.
CAMPAIGN_PLAN = SupportingTable(
    "campaign_plan",
    StructType(
        [
            StructField("campaign", StringType()),
            StructField("channel", StringType()),
            StructField("first_week", DateType()),
            StructField("last_week", DateType()),
            StructField("weekly_budget_usd", DecimalType(12, 2)),
        ]
    ),
)

# Change data capture (CDC) feed for signups. Each event carries the full raw row after the change.
SIGNUP_CHANGES = SupportingTable(
    "signup_changes",
    StructType(
        [
            StructField("change_id", LongType()),
            StructField("changed_at", TimestampNTZType()),
            StructField("is_deleted", BooleanType()),
            *SIGNUPS.schema,
        ]
    ),
)

# CSV exports stored as one row per line. Line 1 of each file is the header.
CSV_LINES = SupportingTable(
    "csv_lines",
    StructType(
        [
            StructField("file_name", StringType()),
            StructField("line_no", LongType()),
            StructField("line_text", StringType()),
        ]
    ),
)
