"""Input tables for tests. All values are synthetic, including the malformed text."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from funnelwright.declarations import (
    ACCEPTED_CHANNELS,
    CAMPAIGN_PLAN,
    CSV_LINES,
    SIGNUP_CHANGES,
    SOURCES,
    InputTable,
    Source,
)
from funnelwright.operators.staging import stage

LOADED_AT = datetime(2024, 6, 1)

EDGE_CASE_DATES = [
    None,
    "",
    "2024",
    "2025-02-29",
    "2025-3-9",
    "07/14/2025",
    " 2024-03-04",
    "2024-03-04\n",
    "0000-01-01",
]
EXTREME_DATES = ["0001-01-01", "1582-10-10", "1970-01-01", "2099-12-31", "9999-12-26"]
EDGE_CASE_FLAGS = [None, None, "", "TRUE", " true ", "yes", "1", "true\n"]
EDGE_CASE_COUNTS = [
    None,
    "",
    "3.5",
    " 4",
    "+4",
    "007",
    "-1",
    "-0",
    "2147483647",
    "2147483648",
    "٣",
    "5000",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "$1,250.40",
    "1.2e3",
    "NaN",
    "5.",
    ".5",
    "10.005",
    "-10.005",
    "0",
    "9999999999.995",
    "-900",
]
EDGE_CASE_CHANNELS = [
    None,
    "",
    "podcast",
    "Paid_Search",
    "organic ",
    "référence",
    "tag?" + "x" * 1800,
]
STATES = ["NY", "NY", "NY", "CA", "CA", "TX", "ny", " CA", "ＴＸ", "😀", "", None]
CAMPAIGNS = [
    "brand",
    "brand",
    "brand",
    'say "hi", twice',
    "été",
    "video",
    "",
    "unplanned",
    None,
]
# Dates near the boundaries of weeks, months, deliveries and the reporting period.
BOUNDARY_DATES = [
    "2024-01-01",
    "2024-03-01",
    "2024-12-31",
    "2025-07-03",
    "2025-10-12",
    "2025-12-28",
]


def make_arrow_table(table: InputTable, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Omitted columns are null, but ``loaded_at`` has a default."""
    return pa.Table.from_pylist(
        [{"loaded_at": LOADED_AT, **row} for row in rows], to_arrow_schema(table.schema)
    )


def raw(spark: SparkSession, table: InputTable, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def staged(spark: SparkSession, source: Source, rows: Iterable[Mapping]) -> DataFrame:
    return stage(raw(spark, source, rows), source)


def write_tables(directory: Path, **rows: Iterable[Mapping]) -> str:
    """Write every input table as Parquet. A table is empty unless rows are passed under its name."""
    directory.mkdir(parents=True, exist_ok=True)
    for table in (*SOURCES, CAMPAIGN_PLAN, SIGNUP_CHANGES, CSV_LINES):
        pq.write_table(
            make_arrow_table(table, rows.pop(table.name, [])),
            directory / f"{table.name}.parquet",
        )
    assert not rows, f"Unknown tables {list(rows)}"
    return str(directory)


class EdgeCaseGenerator:
    """Generates small tables with many nulls, malformed values, duplicates, ties, orphan records and hot keys."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        signups, sessions, contacts, spend = (
            self._with_copies([make_row() for _ in range(count)])
            for make_row, count in (
                (self.signup, 400),
                (self.session, 6000),
                (self.contact, 500),
                (self.spend, 500),
            )
        )
        rows_by_source = dict(
            zip(SOURCES, (signups, sessions, contacts, spend), strict=True)
        )
        return {source.name: rows for source, rows in rows_by_source.items()} | {
            CAMPAIGN_PLAN.name: self.plan(),
            SIGNUP_CHANGES.name: self._with_copies(
                [self.change(change_id) for change_id in range(500)]
            ),
            CSV_LINES.name: self.csv_lines(rows_by_source),
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def _mostly(self, default: object, edge_cases: list) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.12 else default
        )

    def _id(self, prefix: str, cardinality: int, hot_share: float = 0.0) -> str | None:
        number = (
            0
            if self.random.random() < hot_share
            else self.random.randrange(cardinality)
        )
        valid_id = f"{prefix}{number}"
        return self._mostly(
            valid_id, [None, None, None, "", valid_id.upper(), valid_id + " "]
        )

    def _flag(self) -> str | None:
        return self._mostly(
            self.random.choice(["true", "true", "false"]), EDGE_CASE_FLAGS
        )

    def _channel(self) -> str | None:
        return self._mostly(self.random.choice(ACCEPTED_CHANNELS), EDGE_CASE_CHANNELS)

    def _dated(self, date_column: str) -> dict:
        day = date.fromisoformat(self.random.choice(BOUNDARY_DATES)) + timedelta(
            days=round(self.random.gauss(0, 12))
        )
        delay = timedelta(
            days=self.random.choice([-3, 0, 1, 1, 14, 15, 21, 90]),
            hours=self.random.choice([0, 0, 20]),
        )
        loaded_at = datetime.combine(day, datetime.min.time()) + delay
        return {
            date_column: self._mostly(day.isoformat(), EDGE_CASE_DATES + EXTREME_DATES),
            "loaded_at": self.random.choice(
                [loaded_at] * 4 + [datetime(2025, 11, 1), datetime(2026, 6, 1)]
            ),
        }

    def signup(self) -> dict:
        return self._dated("signup_date") | {
            "therapist_id": self._id("t", 300),
            "referral_source": self._channel(),
            "state": self.random.choice(STATES),
            "insurance_accepted": self._flag(),
            "active_6m": self._flag(),
        }

    def session(self) -> dict:
        return self._dated("session_date") | {
            "session_id": self._id("s", 2000, hot_share=0.35),
            "therapist_id": self._id("t", 330, hot_share=0.6),
            "channel": self._channel(),
            "page_views": self._mostly(
                str(self.random.randrange(13)), EDGE_CASE_COUNTS
            ),
        }

    def contact(self) -> dict:
        return self._dated("request_date") | {
            "request_id": self._id("r", 600),
            "therapist_id": self._id("t", 330, hot_share=0.35),
            "session_id": self._id("s", 2200, hot_share=0.01),
            "converted": self._flag(),
        }

    def spend(self) -> dict:
        amount = self.random.choice([100, 100, round(self.random.uniform(50, 150), 3)])
        return self._dated("spend_date") | {
            "spend_id": self._id("p", 600),
            "channel": self._mostly(self._channel(), ["billboard"]),
            "spend_usd": self._mostly(str(amount), EDGE_CASE_AMOUNTS),
            "campaign": self.random.choice(CAMPAIGNS),
        }

    def plan(self) -> list[dict]:
        plans = [
            ("brand", "paid_search", None, None, Decimal("100.00")),
            ('say "hi", twice', "social", date(2023, 6, 5), date(2024, 3, 4), None),
            ("été", "organic", date(2025, 6, 30), date(2026, 6, 1), Decimal("0.00")),
            ("video", "partner", date(2025, 1, 6), date(2024, 12, 30), Decimal("7.50")),
            (
                "",
                "referral",
                date(2024, 12, 30),
                date(2024, 12, 30),
                Decimal("9999999999.99"),
            ),
            ("never billed", "podcast", None, date(2024, 1, 15), Decimal("12.34")),
        ]
        return [
            dict(zip(CAMPAIGN_PLAN.schema.names, plan, strict=True)) for plan in plans
        ]

    def change(self, change_id: int) -> dict:
        changed_at = datetime(2026, 1, 1) + timedelta(
            hours=self.random.randrange(0, 600, 3)
        )
        baseline = {
            "signup_date": "2024-03-01",
            "state": self.random.choice(["NY", None]),
            "active_6m": self._flag(),
        }
        is_deleted = self.random.random() < 0.25
        return self.random.choice([self.signup(), baseline, baseline, {}]) | {
            "change_id": change_id,
            "therapist_id": self._id("t", 350, hot_share=0.35) or "",
            "changed_at": changed_at,
            "is_deleted": is_deleted,
            "loaded_at": changed_at + timedelta(days=self.random.choice([0, 0, 30])),
        }

    def csv_lines(self, rows_by_source: Mapping[Source, list[dict]]) -> list[dict]:
        files = {
            "notes.txt": ["a,b", "1,2"],
            "elsewhere/x.csv": [",".join(SOURCES[0].columns), "a,b,c,d,e,f"],
        }
        for source, rows in rows_by_source.items():
            columns = source.columns
            shuffled = self.random.sample(
                [*source.columns, "notes"], len(source.columns) + 1
            )
            files |= {
                f"{source.name}/plain.csv": self._export(columns, rows),
                f"{source.name}/2025/a b+c%20.csv": self._export(
                    shuffled, rows, quote_all=True
                ),
                f"{source.name}/windows.csv": self._export(
                    shuffled, rows, start="\N{BOM}", end="\r"
                ),
                f"{source.name}/misnamed.csv": self._export(["id", *columns[1:]], rows),
                f"{source.name}/doubled.csv": self._export(
                    [*columns, columns[0]], rows
                ),
                f"{source.name}/broken-header.csv": self._export(
                    columns, rows, start='"'
                ),
                f"{source.name}/headless.csv": [None, *self._export(columns, rows)],
                f"{source.name}/_header-only.csv": [",".join(columns)],
            }
        return [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in files.items()
            for line_no, text in enumerate(lines, 1)
            if text is not None
        ]

    def _export(
        self,
        columns: list[str],
        rows: list[dict],
        quote_all: bool = False,
        start: str = "",
        end: str = "",
    ) -> list[str]:
        def format_field(value: str | None) -> str:
            text = (value or "").replace("\n", "\r")
            return (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set('",')
                else text
            )

        lines = [start + ",".join(map(format_field, columns))]
        for row in self.random.sample(rows, 60):
            line = ",".join(format_field(row.get(column)) for column in columns)
            lines.append(
                self._mostly(
                    line,
                    [
                        "",
                        " ",
                        line + ",",
                        line.partition(",")[2],
                        '"' + line,
                        line + 'a"b',
                    ],
                )
            )
        return [line + end for line in lines]
