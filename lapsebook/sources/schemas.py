"""Raw and staging schemas for the three sources."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

ID_TYPE = "bigint"
LABEL_TYPE = "string"
TIMESTAMP_TYPE = "timestamp_ntz"

# CDC metadata columns that precede the record's own columns in a change feed.
CHANGE_SCHEMA = "change_id bigint, received_at timestamp_ntz, is_deleted boolean"


class Field(NamedTuple):
    """A source column with its staging name and type."""

    raw: str
    staged: str
    sql_type: str


@dataclass(frozen=True)
class Source:
    """A source table, its staging model and its change feed. The first field is the primary key."""

    name: str
    staging_model: str
    feed: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].raw

    @property
    def time_field(self) -> Field:
        return next(field for field in self.fields if field.sql_type == TIMESTAMP_TYPE)

    @property
    def raw_columns(self) -> list[str]:
        return [field.raw for field in self.fields]

    @property
    def staged_columns(self) -> list[str]:
        return [field.staged for field in self.fields]

    @property
    def raw_schema(self) -> str:
        """The ingestion schema: IDs are typed and all other columns are strings."""
        return ", ".join(
            f"{field.raw} {ID_TYPE if field.sql_type == ID_TYPE else 'string'}"
            for field in self.fields
        )

    @property
    def staged_schema(self) -> str:
        return ", ".join(f"{field.staged} {field.sql_type}" for field in self.fields)

    @property
    def feed_schema(self) -> str:
        return f"{CHANGE_SCHEMA}, {self.raw_schema}"


STUDENTS = Source(
    name="raw_students",
    staging_model="stg_students",
    feed="student_feed",
    fields=(
        Field("student_id", "student_id", ID_TYPE),
        Field("join_ts", "joined_at", TIMESTAMP_TYPE),
        Field("country_code", "country_code", LABEL_TYPE),
        Field("acquisition_channel", "acquisition_channel", LABEL_TYPE),
        Field("persona", "persona", LABEL_TYPE),
        Field("first_subject", "first_subject", LABEL_TYPE),
    ),
)

PAYMENTS = Source(
    name="raw_payments",
    staging_model="stg_payments",
    feed="payment_feed",
    fields=(
        Field("payment_id", "payment_id", ID_TYPE),
        Field("student_id", "student_id", ID_TYPE),
        Field("payment_ts", "payment_at", TIMESTAMP_TYPE),
        Field("hours", "plan_hours", "smallint"),
        Field("price_per_hour_usd", "price_per_hour_usd", "decimal(10,2)"),
    ),
)

LESSONS = Source(
    name="raw_lessons",
    staging_model="stg_lessons",
    feed="lesson_feed",
    fields=(
        Field("lesson_id", "lesson_id", ID_TYPE),
        Field("student_id", "student_id", ID_TYPE),
        Field("booking_ts", "booked_at", TIMESTAMP_TYPE),
        Field("hours_booked", "hours_booked", "decimal(10,2)"),
    ),
)

SOURCES = (STUDENTS, PAYMENTS, LESSONS)

STUDENT_LABEL_COLUMNS = tuple(
    field.staged for field in STUDENTS.fields if field.sql_type == LABEL_TYPE
)
