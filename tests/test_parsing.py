"""Test the parsing rules. All malformed values here are synthetic test data."""

from __future__ import annotations

import itertools
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from lapsebook.frames import create_literal_df
from lapsebook.functions.parsing import parse_as_type
from lapsebook.operators.staging import stage_source
from lapsebook.sources.schemas import PAYMENTS
from tests.support import session_conf

UNPARSEABLE_VALUES = [
    "",
    " ",
    "n/a",
    "8h",
    "$19.5",
    "19,5",
    "NaN",
    "inf",
    "8\n",
    "\t8",
    "1_0",
    "٨",
]

CASES = {
    "smallint": {
        **{
            " 8 ": 8,
            "+8": 8,
            "8.0": 8,
            "7.5": 8,
            "-7.5": -8,
            "7.49": 7,
            "1e1": 10,
            "012": 12,
        },
        **{
            "32767.4": 32767,
            "32767.5": None,
            "-32768": -32768,
            "70000": None,
            "8d": None,
        },
    },
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "guest": None,
    },
    "decimal(10,2)": {
        "18.985": Decimal("18.99"),
        "0.00499999999999999999999999999999999999999999": Decimal(0),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "0e50": Decimal(0),
        "1e-99999999999": Decimal(0),
        "1e2147483647": None,
        "9" * 3000: None,
    },
    "timestamp_ntz": {
        "2026-01-09 18:04:51.270": datetime(2026, 1, 9, 18, 4, 51, 270000),
        " 2026-01-09T18:04:51.000001 ": datetime(2026, 1, 9, 18, 4, 51, 1),
        "2024-02-29": datetime(2024, 2, 29),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(
            ["2026", "2026-01", "2026-1-9", "2026-02-30", "0000-01-01", "2026-13-01"]
        ),
        **dict.fromkeys(
            f"2026-01-09 {time}" for time in ("24:00:00", "23:60:00", "23:59:60")
        ),
        **dict.fromkeys(
            f"2026-01-09 18:04{suffix}"
            for suffix in ("", ":51Z", ":51.", ":51.1234567")
        ),
        **dict.fromkeys(
            ["2026-01-09T", "2026-01-09  18:04:51", "2026-01-09\n", "today"]
        ),
    },
}


def parse_values(spark, raw_values, sql_type) -> dict:
    df = create_literal_df(
        spark, ({"text": text} for text in raw_values), "text string"
    )
    return dict(
        df.selectExpr("text", parse_as_type("text", "string", sql_type)).collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", CASES)
def test_strings_parse_to_expected_value_or_null(spark, sql_type, ansi):
    expected = {**CASES[sql_type], **dict.fromkeys([None, *UNPARSEABLE_VALUES])}
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_values(spark, expected, sql_type) == expected


def test_parsing_matches_python_decimal_for_short_number_like_strings(spark):
    def parse_with_python(text: str) -> Decimal | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        value = Decimal(text)
        return (
            value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(value) < 10**8
            else None
        )

    raw_values = ["".join(chars) for chars in itertools.product("05.e+- ", repeat=5)]
    assert parse_values(spark, raw_values, "decimal(10,2)") == {
        text: parse_with_python(text) for text in raw_values
    }


def test_staging_accepts_typed_columns_and_string_ids(spark):
    raw_df = spark.sql(
        "SELECT ' 7 ' AS payment_id, 3 AS student_id, DATE '2026-01-09' AS payment_ts,"
        " 7.5D AS hours, 18.985 AS price_per_hour_usd, 'unused' AS note"
    )
    assert tuple(stage_source(raw_df, PAYMENTS).first()) == (
        7,
        3,
        datetime(2026, 1, 9),
        8,
        Decimal("18.99"),
    )
