"""Expressions for parsing raw strings into typed values.

Malformed input becomes null and never fails a job. The parsers return Spark SQL strings, so the
same expression works in a DataFrame and a catalog view. Spark's casts alone are too lenient (they
accept a bare year as a timestamp), so input is validated against a regex first.
"""

from __future__ import annotations

# These only validate the format. The casts reject a lone sign or point, February 30 and hour 24.
_NUMBER_PATTERN = r"[+-]?+\d*+\.?+\d*+"
_EXPONENT_PATTERN = r"[eE][+-]?\d++"
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6}+)?"


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'^ *+{pattern} *+\z'"


def parse_decimal(expr: str, sql_type: str) -> str:
    """Parse a number, rounding half away from zero to the type's scale. Overflow yields null."""
    decimal_cast = f"try_cast({expr} AS {sql_type})"
    # An extreme exponent makes the decimal cast throw, so check the magnitude first.
    magnitude = f"abs(try_cast({expr} AS double))"
    return (
        f"CASE WHEN {_full_match_sql(expr, _NUMBER_PATTERN)} THEN {decimal_cast}"
        f" WHEN {_full_match_sql(expr, _NUMBER_PATTERN + _EXPONENT_PATTERN)} THEN"
        f" CASE WHEN {magnitude} < 1e-38 THEN CAST(0 AS {sql_type})"
        f" WHEN {magnitude} < 1e38 THEN {decimal_cast} END END"
    )


def parse_integer(expr: str, sql_type: str) -> str:
    """Parse a number and round it to an integer type, so '7.5' becomes 8 and '1e1' becomes 10."""
    return f"try_cast({parse_decimal(expr, 'decimal(19,0)')} AS {sql_type})"


def parse_timestamp(expr: str) -> str:
    """Parse an ISO date with an optional time of day as ``timestamp_ntz``."""
    is_valid_format = _full_match_sql(expr, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?")
    return f"CASE WHEN {is_valid_format} THEN try_cast({expr} AS timestamp_ntz) END"


def parse_as_type(column: str, source_type: str, sql_type: str) -> str:
    """Parse a column of any type as ``sql_type``, or return it unchanged if the types match."""
    if source_type == sql_type:
        return column
    expr = column if source_type == "string" else f"CAST({column} AS string)"
    if sql_type == "string":
        return expr
    if sql_type == "timestamp_ntz":
        return parse_timestamp(expr)
    if sql_type.startswith("decimal"):
        return parse_decimal(expr, sql_type)
    return parse_integer(expr, sql_type)
