"""Column-level profiling, for assessing source data before any model is built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsebook.frames import create_literal_df, union_all
from lapsebook.operators.skew import large_groups, repartition_by_keys
from lapsebook.operators.staging import staging_expressions
from lapsebook.session import run_concurrently
from lapsebook.sources.schemas import ID_TYPE, Field, Source
from lapsebook.sources.scratch import materialize, scratch_scope
from lapsebook.sources.tables import Locations, read_sources

PROFILE_SCHEMA = (
    "source_name string, column_name string, n_rows bigint, n_null bigint, n_unreadable bigint,"
    " n_distinct bigint, max_length bigint"
)

# Values in more than about this many rows are deduplicated before the shuffle to avoid skew.
COMMON_VALUE_ROWS = 50_000


def get_distinct_values(rows: DataFrame, column: str, n_values: int) -> DataFrame:
    """Deduplicate a column of about ``n_values`` non-null values in bounded tasks; drop nulls."""
    values = rows.select(column).dropna()
    if n_values <= COMMON_VALUE_ROWS:
        return values.distinct()
    skewed_values = large_groups(values, [column], COMMON_VALUE_ROWS)
    if skewed_values is not None:
        values = values.join(skewed_values, column, "left_anti").union(skewed_values)
    return repartition_by_keys(values, n_values, column).distinct()


@scratch_scope()
def profile(source: Source, raw: DataFrame) -> DataFrame:
    """Profile each column in one source scan. Distinct counts are exact and use staged values."""
    spark = raw.sparkSession
    measures = raw.selectExpr(
        *(
            f"length(CAST({column} AS string)) AS {column}_length"
            for column in source.raw_columns
        ),
        *(
            f"{expr} AS {field.raw}_value"
            for field, expr in staging_expressions(raw, source).items()
        ),
    )
    materialized = materialize(measures, "measured")
    agg_exprs = (
        f"struct(count(*), count({name}_length), count({name}_value), max({name}_length)) AS {name}"
        for name in source.raw_columns
    )
    summary = materialized.selectExpr(*agg_exprs).first()

    def profile_column(field: Field) -> dict:
        n_rows, n_non_null, n_parsed, max_length = summary[field.raw]
        return {
            "source_name": source.name,
            "column_name": field.raw,
            "n_rows": n_rows,
            "n_null": n_rows - n_non_null,
            "n_unreadable": n_non_null - n_parsed,
            "n_distinct": get_distinct_values(
                materialized, f"{field.raw}_value", n_parsed
            ).count(),
            "max_length": None if field.sql_type == ID_TYPE else max_length,
        }

    return create_literal_df(
        spark, run_concurrently(spark, profile_column, source.fields), PROFILE_SCHEMA
    )


def source_profile(spark: SparkSession, data: Locations) -> DataFrame:
    """Return null, unparseable and distinct counts and maximum string length per source column."""
    sources = read_sources(spark, data).items()
    return union_all(run_concurrently(spark, lambda item: profile(*item), sources))
