"""Data dictionary for the published models: each column's description, checks and null count."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame

from lapsebook.frames import create_literal_df
from lapsebook.jobs.warehouse import PUBLISHED_LAYERS, Warehouse
from lapsebook.quality.checks import CHECKS
from lapsebook.session import run_concurrently

DICTIONARY_SCHEMA = (
    "model string, column_name string, column_position int, n_rows bigint, n_null bigint,"
    " check_names array<string>, model_comment string, column_comment string"
)


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Return one row per published model and column in the catalog, scanning each model once."""
    spark = warehouse.spark

    def describe_model(model: str) -> list[dict]:
        table_name = warehouse.catalog.name(PUBLISHED_LAYERS[model], model)
        df = spark.table(table_name)
        comment = spark.catalog.getTable(table_name).description
        n_rows, *non_null_counts = df.selectExpr(
            *(f"count({c})" for c in ["*", *df.columns])
        ).first()
        column_checks = sorted(
            (c.name, c.column) for c in CHECKS if c.model == model and c.column
        )
        return [
            {
                "model": model,
                "column_name": field.name,
                "column_position": position,
                "n_rows": n_rows,
                "n_null": n_rows - n_non_null,
                "check_names": [
                    check for check, column in column_checks if column == field.name
                ],
                "model_comment": comment,
                "column_comment": field.metadata.get("comment"),
            }
            for position, (field, n_non_null) in enumerate(
                zip(df.schema, non_null_counts), start=1
            )
        ]

    descriptions = run_concurrently(spark, describe_model, PUBLISHED_LAYERS)
    return create_literal_df(
        spark, chain.from_iterable(descriptions), DICTIONARY_SCHEMA
    )
