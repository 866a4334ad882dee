"""Ad hoc SQL queries over the raw sources, without building any models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import union_all
from lapsebook.sources.csv_files import CSV_OPTIONS, resolve_csv_path
from lapsebook.sources.schemas import SOURCES
from lapsebook.sources.tables import Locations, Sources, read_sources

# Pre-aggregate per student so that a pooled account is reduced to one row before the joins.
ACTIVITY_BY_COUNTRY_SQL = """
SELECT country_code,
       count(*) AS n_students,
       count(paid.n) AS n_paying_students,
       CAST(coalesce(sum(paid.n), 0) AS bigint) AS n_payments,
       CAST(coalesce(sum(booked.n), 0) AS bigint) AS n_lessons
FROM raw_students
LEFT JOIN (SELECT student_id, count(*) AS n FROM raw_payments GROUP BY student_id) AS paid
    USING (student_id)
LEFT JOIN (SELECT student_id, count(*) AS n FROM raw_lessons GROUP BY student_id) AS booked
    USING (student_id)
GROUP BY country_code
"""


def infer_csv_sources(spark: SparkSession, folder: str) -> Sources:
    """Read the sources directly from CSV files using schema inference."""
    reader = spark.read.options(**CSV_OPTIONS, inferSchema=True)
    return Sources(
        *(reader.csv(resolve_csv_path(spark, folder, source)) for source in SOURCES)
    )


def answer(sources: Sources, question: str) -> DataFrame:
    """Register the sources as temporary views under their table names and run a SQL query."""
    for source, raw_df in sources.items():
        raw_df.createOrReplaceTempView(source.name)
    return sources.students.sparkSession.sql(question)


def adhoc_sql(
    spark: SparkSession, data: Locations, question: str = ACTIVITY_BY_COUNTRY_SQL
) -> DataFrame:
    """Run a SQL query over the raw tables. Defaults to activity by country."""
    return answer(read_sources(spark, data), question)


def source_records(spark: SparkSession, data: Locations) -> DataFrame:
    """Return all records from the configured sources, with declared fields cast to strings."""
    return union_all(
        raw_df.select(
            F.lit(source.name).alias("source_name"),
            F.array(*(F.col(name).cast("string") for name in raw_df.columns)).alias(
                "field_values"
            ),
        )
        for source, raw_df in read_sources(spark, data).items()
    )
