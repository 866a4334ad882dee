"""Resolve source names to Parquet paths or catalog tables, and read them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import union_all
from lapsebook.session import run_concurrently
from lapsebook.sources.files import HadoopFileSystem
from lapsebook.sources.schemas import SOURCES, Source

# A folder containing <table name>.parquet, or a map of source name to Parquet path or catalog table.
Locations = str | Mapping[str, str]


class Sources(NamedTuple):
    """One DataFrame per source: either the raw tables or their change feeds."""

    students: DataFrame
    payments: DataFrame
    lessons: DataFrame

    def items(self) -> Iterator[tuple[Source, DataFrame]]:
        return zip(SOURCES, self)


def resolve_location(locations: Locations, name: str) -> str:
    """Return the path or catalog identifier of a named table."""
    if isinstance(locations, Mapping):
        return locations[name]
    return f"{locations}/{name}.parquet"


def is_path(location: str) -> bool:
    """Return whether the location is a path (contains a slash) rather than a catalog table."""
    return "/" in location


def has_table(spark: SparkSession, locations: Locations, name: str) -> bool:
    """Return whether an optional table exists."""
    if isinstance(locations, Mapping) and name not in locations:
        return False
    location = resolve_location(locations, name)
    exists = (
        HadoopFileSystem(spark, location).exists
        if is_path(location)
        else spark.catalog.tableExists
    )
    return exists(location)


def read_table(spark: SparkSession, locations: Locations, name: str) -> DataFrame:
    """Read a named table with all its columns."""
    location = resolve_location(locations, name)
    return spark.read.parquet(location) if is_path(location) else spark.table(location)


def read_source(spark: SparkSession, locations: Locations, source: Source) -> DataFrame:
    """Read a source's declared columns; any others are pruned from the scan."""
    return read_table(spark, locations, source.name).select(*source.raw_columns)


def read_sources(spark: SparkSession, locations: Locations) -> Sources:
    """Read the three raw sources."""
    return Sources(
        *run_concurrently(spark, partial(read_source, spark, locations), SOURCES)
    )


def read_feeds(spark: SparkSession, locations: Locations) -> Sources:
    """Read the change feeds of the three sources."""
    feeds = (source.feed for source in SOURCES)
    return Sources(
        *run_concurrently(spark, partial(read_table, spark, locations), feeds)
    )


def compute_files_fingerprint(
    spark: SparkSession, locations: Locations, tables: Mapping[str, DataFrame]
) -> str:
    """Return a fingerprint that changes when a table moves or a file is added, removed or rewritten.

    Changes to a table without files, such as a database table, cannot be detected, so the
    fingerprint is then random and never matches.
    """
    hash_dfs = []
    for name, df in tables.items():
        location = resolve_location(locations, name)
        paths = (
            [location]
            if is_path(location)
            else [unquote(uri) for uri in df.inputFiles()]
        )
        if not paths:
            return uuid.uuid4().hex
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        file_hash = F.xxhash64(F.lit(name), "path", "length", "modificationTime")
        hash_dfs.append(files.select(file_hash.cast("decimal(20,0)").alias("mark")))
    return str(union_all(hash_dfs).agg(F.sum("mark")).first()[0])
