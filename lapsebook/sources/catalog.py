"""Registration of sources and models in the Spark catalog, with one namespace per layer.

Separate namespaces let a warehouse grant reporting tools access to the marts only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import StrEnum
from threading import Lock
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lapsebook.sources.files import HadoopFileSystem
from lapsebook.sources.schemas import Source
from lapsebook.sources.tables import is_path


class Layer(StrEnum):
    SOURCES = "sources"
    STAGING = "staging"
    INTERMEDIATE = "intermediate"
    MARTS = "marts"


Namespaces = Mapping[Layer, str | None]

DEFAULT_NAMESPACES: Namespaces = {layer: layer.value for layer in Layer}


class TableComments(NamedTuple):
    """Catalog comments for a table and its columns, in column order."""

    table: str
    columns: Mapping[str, str]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Catalog:
    """Publishes views and external tables. Neither is managed, so data files are never deleted."""

    def __init__(
        self, spark: SparkSession, folder: str, namespaces: Namespaces
    ) -> None:
        self._spark = spark
        self._folder = HadoopFileSystem(spark, folder).absolute(folder)
        self._namespaces = namespaces
        self._creating = Lock()

    def namespace(self, layer: Layer) -> str:
        """Return the layer's trimmed namespace, or the current database if none is configured."""
        return (
            self._namespaces.get(layer) or ""
        ).strip() or self._spark.catalog.currentDatabase()

    def name(self, layer: Layer, table: str) -> str:
        """Return the qualified name of a table in the given layer."""
        return f"{_quote_identifier(self.namespace(layer))}.{table}"

    def _create_namespace(self, layer: Layer) -> None:
        location = _quote_literal(f"{self._folder}/{layer}")
        namespace = _quote_identifier(self.namespace(layer))
        with self._creating:
            self._spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
            )

    def _make_way_for(self, table_type: str, layer: Layer, table: str) -> str:
        """Return a VIEW or EXTERNAL table's qualified name, dropping any entry of the other type."""
        self._create_namespace(layer)
        name = self.name(layer, table)
        catalog = self._spark.catalog
        existing_type = (
            catalog.getTable(name).tableType
            if catalog.tableExists(name)
            else table_type
        )
        if existing_type not in ("VIEW", "EXTERNAL"):
            raise ValueError(
                f"{name} is a table that owns its files, and will not be replaced"
            )
        if existing_type != table_type:
            self._spark.sql(
                f"DROP {'VIEW' if existing_type == 'VIEW' else 'TABLE'} {name}"
            )
        return name

    def publish_view(
        self,
        layer: Layer,
        view: str,
        select_exprs: Sequence[str],
        relation: str,
        comments: TableComments | None = None,
    ) -> str:
        """Create or replace a view and return its qualified name."""
        name = self._make_way_for("VIEW", layer, view)
        comment_clause = ""
        if comments:
            column_defs = (
                f"{column} COMMENT {_quote_literal(text)}"
                for column, text in comments.columns.items()
            )
            comment_clause = (
                f"({', '.join(column_defs)}) COMMENT {_quote_literal(comments.table)}"
            )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {name} {comment_clause}"
            f" AS SELECT {', '.join(select_exprs)} FROM {relation}"
        )
        return name

    def publish_table(
        self,
        layer: Layer,
        table: str,
        location: str,
        schema: StructType,
        comments: TableComments,
    ) -> None:
        """Create or update an external table, switching readers to ``location`` in one step."""
        name = self._make_way_for("EXTERNAL", layer, table)
        comment_clauses = {
            column: f"COMMENT {_quote_literal(text)}"
            for column, text in comments.columns.items()
        }
        if self._spark.catalog.tableExists(name):
            existing_comments = {
                f.name: f.metadata.get("comment")
                for f in self._spark.table(name).schema
            }
            changed_columns = (
                c
                for c, text in comments.columns.items()
                if existing_comments.get(c) != text
            )
            for alter_clause in (
                f"SET LOCATION {_quote_literal(location)}",
                f"SET TBLPROPERTIES (comment = {_quote_literal(comments.table)})",
                *(
                    f"ALTER COLUMN {column} {comment_clauses[column]}"
                    for column in changed_columns
                ),
            ):
                self._spark.sql(f"ALTER TABLE {name} {alter_clause}")
            self._spark.catalog.refreshTable(name)
        else:
            column_defs = (
                f"{f.name} {f.dataType.simpleString()} {comment_clauses[f.name]}"
                for f in schema
            )
            self._spark.sql(
                f"CREATE TABLE {name} ({', '.join(column_defs)}) USING parquet"
                f" COMMENT {_quote_literal(comments.table)} LOCATION {_quote_literal(location)}"
            )

    def register_source(self, source: Source, location: str) -> str:
        """Return a source's catalog name, registering a view if its location is a path."""
        if not is_path(location):
            return location
        quoted_path = _quote_identifier(
            HadoopFileSystem(self._spark, location).absolute(location)
        )
        return self.publish_view(
            Layer.SOURCES, source.name, source.raw_columns, f"parquet.{quoted_path}"
        )
