"""Loading CSV exports of the sources into raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import prevent_filter_pushdown, union_all
from lapsebook.session import run_concurrently
from lapsebook.sources.files import HadoopFileSystem
from lapsebook.sources.schemas import SOURCES, Source
from lapsebook.sources.scratch import materialize, create_scratch_folder
from lapsebook.sources.stored import StoredTable
from lapsebook.sources.tables import Locations, read_table

EXPORT_LINES = "export_lines"

# Every file starts with a header, and quotes inside quoted fields are escaped by doubling.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"'}

# Matches a comma and the next field. A quoted field runs to its closing quote or the end of line.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+[^,]*+|[^,]*+)'


def resolve_csv_path(spark: SparkSession, folder: str, source: Source) -> str:
    """Return the path of a source's ``<name>.csv`` if it exists, else its ``<name>`` folder."""
    file_path = f"{folder}/{source.name}.csv"
    return (
        file_path
        if HadoopFileSystem(spark, folder).exists(file_path)
        else f"{folder}/{source.name}"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``line``, skipping file headers and empty or space-only lines.

    Lines end with LF or CRLF. Spark's CSV reader is not used because it drops tab-only lines,
    treats a lone CR as a line ending and fails on very wide lines.
    """
    indexed_lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.expr(
            "IF(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line"
        ),
        F.expr(
            "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place"
        ),
    )
    lines = materialize(indexed_lines, "lines")
    headers = lines.groupBy("file_name").agg(F.min("place").alias("place"))
    first_block_lines = lines.filter("place IS NOT NULL").join(
        headers, "place", "left_anti"
    )
    return (
        lines.filter("place IS NULL")
        .unionByName(first_block_lines)
        .filter("trim(line) <> ''")
        .drop("place")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def read_csv(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read a source's fields as strings, setting ``rejected_line`` if the field count is wrong."""
    line, fields = F.col("line"), F.col("fields")
    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)),
        _unquote_field,
    )
    parsed_lines = read_lines(
        spark, resolve_csv_path(spark, folder, source)
    ).withColumn(
        "fields",
        F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ",")),
    )
    return prevent_filter_pushdown(parsed_lines, "fields").select(
        "file_name",
        *(
            F.nullif(F.get(fields, i), F.lit("")).alias(c)
            for i, c in enumerate(source.raw_columns)
        ),
        F.when(F.size(fields) != len(source.fields), line).alias("rejected_line"),
    )


class RawTables:
    """The three raw tables loaded from CSV files, plus a table of rejected lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.tables = {
            source: StoredTable(spark, f"{folder}/{source.name}") for source in SOURCES
        }
        self.rejects = StoredTable(spark, f"{folder}/rejected_lines")

    @property
    def locations(self) -> dict[str, str]:
        return {source.name: table.location for source, table in self.tables.items()}

    def load(self, csv_folder: str) -> None:
        """Overwrite all four tables with the contents of the CSV files."""
        parsed = {
            source: read_csv(self._spark, csv_folder, source) for source in SOURCES
        }
        writes = [
            (
                self.tables[source],
                lines.filter("rejected_line IS NULL").select(*source.raw_columns),
            )
            for source, lines in parsed.items()
        ]
        rejected = union_all(
            lines.filter("rejected_line IS NOT NULL").select(
                F.lit(source.name).alias("source_name"),
                "file_name",
                F.array(*source.raw_columns).alias("fields_read"),
                "rejected_line",
            )
            for source, lines in parsed.items()
        )
        writes.append((self.rejects, rejected))
        run_concurrently(self._spark, lambda write: write[0].replace(write[1]), writes)

    def contents(self) -> DataFrame:
        """Return one row per loaded or rejected line."""
        loaded = (
            table.read().select(
                F.lit(source.name).alias("source_name"),
                F.lit("loaded").alias("status"),
                F.array(*source.raw_columns).alias("field_values"),
            )
            for source, table in self.tables.items()
        )
        rejected = self.rejects.read().selectExpr(
            "source_name", "'rejected' AS status", "rejected_line"
        )
        return union_all([*loaded, rejected])


def write_csv_files(export_lines: DataFrame, folder: str) -> None:
    """Write a table of exported lines as CSV files, with one folder per source.

    The original file boundaries do not matter, so no shuffle is needed: each task writes its
    partition as one file and prepends a header to the first line.
    """
    partition_row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    line = F.col("line_text")
    records = export_lines.filter("line_no <> 1 AND trim(line_text) <> ''")

    def write_source(source: Source) -> None:
        header = F.lit(",".join(source.raw_columns) + "\r\n")
        text = F.when(partition_row_index == 0, F.concat(header, line)).otherwise(line)
        lines = records.filter(F.col("source_name") == source.name).select(
            text.alias("text")
        )
        lines.write.option("maxRecordsPerFile", 0).text(
            f"{folder}/{source.name}", lineSep="\r\n"
        )

    run_concurrently(export_lines.sparkSession, write_source, SOURCES)


def unpack_export(spark: SparkSession, data: Locations) -> str:
    """Write the ``export_lines`` table as CSV files in a scratch folder and return its path."""
    folder = create_scratch_folder(spark, "csv-export")
    write_csv_files(read_table(spark, data, EXPORT_LINES), folder)
    return folder


def load_seed_csv(spark: SparkSession, data: Locations) -> DataFrame:
    """Load a CSV export into raw tables and return the load status of each line."""
    raw_tables = RawTables(spark, create_scratch_folder(spark, "raw-tables"))
    raw_tables.load(unpack_export(spark, data))
    return raw_tables.contents()
