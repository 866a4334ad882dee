"""The models as a DAG of tables, each built from its materialized upstream tables.

``Models`` composes one plan directly from the sources, which suits a single query. Jobs that
write or check every model use this DAG instead, so that no step is computed twice.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from lapsebook.operators.assignment import lesson_cycles
from lapsebook.operators.curves import (
    join_segment_values,
    explode_curves_by_day,
    collect_curves_by_segment,
    build_segment_curves,
)
from lapsebook.operators.cycles import payment_cycles
from lapsebook.operators.mart import MART_COLUMNS, attach_students, daily_positions
from lapsebook.operators.progress import daily_progress, repartition_by_start_date
from lapsebook.operators.staging import stage_source
from lapsebook.operators.usage import build_usage_from_assignments
from lapsebook.settings import Settings
from lapsebook.sources.catalog import Layer
from lapsebook.sources.schemas import LESSONS, PAYMENTS, STUDENTS
from lapsebook.sources.scratch import materialize
from lapsebook.sources.tables import Sources

STAGED_STUDENTS = STUDENTS.staging_model
STAGED_PAYMENTS = PAYMENTS.staging_model
STAGED_LESSONS = LESSONS.staging_model
PAYMENT_CYCLES = "int_payment_cycles"
LESSON_CYCLES = "int_lesson_cycles"
CYCLE_USAGE = "cycle_usage"
DAILY_PROGRESS = "int_cycle_daily_progress"
BURN_CURVES = "int_segment_burn_curves"
MART = "mart_breakage_daily"


class TableProvider(Protocol):
    """An object that looks up a source or model by name, such as a dict or ``Models``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class StoredModel(NamedTuple):
    """A model materialized as a table. Models without a layer are internal and not published."""

    name: str
    layer: Layer | None
    needs: tuple[str, ...]
    build: Callable[[TableProvider, Settings], DataFrame]


def _build_payment_cycles(tables: TableProvider, settings: Settings) -> DataFrame:
    return payment_cycles(tables[STAGED_PAYMENTS], settings)


def _build_lesson_cycles(tables: TableProvider, settings: Settings) -> DataFrame:
    return lesson_cycles(
        tables[STAGED_LESSONS], tables[PAYMENT_CYCLES], settings.cycle_days
    )


def _build_cycle_usage(tables: TableProvider, settings: Settings) -> DataFrame:
    cycles = tables[PAYMENT_CYCLES]
    assignments = tables[LESSON_CYCLES]
    return build_usage_from_assignments(cycles, assignments, settings.cycle_days)


def _build_daily_progress(tables: TableProvider, settings: Settings) -> DataFrame:
    usage = tables[CYCLE_USAGE]
    return daily_progress(repartition_by_start_date(usage, sized_by=usage), settings)


def _build_burn_curves(tables: TableProvider, settings: Settings) -> DataFrame:
    return explode_curves_by_day(build_segment_curves(tables[CYCLE_USAGE], settings))


def _build_mart_from_usage(
    enriched_usage: DataFrame, tables: TableProvider, settings: Settings
) -> DataFrame:
    with_curves = join_segment_values(
        enriched_usage, collect_curves_by_segment(tables[BURN_CURVES])
    )
    return daily_positions(with_curves, settings).select(*MART_COLUMNS)


def _build_mart(tables: TableProvider, settings: Settings) -> DataFrame:
    usage = tables[CYCLE_USAGE]
    enriched_usage = attach_students(usage, tables[STAGED_STUDENTS])
    return _build_mart_from_usage(
        repartition_by_start_date(enriched_usage, sized_by=usage), tables, settings
    )


STORED_MODELS = {
    model.name: model
    for model in (
        StoredModel(
            PAYMENT_CYCLES,
            Layer.INTERMEDIATE,
            (STAGED_PAYMENTS,),
            _build_payment_cycles,
        ),
        StoredModel(
            LESSON_CYCLES,
            Layer.INTERMEDIATE,
            (PAYMENT_CYCLES, STAGED_LESSONS),
            _build_lesson_cycles,
        ),
        StoredModel(CYCLE_USAGE, None, (LESSON_CYCLES,), _build_cycle_usage),
        StoredModel(
            DAILY_PROGRESS, Layer.INTERMEDIATE, (CYCLE_USAGE,), _build_daily_progress
        ),
        StoredModel(
            BURN_CURVES, Layer.INTERMEDIATE, (DAILY_PROGRESS,), _build_burn_curves
        ),
        StoredModel(MART, Layer.MARTS, (BURN_CURVES, STAGED_STUDENTS), _build_mart),
    )
}


def build_source_tables(sources: Sources) -> dict[str, DataFrame]:
    """Return the inputs to the DAG: the raw sources and their staging models."""
    return {
        **{source.name: raw for source, raw in sources.items()},
        **{
            source.staging_model: stage_source(raw, source)
            for source, raw in sources.items()
        },
    }


def derive_tables_from_usage(
    tables: dict[str, DataFrame], settings: Settings
) -> dict[str, DataFrame]:
    """Add the models downstream of stored usage. Daily tables are cheaper to derive than store."""
    usage = tables[CYCLE_USAGE]
    tables = tables | {
        BURN_CURVES: materialize(_build_burn_curves(tables, settings), BURN_CURVES)
    }
    mart = _build_mart_from_usage(
        attach_students(usage, tables[STAGED_STUDENTS]), tables, settings
    )
    return tables | {DAILY_PROGRESS: daily_progress(usage, settings), MART: mart}
