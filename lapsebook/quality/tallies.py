"""Count failures for many checks with one scan per table and one shared shuffle.

Most rules constrain the rows that share a key: the key is unique, a parent exists, or exactly one
row is current. Each table therefore emits keyed count inputs for all its rules in one pass. These
are aggregated by rule and key, and each rule's failure expression is evaluated on the aggregates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsebook.frames import union_all
from lapsebook.plans.layers import TableProvider


class CountInput(NamedTuple):
    """The key and values emitted for each row matching ``where``. All fields but ``table`` are SQL.

    The key is numeric (``id``) or a string (``text``). For each key, ``n`` and ``other`` are summed
    and ``bits`` is aggregated with bitwise OR.
    """

    table: str
    where: str = "true"
    id: str = "NULL"
    text: str = "NULL"
    n: str = "1"
    other: str = "0"
    bits: str = "0"


class FailureCountSpec(NamedTuple):
    """A rule's count inputs and the SQL that derives a failure count from one key's aggregates."""

    evidence: tuple[CountInput, ...]
    failures: str


def _build_count_input_rows(
    df: DataFrame, inputs: Sequence[tuple[int, CountInput]]
) -> DataFrame:
    """Emit count input rows, exploding only input indices to avoid an array or struct per row."""

    def build_case_sql(template: str) -> str:
        values = (
            template.format(tally=spec_id, e=count_input)
            for spec_id, count_input in inputs
        )
        cases = " ".join(
            f"WHEN {index} THEN {value}" for index, value in enumerate(values)
        )
        return f"CASE _place {cases} END"

    exploded = df.withColumn(
        "_place", F.expr(f"explode(sequence(0, {len(inputs) - 1}))")
    )
    return exploded.filter(build_case_sql("{e.where}")).selectExpr(
        f"{build_case_sql('{tally}')} AS tally",
        f"{build_case_sql('bigint({e.id})')} AS id",
        f"{build_case_sql('binary({e.text})')} AS text",
        f"{build_case_sql('{e.n}')} AS n",
        f"{build_case_sql('{e.other}')} AS other",
        f"{build_case_sql('bigint({e.bits})')} AS bits",
    )


def count_tallies(
    tables: TableProvider, tallies: Iterable[FailureCountSpec]
) -> dict[FailureCountSpec, int]:
    """Return the failure count for each spec. Duplicate specs are evaluated once."""
    specs_by_id = dict(enumerate(dict.fromkeys(tallies)))
    if not specs_by_id:
        return {}
    inputs_by_table = defaultdict(list)
    for spec_id, spec in specs_by_id.items():
        for count_input in spec.evidence:
            inputs_by_table[count_input.table].append((spec_id, count_input))
    failure_cases = " ".join(
        f"WHEN {spec_id} THEN {spec.failures}" for spec_id, spec in specs_by_id.items()
    )
    failure_counts = dict(
        union_all(
            _build_count_input_rows(tables[name], inputs)
            for name, inputs in inputs_by_table.items()
        )
        .groupBy("tally", "id", "text")
        .agg(
            F.sum("n").alias("n"),
            F.sum("other").alias("other"),
            F.bit_or("bits").alias("bits"),
        )
        .groupBy("tally")
        .agg(F.expr(f"sum(CASE tally {failure_cases} END)"))
        .collect()
    )
    return {
        spec: failure_counts.get(spec_id, 0) for spec_id, spec in specs_by_id.items()
    }
