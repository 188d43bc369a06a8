"""Pivot and unpivot between wide format (one row per batch) and long format (one row per batch and stage)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, rint, when

from lotwise import plant
from lotwise.functions.cells import is_machine_name
from lotwise.functions.dates import to_date_id
from lotwise.functions.routes import at_stage
from lotwise.schemas import MACHINE_ROLES, MachineRole

_OVERAGE_FLAGS = {
    plant.DRY_BLENDING: "compounding_overage",
    plant.ENCAPSULATION: "encapsulation_overage",
}
# Maps each pivoted measure to its source fact column and the stages it applies to.
_MEASURES = {
    "date_id": ("date_id", plant.YIELD_STAGES),
    "yield": ("yield_pct", plant.YIELD_STAGES),
    "units": ("actual_output_units", plant.FINISHING_STAGES),
    "machine_id": ("machine_id", (plant.DRY_BLENDING,)),
    "product_id": ("product_id", plant.YIELD_STAGES),
}


def _stage_expressions(role: MachineRole, has_yield_sources: bool) -> dict[str, str]:
    """Build SQL for one stage's fields in a wide record. Granulation and blending share the compounding section."""
    stage = role.stage
    is_finishing = stage in plant.FINISHING_STAGES
    has_yield = stage in plant.YIELD_STAGES
    section = stage if is_finishing else "compounding"
    yield_source = (
        f"{stage}_source"
        if is_finishing and has_yield_sources
        else f"'{plant.RECORDED}'"
    )
    return {
        "stage": f"'{stage}'",
        "stage_number": str(plant.STAGES.index(stage)),
        "machine": role.column,
        "day": f"{section}_date",
        "units": f"{stage}_units" if is_finishing else "NULL",
        "fraction": f"{section}_yield" if has_yield else "NULL",
        "yield_source": yield_source if has_yield else "NULL",
        "is_overage": _OVERAGE_FLAGS.get(stage, "false"),
    }


def unpivot_stages(records: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Unpivot each record into exactly five rows, one per stage, with values in the fact table's format.

    Records must be parsed, uppercased and flagged for overages. Yields are marked RECORDED unless they were filled.
    Placeholder machine names become null. Units are rounded half to even, and yields half away from zero to four
    decimal places.
    """
    has_yield_sources = f"{plant.COMPRESSION}_source" in records.columns
    stage_structs = (
        F.expr(
            f"struct({', '.join(f'{expr} AS {name}' for name, expr in _stage_expressions(role, has_yield_sources).items())})"
        )
        for role in MACHINE_ROLES
    )
    machine = col("machine")
    fact_columns = {
        "machine_name": when(is_machine_name(machine), machine),
        "date_id": to_date_id("day"),
        "actual_output_units": rint("units").cast("long"),
        "yield_pct": col("fraction").cast("decimal(23,4)"),
    }
    unpivoted = records.select(*passthrough_columns, inline(array(*stage_structs)))
    return unpivoted.withColumns(fact_columns).drop(
        "machine", "day", "units", "fraction"
    )


def pivot_stages(fact: DataFrame) -> DataFrame:
    """Pivot fact rows to one row per `jo_id`, with `<stage>_date_id`, `<stage>_yield` and `<stage>_units` columns.

    Conditional max aggregation needs one shuffle where `pivot` needs two, and unused measures are pruned from the scan.
    """
    return fact.groupBy("jo_id").agg(
        *(
            at_stage(stage, column).alias(f"{stage}_{measure}")
            for measure, (column, stages) in _MEASURES.items()
            for stage in stages
        )
    )
