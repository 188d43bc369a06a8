"""Column expressions for a batch's route through the manufacturing stages."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from lotwise import plant


def final_stage(dosage_form: Column) -> Column:
    """Return the final stage: encapsulation for capsules, compression for uncoated tablets, otherwise coating."""
    return (
        when(dosage_form == plant.CAPSULE, plant.ENCAPSULATION)
        .when(dosage_form.isin(*plant.UNCOATED_TABLETS), plant.COMPRESSION)
        .otherwise(plant.COATING)
    )


def at_stage(stage: str, column: str) -> Column:
    """Aggregate a batch's fact rows to the value of `column` in the row for `stage`."""
    return expr(f"max(if(stage = '{stage}', {column}, NULL))")


def at_final_stage(measure: str) -> Column:
    """Select the `<stage>_<measure>` column for the row's `final_stage`. Requires one column per finishing stage."""
    when_clauses = " ".join(
        f"WHEN '{stage}' THEN {stage}_{measure}" for stage in plant.FINISHING_STAGES
    )
    return expr(f"CASE final_stage {when_clauses} END")
