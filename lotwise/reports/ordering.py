"""Display order of report rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_first

from lotwise import plant
from lotwise.functions.labels import position_in


def stage_order() -> Column:
    """Return a sort key that puts `stage` in process order."""
    return position_in(col("stage"), plant.STAGES)


def form_order() -> Column:
    """Return a sort key that puts `dosage_form` in the order of `plant.DOSAGE_FORMS`."""
    return position_in(col("dosage_form"), plant.DOSAGE_FORMS)


def top_generics(
    totals: DataFrame, measure: str, n: int | None, *tiebreakers: str
) -> DataFrame:
    """Return the top `n` rows by `measure`, nulls first, breaking ties by ascending generic name.

    Each task keeps only its local top `n`, which avoids a full sort. If `n` is None, all rows are returned.
    """
    ranked = totals.orderBy(desc_nulls_first(measure), "generic_name", *tiebreakers)
    return ranked if n is None else ranked.limit(n)
