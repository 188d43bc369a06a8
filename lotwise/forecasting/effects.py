"""An additive model of categorical factors, fitted with aggregations and applied with joins.

A prediction is the global mean plus one effect per factor, such as the generic. Factors are grouped into layers
from coarse to fine, and each layer is fitted to the residuals of the previous layers. An effect is a mean
residual shrunk towards zero, so a rare product stays close to its generic and an unseen one falls back to it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, grouping, lit, when

from lotwise.operators.rows import join_null_safe
from lotwise.runtime.scratch import Scratch


@dataclass(frozen=True)
class EffectsModel:
    """A global mean and one lookup table per factor, mapping each value to its `effect`."""

    mean: float
    effects: dict[str, DataFrame] = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null `prediction` column. A null factor value is treated as its own category."""
        df = df.withColumn("prediction", lit(self.mean))
        for factor, effects_df in self.effects.items():
            adjusted = col("prediction") + coalesce("effect", lit(0.0))
            df = (
                join_null_safe(df, effects_df, [factor], "left")
                .withColumn("prediction", adjusted)
                .drop("effect")
            )
        return df


def fit_effects(
    train_df: DataFrame,
    label_col: str,
    layers: Sequence[Sequence[str]],
    scratch: Scratch,
    prior_weight: float = 10.0,
) -> EffectsModel:
    """Fit the factors layer by layer, with one aggregation over the training data per layer.

    Each effect is shrunk as if it had `prior_weight` extra rows with zero residual. If the training data is empty,
    the model predicts zero.
    """
    model = EffectsModel(train_df.agg(coalesce(avg(label_col), lit(0.0))).first()[0])
    shrunk_residual = F.sum(col(label_col) - col("prediction")) / (
        count("*") + prior_weight
    )
    for factors in layers:
        factor_name = coalesce(
            *(when(grouping(factor) == 0, factor) for factor in factors)
        )
        grouped = model.predict(train_df).groupingSets(
            [[factor] for factor in factors], *factors
        )
        layer_df = scratch.keep(
            grouped.agg(factor_name.alias("factor"), shrunk_residual.alias("effect"))
        )
        effects = {
            factor: layer_df.filter(col("factor") == factor).select(factor, "effect")
            for factor in factors
        }
        model = EffectsModel(model.mean, model.effects | effects)
    return model
