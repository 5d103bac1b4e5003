"""Regression on high-cardinality categories, such as customers, without collecting or broadcasting coefficients."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, lit

from boxclock.operators.lookups import Salting, lookup
from boxclock.sources.folders import materialize


@dataclass(frozen=True)
class AdditiveEffects:
    """A global mean plus one effects table per factor. Categories unseen in training have zero effect."""

    mean: float
    effects: Mapping[str, DataFrame]
    salting: Salting

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the column ``prediction``."""
        df = df.withColumn("prediction", lit(self.mean))
        for factor, effects in self.effects.items():
            df = lookup(df, effects, factor, salting=self.salting)
            df = df.withColumn(
                "prediction", expr("prediction + coalesce(effect, 0)")
            ).drop("effect")
        return df


def fit_effects(
    train_df: DataFrame,
    target: str,
    factors: Sequence[str],
    default: float,
    prior_rows: int = 5,
) -> AdditiveEffects:
    """Fit the string columns ``factors`` in order, each to the residuals of the previous ones. List the strongest first.

    Each category is smoothed with ``prior_rows`` zero-effect pseudo-observations, which shrinks rare
    categories towards the mean. Without training rows the model predicts ``default``.
    """
    mean = train_df.agg(avg(target)).first()[0]
    model = AdditiveEffects(
        default if mean is None else mean, {}, Salting(train_df, "struct(*)", factors)
    )
    shrunken_residual = expr(
        f"sum({target} - prediction) / (count(*) + {prior_rows}) AS effect"
    )
    for factor in factors:
        effects = materialize(
            model.predict(train_df).groupBy(factor).agg(shrunken_residual)
        )
        model = replace(model, effects={**model.effects, factor: effects})
    return model
