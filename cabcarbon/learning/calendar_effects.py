"""Estimate the additive effects of hour, weekday and month on CO2 per trip."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FACTORS = ("hour_of_day", "day_of_week", "month_of_year")


def fit_calendar_effects(trips: DataFrame) -> DataFrame:
    """Return mean CO2 and its additive least-squares fit per service, hour, weekday and month.

    Trips in a group share the same predictors, so fitting group means weighted by trip count is
    equivalent to fitting individual trips. Each service's fit needs at most 24 x 7 x 12 rows.
    """

    def fit_service(pdf: pd.DataFrame) -> pd.DataFrame:
        design = np.hstack(
            [pd.get_dummies(pdf[name], dtype=float) for name in _FACTORS]
        )
        weights = np.sqrt(pdf["n_trips"].to_numpy(float))
        effects, *_ = np.linalg.lstsq(
            design * weights[:, None], pdf["avg_co2"] * weights
        )
        return pdf.assign(fitted_co2=design @ effects)

    group_means = trips.groupBy("taxi_type", *_FACTORS).agg(
        F.expr("count(*) AS n_trips"), F.expr("avg(trip_co2_kgs) AS avg_co2")
    )
    fitted_schema = group_means.withColumn("fitted_co2", F.col("avg_co2")).schema
    return group_means.groupBy("taxi_type").applyInPandas(fit_service, fitted_schema)
