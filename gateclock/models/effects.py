"""Separate airline effects on arrival delay from airport effects using ridge regression."""

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit

from gateclock.functions.measures import safe_divide, row_count
from gateclock.schema import AIRLINE
from gateclock.sources.scratch import materialize

FACTORS = {"airline": AIRLINE, "origin": "origin", "dest": "dest"}


def _fit_effects(observations: DataFrame) -> DataFrame:
    """Fit a weighted linear regression on `terms` and return the coefficient of each `term` as effect_minutes.

    Spark uses an exact single-pass solver for up to 4,096 terms, and L-BFGS above that.
    """
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2**31 - 1
    ).fit(observations)
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, tol=1e-14, maxIter=10_000
    )
    effects = regression.fit(encoder.transform(observations)).coefficients.toArray()
    return observations.sparkSession.createDataFrame(
        pa.table({"term": encoder.vocabulary, "effect_minutes": effects})
    )


def adjusted_delay_effects(flights: DataFrame, penalty: float = 100) -> DataFrame:
    """Return the minutes each airline, origin and dest adds to the overall mean delay, with its unadjusted mean.

    Flights with the same three codes have the same fitted value, so they are pre-aggregated to a count and a mean.
    The L2 penalty is applied as one pseudo-observation per effect, with label 0 and weight `penalty`.
    """
    aggregated = materialize(
        flights.dropna(subset=["arrdelay", *FACTORS.values()])
        .groupBy(*(col(column).alias(factor) for factor, column in FACTORS.items()))
        .agg(row_count().alias("flights"), F.sum("arrdelay").alias("minutes"))
    )
    mean_delay = safe_divide(F.sum("minutes"), F.sum("flights"))
    factor_levels = (
        aggregated.unpivot(["flights", "minutes"], list(FACTORS), "factor", "code")
        .groupBy("factor", "code")
        .agg(F.sum("flights").alias("num_flights"), mean_delay.alias("avg_arr_delay"))
    )
    overall_mean = aggregated.agg(mean_delay).first()[0]
    if overall_mean is None:
        return factor_levels.withColumn("effect_minutes", lit(0.0))

    term = concat_ws("=", "factor", "code")
    observations = aggregated.select(
        array(*(concat_ws("=", lit(factor), factor) for factor in FACTORS)).alias(
            "terms"
        ),
        (safe_divide("minutes", "flights") - overall_mean).alias("label"),
        col("flights").alias("weight"),
    )
    pseudo_observations = factor_levels.select(
        array(term).alias("terms"),
        lit(0.0).alias("label"),
        lit(penalty).alias("weight"),
    )
    effects = _fit_effects(materialize(observations.unionByName(pseudo_observations)))
    return factor_levels.join(effects, term == col("term")).drop("term")
