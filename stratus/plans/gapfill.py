"""Model-based filling of the gaps neighbour interpolation leaves.

After interpolation, a reading is still missing when it sits in a run of gaps or at the edge
of a series. A linear model (Spark ML, trained on every original reading) predicts it from
features available for every row, none of which contains the row's own reading:

* the site's mean reading at that hour of day (a per-site diurnal profile);
* the mean of the site-day's other readings;
* the nearest readings before and after it within the site-day, and how many rows away
  they are;
* the hour of day.

Missing features fall back to the next broader mean, so every row gets a prediction.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators import sized_lookup, spread_by
from stratus.operators.means import usable
from stratus.plans.cleansing import DATE, HOUR, SITE, TEMP, cleanse_core
from stratus.sources.store import stored_copy
from stratus.sources.tables import observations

FEATURES = ["f_site_hour", "f_site_day", "f_prev", "f_next", "f_prev_dist", "f_next_dist", "f_hour"]
READING = "reading"


def _mean_of_others(total: Column, count: Column, value: Column) -> Column:
    """A group's mean without the row's own value; null if there is no other."""
    others = count - F.when(value.isNotNull(), 1).otherwise(0)
    return F.when(others > 0, (total - F.coalesce(value, F.lit(0.0))) / others)


def gap_features(rows: DataFrame, value: str = READING, batch: str = "delivery_id") -> DataFrame:
    """Add the model's feature columns (see the module docstring) to rows with readings."""
    day = Window.partitionBy(batch, SITE, DATE)
    onwards = day.orderBy(HOUR, "line_no")
    backwards = day.orderBy(F.desc(HOUR), F.desc("line_no"))
    so_far = (Window.unboundedPreceding, -1)
    own = F.col(value)
    present = F.when(own.isNotNull(), F.struct(own.alias("v"), F.col("__place").alias("at")))
    df = (
        spread_by(rows, [batch, SITE, DATE]).withColumn("__place", F.row_number().over(onwards))
        .withColumn("__prev", F.last(present, ignorenulls=True).over(onwards.rowsBetween(*so_far)))
        .withColumn("__day", _mean_of_others(F.sum(own).over(day), F.count(own).over(day), own))
        .withColumn("__next", F.last(present, ignorenulls=True).over(backwards.rowsBetween(*so_far)))
    )
    profile = rows.groupBy(SITE, HOUR).agg(F.sum(own).alias("__sum"), F.count(own).alias("__n"))
    overall = F.lit(rows.agg(F.avg(own)).first()[0]).cast("double")
    df = df.join(sized_lookup(profile), [SITE, HOUR], "left")
    df = df.withColumn("__hour", _mean_of_others(F.col("__sum"), F.col("__n"), own))
    site_day = F.coalesce("__day", "__hour", overall)
    distance = lambda side: F.coalesce(F.abs(F.col("__place") - F.col(f"{side}.at")), F.lit(24)).cast("double")
    return df.select(
        *rows.columns,
        F.coalesce("__hour", "__day", overall).alias("f_site_hour"),
        site_day.alias("f_site_day"),
        F.coalesce("__prev.v", "__next.v", site_day).alias("f_prev"),
        F.coalesce("__next.v", "__prev.v", site_day).alias("f_next"),
        distance("__prev").alias("f_prev_dist"),
        distance("__next").alias("f_next_dist"),
        F.coalesce(F.col(HOUR), F.lit(12)).cast("double").alias("f_hour"),
    )


def predict_readings(features: DataFrame, training: DataFrame, value: str = READING) -> DataFrame:
    """Add the ``prediction`` of a linear model fitted to the readings of ``training``."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol=value, solver="normal", regParam=0.01)
    fitted = model.fit(assembler.transform(training.where(F.col(value).isNotNull())))
    return fitted.transform(assembler.transform(features)).drop("features")


def fill_gaps(rows: DataFrame) -> DataFrame:
    """One row per observation row, with its temperature and where it comes from.

    ``fill_method`` is ``reading``, ``interpolated`` (the mean of both neighbours) or
    ``model``. Without a single reading nothing can be filled and both are null."""
    core = cleanse_core(rows, ["delivery_id"], ["line_no"], keep_unfilled=READING, impute_country=False)
    core = core.select("delivery_id", "line_no", SITE, DATE, HOUR, TEMP, usable(READING).alias(READING))
    core = stored_copy(core)  # read by the profile, the fit and the prediction
    if core.where(F.col(READING).isNotNull()).isEmpty():
        scored = core.withColumn("prediction", F.lit(None).cast("double"))
    else:
        features = stored_copy(gap_features(core))
        scored = predict_readings(features, features)
    method = (
        F.when(F.col(READING).isNotNull(), "reading")
        .when(F.col(TEMP).isNotNull(), "interpolated")
        .when(F.col("prediction").isNotNull(), "model")
    )
    return scored.select(
        "delivery_id", "line_no", SITE, DATE, HOUR,
        F.col(TEMP).alias("interpolated_temperature"),
        F.coalesce(TEMP, "prediction").alias("filled_temperature"),
        method.alias("fill_method"),
    )


def learned_temperature_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every observation row, its temperature predicted where interpolation cannot fill it."""
    return fill_gaps(observations(spark, root))
