"""Expected fare model, for imputing missing prices and detecting incorrect charges.

The model fits log price, with one duration curve per plan. Errors are relative on the log scale, so the few charges
that are ten times too high have little effect on the fit.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.clock import timestamp_literal, midnight
from spokehouse.functions.rules import null_if_out_of_range
from spokehouse.operators.regression import Features, LinearModel
from spokehouse.plans.periods import LAST_QUARTER_START
from spokehouse.plans.validation.layer import load_latest_rentals
from spokehouse.sources.scratch import materialize, resolve_work_dir

# Known pricing plans. Rides with an unknown or null plan use the shared baseline curve.
PLANS = ("payg", "day_pass", "monthly", "annual")

# Knots of the spline over log duration.
DURATION_KNOTS_MINUTES = (5, 20, 60, 180)
MAX_PLAUSIBLE_KM = 100

# Prevents exp() from overflowing, regardless of the model coefficients.
_MAX_LOG_FARE = 700.0


def features() -> Features:
    """Return the duration spline terms, their interactions with each plan, and the distance features."""
    minutes = F.col("duration_sec") / 60
    distance = null_if_out_of_range(F.col("distance_km"), 0, MAX_PLAUSIBLE_KM)
    spline = {
        "log_minutes": F.log1p(minutes),
        **{
            f"beyond_{knot}_minutes": F.greatest(F.log(minutes / knot), F.lit(0))
            for knot in DURATION_KNOTS_MINUTES
        },
    }
    terms = {**spline, "log_km": F.log1p(distance), "no_distance": distance.isNull()}
    for plan in PLANS:
        on_plan = F.col("plan_type") == plan
        terms |= {
            plan: on_plan,
            **{
                f"{plan}_{name}": F.when(on_plan, term) for name, term in spline.items()
            },
        }
    return terms


def expected_fare_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date = LAST_QUARTER_START,
) -> DataFrame:
    """Train on the priced rides before the cutoff, and return the actual and expected price of each later ride."""
    rides = materialize(
        load_latest_rentals(spark, data_dir)
        .withColumn("plan_type", F.lower(F.trim("plan_type")))
        .select(
            "rental_id",
            "start_time",
            "duration_sec",
            "distance_km",
            "plan_type",
            "price",
        )
    ).filter(F.col("duration_sec") > 0)
    is_before_cutoff = F.col("start_time") < timestamp_literal(midnight(cutoff))

    model = LinearModel(
        spark, f"{resolve_work_dir(spark, work_dir)}/fare_model", features()
    )
    estimator = LinearRegression(solver="normal", regParam=1e-3)
    model.train(
        estimator, rides.filter(is_before_cutoff & (F.col("price") > 0)), F.log("price")
    )

    expected_price = F.exp(F.least(model.score(), F.lit(_MAX_LOG_FARE)))
    return rides.filter(~is_before_cutoff).select(
        "rental_id", "price", expected_price.alias("expected_price")
    )
