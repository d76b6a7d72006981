"""Predict the probability that a booking will be canceled."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.dates import lead_days
from nightfare.models.fitting import build_prior_examples, save_and_load, with_features
from nightfare.operators.bookings import is_canceled
from nightfare.sources.catalog import Source, open_sources

# The offer under which a guest pays even after canceling.
_NON_REFUNDABLE = "Non-refundable"

# Features available at booking time. They are never null, since greatest() skips nulls.
_RISK_FEATURES = (
    "ln(1 + greatest(lead, 0))",
    "lead IS NULL",
    f"array_contains(special_offers, '{_NON_REFUNDABLE}') <=> true",
    "ln(greatest(datediff(departure_date, arrival_date), 1))",
    "ln(greatest(room_count, 1))",
)


def cancellation_risk(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Score bookings arriving from last month onward with a model trained on earlier arrivals."""
    bookings = open_sources(spark, source)["bookings"].withColumns(
        {"canceled": is_canceled(), "lead": lead_days("arrival_date", "created_date")}
    )
    bookings = with_features(bookings, _RISK_FEATURES)
    is_training = F.col("arrival_date") < config.last_month_start

    # Add-one smoothing: one neutral example per class gives a risk of 0.5 when there is no history.
    prior_examples = build_prior_examples(spark, [0.0, 1.0], len(_RISK_FEATURES))
    training_examples = bookings.filter(is_training).selectExpr(
        "double(canceled) AS label", "features"
    )
    regression = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=50)
    model = regression.fit(training_examples.union(prior_examples))

    scored = save_and_load(spark, model, output, "cancellation_risk").transform(
        bookings
    )
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return scored.filter(~is_training).select(
        F.col("id").alias("booking_id"), "canceled", risk
    )
