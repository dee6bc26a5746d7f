"""A conversion-propensity model for client sessions, trained with Spark ML.

Features known early in a session: its channel, country, device class, landing
section, its ordinal in the user's history, and the add-to-cart and checkout
events of its first minutes. Nothing from the order on counts, since an order
is the conversion itself. Training and scoring are distributed; the model is a
logistic regression on one-hot features of low-cardinality columns, so its
size does not grow with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.urls import url_parts

CATEGORICAL = ("channel", "country", "device_type", "landing_section")
NUMERIC = ("session_sequence_num", "add_to_cart_events", "checkout_views")


#: Length of the part of a session that the model may look at.
OPENING_MINUTES = 10


def opening_activity(sessions_fact: DataFrame, events: DataFrame, window_minutes: int = OPENING_MINUTES) -> DataFrame:
    """(user_id, session_id, add_to_cart_events, checkout_views) of each session's first minutes, up to its first order."""
    keys = ["user_id", "session_id"]
    steps = events.where("event_funnel_position > 0")
    orders = steps.where("event_is_conversion").groupBy(*keys).agg(F.min("event_time").alias("_ordered"))
    end = F.col("session_start_time") + F.make_dt_interval(mins=F.lit(window_minutes))
    ends = sessions_fact.select(*keys, end.alias("_end")).join(orders, keys, "left").select(
        *keys, F.least("_end", "_ordered").alias("_end")
    )
    return steps.join(ends, keys).where(F.col("event_time") < F.col("_end")).groupBy(*keys).agg(
        F.count_if(F.col("event_funnel_position") == 1).alias("add_to_cart_events"),
        F.count_if(F.col("event_funnel_position") == 2).alias("checkout_views"),
    )


def session_features(sessions_fact: DataFrame, deduped_sessions: DataFrame, events: DataFrame) -> DataFrame:
    """One feature row per session with its 0/1 conversion label."""
    device = deduped_sessions.select("session_id", F.col("session_device_type").alias("device_type"))
    base = sessions_fact.join(device, "session_id", "left").join(
        opening_activity(sessions_fact, events), ["user_id", "session_id"], "left"
    )
    return base.select(
        "session_id",
        "user_id",
        F.col("session_is_conversion").cast("double").alias("label"),
        F.coalesce(F.col("session_defined_channel_attribution"), F.lit("unknown")).alias("channel"),
        F.coalesce(F.col("session_country"), F.lit("unknown")).alias("country"),
        F.coalesce(F.col("device_type"), F.lit("unknown")).alias("device_type"),
        # The first path segment (home, products, cart, ...): whole paths name
        # single products and would act as ids.
        F.coalesce(
            F.nullif(F.split(url_parts("session_landing_page")["path"], "/").getItem(1), F.lit("")), F.lit("home")
        ).alias("landing_section"),
        # Counts are heavy-tailed (an automated user has hundreds of sessions),
        # so they enter on a log scale.
        F.log1p(F.col("session_sequence_num")).alias("session_sequence_num"),
        F.log1p(F.coalesce(F.col("add_to_cart_events"), F.lit(0))).alias("add_to_cart_events"),
        F.log1p(F.coalesce(F.col("checkout_views"), F.lit(0))).alias("checkout_views"),
    )


def is_training_row(holdout_share: float = 0.2):
    """Split by a hash of the user, so that no user is on both sides; sessions without one split by session id."""
    bucket = F.pmod(F.xxhash64(F.coalesce("user_id", "session_id")), F.lit(1000))
    return bucket >= F.lit(int(holdout_share * 1000))


def propensity_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.05, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def session_conversion_propensity(features: DataFrame) -> DataFrame:
    """Fits on the training share and scores every session.

    Returns session_id, user_id, is_conversion (the label), in_training and
    propensity, the predicted probability of conversion.
    """
    labelled = features.withColumn("in_training", is_training_row())
    fitted = propensity_pipeline().fit(labelled.where(F.col("in_training")))
    scored = fitted.transform(labelled)
    return scored.select(
        "session_id",
        "user_id",
        F.col("label").cast("int").alias("is_conversion"),
        "in_training",
        vector_to_array("probability")[1].alias("propensity"),
    )
