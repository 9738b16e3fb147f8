"""User retention prediction and interest ranking."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.analytics.usage import has_results, filter_timestamped_requests
from agendario.functions.times import DAY, instant, to_micros, micros_between
from agendario.session import materialize
from agendario.sources.schemas import CATEGORIES

RETURN_HORIZON = timedelta(days=14)

# Half-life of a request's recency weight, and the weight of the global category prior as a
# pseudo-count of requests.
INTEREST_HALF_LIFE = timedelta(days=60)
PRIOR_REQUESTS = 1.0


def predict_returns(
    log: DataFrame, cutoff: datetime, horizon: timedelta = RETURN_HORIZON
) -> DataFrame:
    """Predict each existing chat's probability of a request within ``horizon`` after ``cutoff``.

    A logistic regression is trained on the previous horizon, whose labels are known at the
    cutoff. Later rows only populate ``returned``, which is used for evaluation.
    """
    requests = filter_timestamped_requests(log)
    training_features = _build_activity_features(
        requests.filter(F.col("ts") < instant(cutoff)), cutoff - horizon, horizon
    )
    examples = materialize(
        training_features.select(
            "features", F.col("returned").cast("int").alias("label")
        )
    )
    num_chats, num_returned = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()

    scoring_features = _build_activity_features(requests, cutoff, horizon)
    if 0 < num_returned < num_chats:
        model = LogisticRegression(regParam=0.01, maxIter=25).fit(examples)
        probability = _positive_class_probability(model)
    else:
        probability = F.lit((num_returned + 1) / (num_chats + 2))
    return scoring_features.select(
        "chat_id",
        "past_requests",
        "returned",
        F.round(probability, 6).alias("return_probability"),
    )


def rank_interests(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Score and rank the standard categories for each chat that requested one before ``cutoff``.

    The score is the chat's recency-weighted share of the category, smoothed towards the average
    share across all chats. This prior ranks the categories that a chat never requested.
    """
    weight = F.pow(0.5, _days_before(cutoff) / (INTEREST_HALF_LIFE / DAY))
    category_matches = [
        F.col("intent_categoria") == category for category in CATEGORIES
    ]
    chat_stats = materialize(
        filter_timestamped_requests(log)
        .filter(
            (F.col("ts") < instant(cutoff))
            & F.col("intent_categoria").isin(*CATEGORIES)
        )
        .groupBy("chat_id")
        .agg(
            F.array(*map(F.count_if, category_matches)).alias("counts"),
            F.array(
                *[
                    F.sum(F.when(is_match, weight).otherwise(0.0))
                    for is_match in category_matches
                ]
            ).alias("weights"),
            F.sum(weight).alias("weight"),
            F.count("*").alias("requests"),
        )
    )
    # Weight chats equally so that a high-volume group chat does not dominate the prior.
    prior_shares = [
        F.avg(F.col("counts")[i] / F.col("requests")) for i in range(len(CATEGORIES))
    ]

    def score_category(i: int, category: str) -> Column:
        smoothed_weight = F.col("weights")[i] + PRIOR_REQUESTS * F.col("prior")[i]
        score = F.round(smoothed_weight / (F.col("weight") + PRIOR_REQUESTS), 9)
        return F.struct(
            (-score).alias("order"),
            F.lit(category).alias("categoria"),
            F.col("counts")[i].alias("past_requests"),
            score.alias("score"),
        )

    ranking = F.sort_array(
        F.array(*[score_category(i, category) for i, category in enumerate(CATEGORIES)])
    )
    return (
        chat_stats.withColumn("prior", chat_stats.agg(F.array(*prior_shares)).scalar())
        .select("chat_id", F.posexplode(ranking).alias("position", "interest"))
        .select("chat_id", "interest.*", (F.col("position") + 1).alias("interest_rank"))
        .drop("order")
    )


def _positive_class_probability(model: LogisticRegressionModel) -> Column:
    """Compute the probability of label 1 for ``features`` directly from the model coefficients.

    ``model.transform`` serializes the training summary, which references the session. The session
    is no longer serializable once any of its jobs has used ``observe``.
    """
    features = vector_to_array("features")
    weights = model.coefficients.toArray().tolist()
    margin = sum(features[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + F.exp(-(margin + model.intercept)))


def _days_before(cutoff: datetime) -> Column:
    return micros_between("ts", instant(cutoff)) / to_micros(DAY)


def _build_activity_features(
    requests: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build each chat's pre-cutoff ``features`` and flag whether it ``returned`` in the horizon."""
    daily_activity = (
        requests.filter(F.col("ts") < instant(cutoff + horizon))
        .groupBy("chat_id", F.ceil(_days_before(cutoff)).alias("age"))
        .agg(
            F.count("*").alias("requests"), F.count_if(has_results()).alias("answered")
        )
    )
    age = F.col("age")

    def when_before_cutoff(col_name: str) -> Column:
        return F.when(age > 0, F.col(col_name))

    request_count = F.sum(when_before_cutoff("requests"))
    active_days = F.count(when_before_cutoff("age"))
    recency_days = F.min(when_before_cutoff("age"))
    tenure_days = F.max(when_before_cutoff("age"))
    features = [
        F.log(request_count),
        F.log(active_days),
        F.log(recency_days),
        F.log(tenure_days),
        F.log1p(recency_days * active_days / tenure_days),
        F.log1p(F.count_if(age.between(1, 7))),
        F.log1p(F.count_if(age.between(1, 28))),
        F.sum(when_before_cutoff("answered")) / request_count,
    ]
    return (
        daily_activity.groupBy("chat_id")
        .agg(
            request_count.alias("past_requests"),
            F.bool_or(age <= 0).alias("returned"),
            F.array(*features).alias("features"),
        )
        .filter(F.col("past_requests").isNotNull())
        .withColumn("features", array_to_vector("features"))
    )
