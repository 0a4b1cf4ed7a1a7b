"""A classifier, trained on reviewed spot messages, that estimates the probability of a bad print."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.models.linear import LinearModel
from tenorlake.operators.keyed import deduplicate_keep_last
from tenorlake.operators.selection import DateLike, as_date
from tenorlake.runtime import materialize
from tenorlake.sources.feed import get_valid_deliveries, filter_spot_messages
from tenorlake.sources.lake import Lake
from tenorlake.tables import PANEL_KEY

log = logging.getLogger(__name__)

BAD_QUOTE_MODEL = "bad_quotes"
FEATURES = ("distance", "day_spread")

# Fallback until both classes have labels: predicts 0.5 at about 1% from the daily median.
UNTRAINED_MODEL = LinearModel(-9.2, {"distance": 2.0, "day_spread": 0.0}, trained=False)


def quote_features(feed: DataFrame) -> DataFrame:
    """Compute each spot message's distance from its currency's daily median, and that day's IQR.

    Both are in log basis points, so that a decimal-place error does not dwarf a print that is off
    by a few percent. Prices are first rounded to whole basis points, so the exact quartiles need
    only one counter per price level, regardless of the message count.
    """
    prices = (
        get_valid_deliveries(filter_spot_messages(feed))
        .selectExpr(
            "quote_id", *PANEL_KEY, "int(rint(10000 * ln(quote_value))) AS level"
        )
        .distinct()
    )
    daily_quartiles = prices.groupBy(*PANEL_KEY).agg(
        F.expr("percentile(level, array(0.25, 0.5, 0.75)) AS quartiles")
    )
    return prices.join(materialize(daily_quartiles), list(PANEL_KEY)).selectExpr(
        "quote_id",
        "asof_dt",
        "log1p(abs(level - quartiles[1])) AS distance",
        "log1p(quartiles[2] - quartiles[0]) AS day_spread",
    )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return ``quote_id, label`` from each message's latest review with a non-null ``is_bad``."""
    latest_reviews = deduplicate_keep_last(
        reviews.dropna(subset="is_bad"), ["quote_id"], ["reviewed_at", "review_id"]
    )
    return latest_reviews.selectExpr("quote_id", "is_bad AS label")


def fit_classifier(training_data: DataFrame) -> LinearModel:
    """Fit a logistic regression of ``label`` on the features."""
    if training_data.select("label").distinct().count() < 2:
        log.warning("the reviews lack good or bad prints, so the model stays untrained")
        return UNTRAINED_MODEL
    examples = training_data.select(
        F.expr("double(label) AS label"),
        array_to_vector(F.array(*FEATURES)).alias("features"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    # Round for reproducibility: the last digits depend on task completion order.
    weights = model.coefficients.toArray().round(5).tolist()
    return LinearModel(round(model.intercept, 5), dict(zip(FEATURES, weights)))


def with_score(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``score``, the probability of a bad print."""
    return features.withColumn("score", 1 / (1 + F.exp(-model.predict())))


def train_and_score(
    lake: Lake, feed: DataFrame, reviews: DataFrame, test_from: DateLike
) -> DataFrame:
    """Train on labelled messages before ``test_from``, save the model, and score all messages."""
    split = F.expr(f"if(asof_dt < DATE '{as_date(test_from)}', 'train', 'test')")
    messages = quote_features(feed).join(get_latest_labels(reviews), "quote_id", "left")
    messages = materialize(messages.withColumn("split", split))
    model = fit_classifier(messages.filter("split = 'train' AND label IS NOT NULL"))
    model.save(lake, BAD_QUOTE_MODEL)
    return with_score(messages, model).select("quote_id", "split", "label", "score")


def score_messages(lake: Lake, feed: DataFrame) -> DataFrame:
    """Score complete days of spot messages with the saved model, returning ``quote_id, score``."""
    model = LinearModel.load(lake, BAD_QUOTE_MODEL)
    return with_score(quote_features(feed), model).select("quote_id", "score")
