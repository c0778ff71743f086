"""Analysis jobs: hierarchy and identity resolution, profiles, near-duplicate texts and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderclean.operators import graph, profile, ratings, similarity
from orderclean.plans.common import table, tables, write_and_read
from orderclean.schema import SPECS
from orderclean.session import new_run_dir


def category_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """Each category's top-level ancestor and depth, or why its chain is broken."""
    return graph.category_ancestry(table(spark, root, "categories"))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer accounts linked through shared emails or phone numbers."""
    return graph.identity_clusters(table(spark, root, "customers"))


def brand_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Brands written in more than one way that the database treats as equal."""
    found = profile.spelling_variants(table(spark, root, "products"), "brand", "product_id")
    return found.select(F.col("key").alias("brand_key"), "spellings", F.col("ids").alias("products"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and approximate distinct values of every column of the eight tables."""
    return profile.column_profile(tables(spark, root, *SPECS))


def delivery_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of shipping-to-delivery hours per carrier."""
    return profile.delivery_time_quantiles(table(spark, root, "shipping"))


def near_duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of reviews whose texts have shingle-set Jaccard similarity of at least 0.8."""
    return similarity.near_duplicate_pairs(table(spark, root, "reviews"), "review_id", "review_text")


def identical_review_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each review whose text was posted under several review ids, with the first of them."""
    return similarity.identical_texts(table(spark, root, "reviews"), "review_id", "review_text")


def predict_review_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Train on labelled reviews outside the held-out fifth (ids divisible by 5) and predict a rating
    for every review with text; the predictions are written to this run's folder."""
    reviews = table(spark, root, "reviews")
    training, _ = ratings.holdout_split(ratings.labelled(reviews))
    if training.isEmpty():
        return reviews.limit(0).select("review_id", F.lit(None).cast("int").alias("predicted_rating"))
    model = ratings.train(training)
    predictions = ratings.predict(model, reviews)
    return write_and_read(predictions, f"{new_run_dir(spark, 'predict_review_ratings')}/predictions")
