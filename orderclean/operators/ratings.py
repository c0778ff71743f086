"""Rating prediction from review text with Spark ML.

Text is tokenised into letter-or-digit runs; unigram and bigram counts are hashed into one sparse
vector, and a multinomial naive Bayes model learns the five ratings.  Naive Bayes trains in a single
aggregation pass over the data, so training cost grows linearly with the reviews and needs no
iterations.  Training and prediction are distributed Spark ML stages; no text leaves the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16


def rating_model() -> Pipeline:
    """Stages that tokenise, hash unigram and bigram counts and learn multinomial naive Bayes."""
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\p{L}\p{Nd}]+", gaps=False, toLowercase=True)
    bigrams = NGram(n=2, inputCol="tokens", outputCol="bigrams")
    tf1 = HashingTF(inputCol="tokens", outputCol="tf1", numFeatures=NUM_FEATURES)
    tf2 = HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=NUM_FEATURES)
    features = VectorAssembler(inputCols=["tf1", "tf2"], outputCol="features")
    model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")
    return Pipeline(stages=[tokens, bigrams, tf1, tf2, features, model])


def labelled(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with a rating from 1 to 5 and non-empty text, as (review_id, text, label)."""
    return (
        reviews.filter(F.col("rating").between(1, 5) & (F.length("review_text") > 0))
        .dropDuplicates(["review_id"])
        .select("review_id", F.col("review_text").alias("text"), (F.col("rating") - 1).cast("double").alias("label"))
    )


def train(training: DataFrame) -> PipelineModel:
    return rating_model().fit(training)


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """(review_id, predicted_rating) for every distinct review with non-empty text."""
    targets = (
        reviews.filter(F.length("review_text") > 0)
        .dropDuplicates(["review_id"])
        .select("review_id", F.col("review_text").alias("text"))
    )
    scored = model.transform(targets)
    return scored.select("review_id", (F.col("prediction") + 1).cast("int").alias("predicted_rating"))


def holdout_split(rows: DataFrame, id_col: str = "review_id", modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, held out): rows whose id is divisible by ``modulus`` are held out."""
    held = F.pmod(F.col(id_col), F.lit(modulus)) == 0
    return rows.filter(~held), rows.filter(held)
