"""Train a surrogate for the hosted model, so listings can be scored from text without calling it.

The model is an elastic-net regression on binary bag-of-words features of the title and description.
Feature hashing keeps every token without a fixed vocabulary; regularization suppresses rare ones.
"""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.execution import materialize
from quayside.plans.scoring import MAX_SCORE, MIN_SCORE, clamp_score

# Include "+" and "#" to preserve tokens such as "c++", "c#" and "7+".
TOKEN_PATTERN = r"[\p{L}\p{N}+#]+"


def _tokenize() -> Column:
    title, description = (
        F.regexp_extract_all(F.lower(name), F.lit(TOKEN_PATTERN), 0)
        for name in ("title", "description")
    )
    return F.concat(
        F.transform(title, lambda token: F.concat(F.lit("title:"), token)), description
    )


def predict_scores(
    stored: DataFrame,
    train_before: datetime,
    n_features: int = 1 << 16,
    penalty: float = 0.15,
) -> DataFrame:
    """Return the ``split`` and ``predicted_score`` of every listing that has a description.

    The model is trained on scored listings created before ``train_before``. The regularization
    ``penalty`` is divided by the square root of the training set size, since coefficient noise
    shrinks at that rate. With no training data, the prediction is the midpoint of the score range.
    """
    split = (
        F.when(
            ~F.col("match_score").between(MIN_SCORE, MAX_SCORE).eqNullSafe(True),
            "unlabelled",
        )
        .when(F.col("created_at") < train_before, "train")
        .otherwise("test")
    )
    tokenized = stored.filter("description <> ''").select(
        "job_id", split.alias("split"), "match_score", _tokenize().alias("terms")
    )
    hasher = HashingTF(
        numFeatures=n_features, binary=True, inputCol="terms", outputCol="features"
    )
    features_df = materialize(hasher.transform(tokenized).drop("terms"))
    train_df = features_df.filter("split = 'train'")
    if n_train := train_df.count():
        regression = LinearRegression(
            labelCol="match_score",
            solver="l-bfgs",
            # Scaling features to unit variance would weaken the regularization of rare tokens.
            standardization=False,
            elasticNetParam=0.9,
            regParam=penalty / n_train**0.5,
            tol=1e-4,
        )
        predictions = regression.fit(train_df).transform(features_df)
    else:
        predictions = features_df.withColumn(
            "prediction", F.lit((MIN_SCORE + MAX_SCORE) / 2)
        )
    # Round off floating-point noise, which depends on task completion order.
    score = clamp_score(F.round("prediction", 4)).alias("predicted_score")
    return predictions.select("job_id", "split", "match_score", score)
