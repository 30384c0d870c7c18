"""A model that predicts a title's age rating from its type, genres and
description, used to fill blank ratings.

Built with Spark ML: genre tokens are counted with ``CountVectorizer``, the
description is tokenised and hashed into term counts with ``HashingTF``, the
type is one-hot encoded, and a multinomial ``NaiveBayes`` model
is fitted in one distributed pass over the labelled rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from marquee.functions.text import blank_to_null, split_trimmed

# A rating value that is really a duration ("94 min", "2 Seasons") is not a label.
_DURATION_LIKE = r"^[0-9]+ ?(min|Seasons?)$"


def rating_features(raw: DataFrame) -> DataFrame:
    """Model inputs per raw row: label (clean rating or NULL), type, genre tokens, description."""
    rating = blank_to_null("rating")
    return raw.select(
        "show_id",
        F.when(~rating.rlike(_DURATION_LIKE), rating).alias("rating"),
        F.coalesce(blank_to_null("type"), F.lit("(none)")).alias("type_text"),
        F.filter(
            F.coalesce(split_trimmed("listed_in"), F.array().cast("array<string>")), lambda g: g != F.lit("")
        ).alias("genre_tokens"),
        F.coalesce(F.col("description"), F.lit("")).alias("description_text"),
    )


def rating_pipeline(num_hash_features: int = 1 << 14, smoothing: float = 1.0) -> Pipeline:
    """Feature stages and the classifier; the label column is indexed beforehand."""
    stages = [
        StringIndexer(inputCol="type_text", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_index"], outputCols=["type_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_tokens", outputCol="genre_vec", minDF=1.0, vocabSize=2**31 - 1),
        RegexTokenizer(inputCol="description_text", outputCol="words", pattern=r"(?U)\W+", minTokenLength=1),
        HashingTF(inputCol="words", outputCol="desc_vec", numFeatures=num_hash_features),
        VectorAssembler(inputCols=["type_vec", "genre_vec", "desc_vec"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    return Pipeline(stages=stages)


class RatingModel:
    """A fitted rating model: the label index and the feature and classifier stages."""

    def __init__(self, labels: list[str], model: PipelineModel):
        self.labels = labels
        self.model = model

    def predict(self, features: DataFrame) -> DataFrame:
        """Per row: predicted rating, its probability, and the rating filled where blank."""
        scored = self.model.transform(features)
        named = IndexToString(inputCol="prediction", outputCol="predicted_rating", labels=self.labels).transform(scored)
        return named.select(
            "show_id",
            "rating",
            "predicted_rating",
            F.array_max(vector_to_array("probability")).alias("confidence"),
            F.coalesce(F.col("rating"), F.col("predicted_rating")).alias("filled_rating"),
        )


def fit_rating_model(features: DataFrame, **kwargs) -> RatingModel:
    """Fit on the rows that carry a clean rating."""
    labelled = features.filter(F.col("rating").isNotNull())
    indexer = StringIndexer(inputCol="rating", outputCol="label").fit(labelled)
    model = rating_pipeline(**kwargs).fit(indexer.transform(labelled))
    return RatingModel(list(indexer.labels), model)


def rating_imputation(raw: DataFrame, **kwargs) -> DataFrame:
    """Train on every labelled title and score every title."""
    features = rating_features(raw)
    return fit_rating_model(features, **kwargs).predict(features)
