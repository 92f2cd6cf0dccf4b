"""Predicting a listing's genre from its description and type.

The label is the first genre a listing lists. Listings whose numeric id is
divisible by five are held out: the model never trains on them and predicts
their genre. Training is a Spark ML pipeline, so it runs on the executors:
description words are hashed into term counts and weighted by inverse
document frequency, the type is one-hot encoded, and a multinomial logistic
regression learns from both. The fitted pipeline is saved so that later runs
can score new listings without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.lists import split_list


def first_genre() -> F.Column:
    """The first listed genre, trimmed."""
    return F.trim(split_list("listed_in")[0])


def is_held_out() -> F.Column:
    """True for show ids ``s<digits>`` whose number is divisible by five."""
    number = F.regexp_extract("show_id", r"^s([0-9]+)$", 1)
    return (number != "") & (F.pmod(number.cast("decimal(38,0)"), F.lit(5)) == 0)


def _features(titles: DataFrame) -> DataFrame:
    return titles.select(
        "show_id",
        F.coalesce(F.col("description"), F.lit("")).alias("text"),
        F.coalesce(F.col("type"), F.lit("")).alias("kind"),
        first_genre().alias("genre"),
        is_held_out().alias("held_out"),
    )


def build_pipeline(num_features: int = 1 << 14, max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)
    kind_index = StringIndexer(inputCol="kind", outputCol="kind_index", handleInvalid="keep")
    kind_vec = OneHotEncoder(inputCol="kind_index", outputCol="kind_vec", handleInvalid="keep")
    label = StringIndexer(inputCol="genre", outputCol="label", handleInvalid="skip")
    features = VectorAssembler(inputCols=["tfidf", "kind_vec"], outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[tokens, tf, idf, kind_index, kind_vec, label, features, lr])


def train(titles: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on labelled listings that are not held out."""
    rows = _features(titles).filter(~F.col("held_out") & F.col("genre").isNotNull())
    return build_pipeline(**params).fit(rows)


def predict_held_out(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """One prediction per held-out show id: its rows' most frequent predicted genre."""
    label = next(s for s in model.stages if s.hasParam("outputCol") and s.getOutputCol() == "label")
    # The true genre isn't needed to predict one, and held-out listings may lack it or have a new one.
    scorer = PipelineModel([s for s in model.stages if s is not label])
    rows = _features(titles).filter(F.col("held_out"))
    scored = scorer.transform(rows)
    named = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=label.labels).transform(scored)
    votes = named.groupBy("show_id", "predicted_genre").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("show_id").orderBy(F.desc("_n"), F.asc("predicted_genre"))
    return votes.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("show_id", "predicted_genre")


def train_and_predict(titles: DataFrame, model_path: str | None = None, **params) -> DataFrame:
    """Train on the listings not held out, optionally save the model, predict the held-out ones."""
    model = train(titles, **params)
    if model_path:
        model.write().overwrite().save(model_path)
    return predict_held_out(model, titles)
