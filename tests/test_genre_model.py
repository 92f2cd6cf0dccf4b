"""The genre model beats always guessing the most frequent training genre."""

import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marquee.functions.lists import trimmed_tokens
from marquee.plans import genre_model
from marquee.sources.tables import read_titles


def _accuracy(predictions, truth):
    hits = predictions.join(
        truth, (predictions.show_id == truth.show_id) & (predictions.predicted_genre == truth.g), "left"
    )
    per_id = hits.groupBy(predictions.show_id).agg(F.max(F.col("g").isNotNull().cast("int")).alias("ok"))
    return per_id.agg(F.avg("ok")).first()[0]


def test_held_out_accuracy(spark, data_root):
    titles = read_titles(spark, f"{data_root}/sf0.01")
    path = tempfile.mkdtemp(prefix="marquee-model-") + "/model"
    predictions = genre_model.train_and_predict(titles, model_path=path).cache()
    held = titles.filter(genre_model.is_held_out())
    assert predictions.count() == held.select("show_id").distinct().count()
    assert predictions.filter(F.col("predicted_genre").isNull()).count() == 0
    truth = held.select("show_id", F.explode(trimmed_tokens("listed_in")).alias("g")).distinct()
    training = titles.filter(~genre_model.is_held_out()).select(genre_model.first_genre().alias("g"))
    top = training.filter(F.col("g").isNotNull()).groupBy("g").count().orderBy(F.desc("count"), "g").first().g
    baseline = _accuracy(predictions.select("show_id", F.lit(top).alias("predicted_genre")), truth)
    assert _accuracy(predictions, truth) >= baseline + 0.10
    assert PipelineModel.load(path).stages


def test_held_out_listings_without_a_known_genre_are_predicted(spark, data_root):
    titles = read_titles(spark, f"{data_root}/sf0.001")
    changed = titles.withColumn("listed_in", F.when(
        genre_model.is_held_out(), F.when(F.length("show_id") % 2 == 0, F.lit("Unheard Of"))
    ).otherwise(F.col("listed_in")))
    predictions = genre_model.train_and_predict(changed)
    held = titles.filter(genre_model.is_held_out()).select("show_id").distinct()
    assert predictions.select("show_id").exceptAll(held).isEmpty() and predictions.count() == held.count()
