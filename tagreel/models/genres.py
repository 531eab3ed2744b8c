"""Predict a video's genre from its detected classes."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    avg,
    col,
    count,
    isnotnull,
    lit,
    sqrt,
)

from tagreel.plans.detections import get_video_classes
from tagreel.sources.storage import (
    materialize,
    resolve_output_folder,
    write_report,
    write_table,
)
from tagreel.sources.tables import Source, Tables, open_tables

SMOOTHING = 0.1


def get_genre_labels(tables: Tables) -> DataFrame:
    """Return the ``genre`` of each video that has exactly one distinct genre in the catalogue."""
    by_video = tables.videos.filter(col("classify") != "").groupBy("video_id")
    bounds = by_video.agg(
        F.min("classify").alias("genre"), F.max("classify").alias("last")
    )
    return bounds.filter(col("genre") == col("last")).drop("last")


def predict_video_genre(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    hold_out_every: int = 5,
) -> DataFrame:
    """Predict genres with naive Bayes for unlabelled videos and a labelled holdout set.

    Videos whose id is a multiple of ``hold_out_every`` are held out. Predictions are written to
    ``<output>/genres``, and the ``genre_accuracy`` report compares their accuracy with a
    majority-class baseline. If there is no training data, predictions are null.
    """
    output = resolve_output_folder(spark, output)
    tables = open_tables(spark, source)
    videos = materialize(
        get_video_classes(tables).join(get_genre_labels(tables), "video_id", "left")
    ).withColumns(
        {
            "classes": col("class_ids").cast("array<string>"),
            # Long videos contain many classes; down-weight them so they don't dominate their genre.
            "weight": 1 / sqrt(array_size("class_ids")),
        }
    )
    is_training = isnotnull("genre") & (col("video_id") % hold_out_every != 0)
    training = videos.filter(is_training)
    to_predict = videos.filter(~is_training)

    indexer = StringIndexer(
        inputCol="genre", outputCol="label", stringOrderType="frequencyDesc"
    ).fit(training)
    if not indexer.labels:
        null_prediction = lit(None).cast("string").alias("predicted_genre")
        return to_predict.select(
            "video_id", "genre", null_prediction, lit(0.0).alias("confidence")
        )
    stages = [
        CountVectorizer(inputCol="classes", outputCol="features", binary=True),
        NaiveBayes(smoothing=SMOOTHING, weightCol="weight"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_genre", labels=indexer.labels
        ),
    ]
    scored = (
        Pipeline(stages=stages).fit(indexer.transform(training)).transform(to_predict)
    )
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    predictions = write_table(
        scored.select("video_id", "genre", "predicted_genre", confidence),
        f"{output}/genres",
    )

    metrics = predictions.select(
        count("genre").alias("held_out"),
        avg((col("genre") == col("predicted_genre")).cast("int")).alias("accuracy"),
        avg((col("genre") == indexer.labels[0]).cast("int")).alias("baseline_accuracy"),
    )
    write_report(spark, output, "genre_accuracy", metrics.first().asDict())
    return predictions
