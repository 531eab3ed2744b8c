"""Tag embeddings trained on video timelines, used for query expansion when a search returns too few slots."""

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    floor,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from tagreel.functions.times import HOUR_MS
from tagreel.operators.blocks import block_index
from tagreel.operators.neighbours import nearest_by_cosine
from tagreel.operators.ordered import with_row_numbers
from tagreel.plans.islands import islands
from tagreel.sources.storage import (
    materialize,
    empty_dataframe,
    resolve_output_folder,
    write_table,
)
from tagreel.sources.tables import Source, open_tables

# Timelines are split into sentences of this many tags, plus one context window of overlap with the previous sentence.
SENTENCE_TAGS, WINDOW = 500, 5
# Training uses more than the minimum number of partitions only if each still gets at least this many tags.
MIN_PARTITIONS, MIN_PARTITION_TAGS = 4, 250_000


def related_tag_embeddings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    places: int = 10,
    dimensions: int = 32,
    epochs: int = 8,
    partitions: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Return each tag's nearest neighbours by Word2Vec cosine ``similarity``, with their rank in ``place``.

    Tags that appear in similar contexts get similar vectors. The vectors are written to ``<output>/tag_vectors``.
    A tag that never has any context gets no vector. Each epoch trains one model per partition and averages the
    models. If ``partitions`` is 0, the partition count scales with the data size, up to one per core.
    """
    sentences = materialize(build_tag_sentences(islands(open_tables(spark, source))))
    partitions = partitions or choose_training_partition_count(
        sentences, spark.sparkContext.defaultParallelism
    )
    word2vec = Word2Vec(
        vectorSize=dimensions, maxIter=epochs, numPartitions=partitions, seed=seed
    )
    vectors = write_table(
        _train_embeddings(sentences, word2vec),
        f"{resolve_output_folder(spark, output)}/tag_vectors",
    )
    return nearest_by_cosine(vectors.toDF("name", "vector"), places).toDF(
        "tag", "place", "related_tag", "similarity"
    )


def build_tag_sentences(
    intervals: DataFrame, length: int = SENTENCE_TAGS, block_ms: int = HOUR_MS
) -> DataFrame:
    """Split each video's time-ordered tags into overlapping sentences, so any two tags within a window share one."""
    numbered = with_row_numbers(
        intervals,
        ["video_id"],
        ["begin_ms", "tag"],
        block_index("begin_ms", block_ms),
        "number",
    )
    base_id, overlap_id = (
        floor((col("number") - 1 + offset) / length) for offset in (0, WINDOW)
    )
    df = numbered.withColumn(
        "sentence", explode(sequence(base_id, overlap_id))
    ).repartition("video_id", "sentence")
    sorted_tags = sort_array(collect_list(struct("number", "tag")))["tag"]
    sentences = df.groupBy("video_id", "sentence").agg(
        sorted_tags.alias("tags"), F.max(base_id).alias("last")
    )
    return sentences.filter(
        (col("sentence") == col("last")) & (array_size("tags") > 1)
    ).select("tags")


def choose_training_partition_count(sentences: DataFrame, cores: int) -> int:
    """Choose the number of training partitions from the total tag count and the available cores."""
    n_tags = sentences.select(zeroifnull(F.sum(array_size("tags")))).first()[0]
    return max(MIN_PARTITIONS, min(cores, n_tags // MIN_PARTITION_TAGS))


def _train_embeddings(sentences: DataFrame, word2vec: Word2Vec) -> DataFrame:
    if sentences.isEmpty():
        return empty_dataframe(
            sentences.sparkSession, "tag string, vector array<double>"
        )
    vectors = (
        word2vec.setInputCol("tags")
        .setMinCount(1)
        .setWindowSize(WINDOW)
        .fit(sentences)
        .getVectors()
    )
    return vectors.select(
        col("word").alias("tag"), vector_to_array("vector").alias("vector")
    )
