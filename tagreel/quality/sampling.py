"""Sample detections for manual review against their images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, xxhash64

from tagreel.operators.ordered import top_n_per_key
from tagreel.plans.detections import has_image, get_valid_detections
from tagreel.sources.tables import Source, open_tables


def review_sample(
    spark: SparkSession, source: Source, per_class: int = 5, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``per_class`` distinct detections with an image per detector and class.

    Rows with the smallest hashes are selected, so sampling is uniform within a stratum and deterministic
    for a given seed.
    """
    stratum_keys = ["detector", "class_id"]
    columns = [*stratum_keys, "video_id", "time_start", "time_end", "object_img"]
    detections = (
        get_valid_detections(open_tables(spark, source))
        .filter(has_image())
        .select(*columns)
        .distinct()
    )
    sample = top_n_per_key(
        detections, stratum_keys, [xxhash64(lit(seed), *columns), *columns], per_class
    )
    stratum_sizes = detections.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    return sample.join(stratum_sizes, stratum_keys).select(*columns, "stratum_size")
