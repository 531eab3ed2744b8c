"""Schema and expressions for the JSON document that represents a cut in the search front end."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    regexp_extract,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tagreel.functions.times import length_ms

# Field names of the published format. Its consumers call a tag "class3" and the tag's parent "class2".
VIDEO_ID = "string_vid"
DETAIL_MEMBERS = {
    "video_name": "media_name",
    "category": "string_drama_name",
    "classify": "string_drama_type_name",
    "area": "string_media_area_name",
    "release_time": "string_media_release_date",
}
TIME = "string_time"
LENGTH = "string_time_long"
TAGS = "string_class3_list"
PARENTS = "string_class2_list"
IMAGES = "string_class_img_list"
TAG_IMAGES = "string_class3_to_img"
FRAME_IMAGES = "string_frame_img_list"

# Maximum number of fields in a search index. Every document field and every TAG_IMAGES key counts towards it.
INDEX_FIELD_LIMIT = 5000

TEXT_LIST = ArrayType(StringType())
DOCUMENT_SCHEMA = StructType(
    [
        StructField(VIDEO_ID, LongType()),
        *(
            StructField(name, StringType())
            for name in (*DETAIL_MEMBERS.values(), TIME, LENGTH)
        ),
        *(
            StructField(name, TEXT_LIST)
            for name in (TAGS, PARENTS, IMAGES, FRAME_IMAGES)
        ),
        StructField(TAG_IMAGES, MapType(StringType(), StringType())),
    ]
)


def format_time_label() -> Column:
    """Format the row's interval as a document time label: ``<begin_ms>_<end_ms>``."""
    return concat_ws("_", "begin_ms", "end_ms")


def parse_time_label(label_col: str, number_type: str = "bigint") -> Column:
    """Parse a time label into a struct of ``begin_ms`` and ``end_ms``, or null if the label is malformed."""
    begin, end = (
        regexp_extract(label_col, r"\A([0-9]+)_([0-9]+)\z", group).try_cast(number_type)
        for group in (1, 2)
    )
    return when(
        begin.isNotNull() & end.isNotNull(),
        struct(begin.alias("begin_ms"), end.alias("end_ms")),
    )


def build_cut_document(tags: Column, parents: Column, images: Column) -> Column:
    """Build the JSON document for a row with ``video_id``, padded times and catalogue metadata.

    The three arrays are aligned by position and keep their nulls. Null metadata fields are omitted, and
    tags without an image are omitted from the tag-to-image map.
    """
    tag_images = map_filter(
        map_from_arrays(tags, images), lambda _, image: image.isNotNull()
    )
    document = struct(
        col("video_id").alias(VIDEO_ID),
        *(
            col(col_name).alias(field_name)
            for col_name, field_name in DETAIL_MEMBERS.items()
        ),
        format_time_label().alias(TIME),
        length_ms().cast("string").alias(LENGTH),
        tags.alias(TAGS),
        parents.alias(PARENTS),
        images.alias(IMAGES),
        tag_images.alias(TAG_IMAGES),
        images.alias(FRAME_IMAGES),
    )
    return to_json(document, {"ignoreNullFields": "true"})


def tag_fields() -> Column:
    """Return the index field names for the keys of a parsed document's tag-to-image map."""
    keys = coalesce(map_keys(TAG_IMAGES), array())
    return transform(keys, lambda tag: concat(lit(f"{TAG_IMAGES}."), tag))
