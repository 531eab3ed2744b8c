"""The names and declared schemas of the input tables."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()
_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), INT, LONG]


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DETECTORS = ("behavior", "face", "object", "scene")
DETECTION_TABLES = {detector: f"recognition_{detector}" for detector in DETECTORS}
CLASSES = "recognition_class"
VIDEOS = "original_video"
STORED_CUTS = "stored_cuts"
REQUESTS = "cut_requests"
SEARCHES = "slot_searches"
CUT_INPUTS = (*DETECTION_TABLES.values(), CLASSES, VIDEOS)
# The two parts of the catalogue, used when its URLs are read with separate access settings.
VIDEO_DETAILS = "video_details"
VIDEO_ADDRESSES = "video_addresses"
# These columns are optional because the cut job doesn't use them. Jobs that need one fail if it is missing.
OPTIONAL_COLUMNS = ("detected_at",)

DETECTION = build_schema(
    media_id=LONG,
    class_id=LONG,
    time_start=LONG,
    time_end=LONG,
    object_img=TEXT,
    detected_at=TIMESTAMP,
)
SCHEMAS = {
    **dict.fromkeys(DETECTION_TABLES.values(), DETECTION),
    CLASSES: build_schema(
        class_id=LONG, class_type=TEXT, class1_name=TEXT, class2_name=TEXT
    ),
    VIDEOS: build_schema(
        video_id=LONG,
        video_name=TEXT,
        category=TEXT,
        classify=TEXT,
        area=TEXT,
        release_time=TEXT,
        original_url=TEXT,
    ),
    STORED_CUTS: build_schema(cut_key=TEXT, doc=TEXT),
    REQUESTS: build_schema(request_id=LONG, video_id=LONG, requested_at=TIMESTAMP),
    SEARCHES: build_schema(
        search_id=LONG,
        all_tags=ArrayType(TEXT),
        none_tags=ArrayType(TEXT),
        category=TEXT,
        area=TEXT,
        min_length_ms=LONG,
        wanted_slots=INT,
    ),
}
CATALOGUE_PARTS = {
    VIDEO_DETAILS: SCHEMAS[VIDEOS][:-1],
    VIDEO_ADDRESSES: build_schema(video_id=LONG, original_url=TEXT),
}


def get_table_setting(table: str, settings: Mapping[str, object]):
    """Return a per-table setting, or None if unset. Catalogue parts fall back to the full catalogue's setting."""
    return settings.get(table) or (
        settings.get(VIDEOS) if table in CATALOGUE_PARTS else None
    )


def resolve_table_name(table: str, table_names: Mapping[str, str]) -> str:
    """Return the table's name in the source."""
    return get_table_setting(table, table_names) or (
        VIDEOS if table in CATALOGUE_PARTS else table
    )


def match_columns(
    table: str,
    source_schema: StructType,
    column_names: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, StructField]:
    """Map source column names to declared fields, or raise ``SchemaError`` listing all missing or mistyped columns.

    ``column_names`` maps declared names to source names per table, where they differ. Matching is case-insensitive.
    Extra columns, narrower integer types and timestamps without a time zone (treated as UTC) are allowed.
    """
    name_overrides = get_table_setting(table, column_names or {}) or {}
    source_fields = {field.name.lower(): field for field in source_schema}
    matched, errors = {}, []
    for declared in (SCHEMAS | CATALOGUE_PARTS)[table]:
        name = name_overrides.get(declared.name, declared.name)
        if field := source_fields.get(name.lower()):
            matched[field.name] = declared
            if not _can_upcast(field.dataType, declared.dataType):
                errors.append(
                    f"{name} is {field.dataType.simpleString()}, not {declared.dataType.simpleString()}"
                )
        elif name not in OPTIONAL_COLUMNS:
            errors.append(f"{name} is missing")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return matched


def _can_upcast(source_type: DataType, declared_type: DataType) -> bool:
    if source_type in _INTEGERS_BY_WIDTH and declared_type in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(source_type) <= _INTEGERS_BY_WIDTH.index(
            declared_type
        )
    if source_type == TimestampNTZType():
        return declared_type == TIMESTAMP
    return source_type.simpleString() == declared_type.simpleString()
