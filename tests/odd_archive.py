"""A small, dense test archive of edge cases and dirty data. All data is synthetic, including the malformed JSON."""

import json
import random
from datetime import UTC, datetime, timedelta
from functools import cache

from tagreel.sources.schemas import (
    CLASSES,
    DETECTION_TABLES,
    REQUESTS,
    SEARCHES,
    STORED_CUTS,
    VIDEOS,
)
from tests.support import (
    FACES,
    SCENES,
    Detection,
    Request,
    Search,
    StoredCut,
    TagClass,
    Video,
)

# A long recording whose ID and time offsets exceed 32 bits. It is a skewed key, with a third of the detections.
CHANNEL_VIDEO_ID = 5_000_000_000
FIRST_DAY = datetime(2024, 5, 29, 23, 40, tzinfo=UTC)
TAGS = [
    "car",
    "Car",
    " car\t",
    "ｃａｒ",
    "café",
    "cafe\u0301",
    "茶杯",
    "🐕",
    'say "hi"',
    "a.b",
    "",
    "dog",
]

DICTIONARY = [
    *(
        TagClass(class_id, tag, "1234"[class_id % 4], f"group {class_id % 3}")
        for class_id, tag in enumerate(TAGS)
    ),
    TagClass(0, "car", "1", "group 0"),
    TagClass(1, "dog", "3", None),
    TagClass(2, None),
    TagClass(3, "ｃａｒ", "4", "another group"),
    TagClass(4, "untyped", None),
    TagClass(12, "car", "3", "vehicles"),
    TagClass(13, "custom", "5"),
    TagClass(14, "padded type", "2 "),
    TagClass(14, "zero type", "02"),
    TagClass(15, None),
    TagClass(None, "no id"),
]
CATALOGUE = [
    Video(CHANNEL_VIDEO_ID, "Channel", "live", "news, Talk ,", "south", "2024/01/01"),
    Video(1),
    Video(1),
    Video(
        2,
        'A "quoted"\ntitle ',
        "film",
        "comedy",
        None,
        "unknown",
        "https://media.example/2.TS",
    ),
    Video(2, "A title without a date", "series", "", "north", None, None),
    Video(3, None, None, None, None, "", "https://media.example/3.ts?t=1"),
    Video(4, original_url="https://media.example/4.ts"),
    Video(4),
    Video(5, release_time=None),
    Video(
        6,
        "長" * 1200,
        "film",
        "Crime,comedy",
        "south",
        "１９９９",
        "https://media.example/6.ts ",
    ),
    Video(7),
    Video(None, original_url="https://media.example/lost.ts"),
]
SAVED_SEARCHES = [
    Search(1, ["car"], wanted_slots=3),
    Search(2, ["car", "dog", None, "dog"], [], wanted_slots=100),
    Search(
        3, ["dog"], ["car", None, "no such tag"], min_length_ms=9000, wanted_slots=100
    ),
    Search(4, ["茶杯"], ["🐕", "a.b"], category="series", area="north", wanted_slots=2),
    Search(5, [""], category="film", area="north"),
    Search(6, ["car"], ["car"]),
    Search(7, None, ["car"]),
    Search(8, [None]),
    Search(9, ["Car"], wanted_slots=None),
    Search(10, ["🐕"], area="south", min_length_ms=-5, wanted_slots=100),
    Search(11, ["car", "no such tag"]),
    Search(12, ["a.b"], wanted_slots=-1),
]
UNREADABLE_DOCUMENTS = [
    None,
    "",
    "null",
    "[]",
    '[{"string_vid":1}]',
    "{}",
    '{"string_time":"0_9000"}',
    '{"string_time":"0_9000","string_vid":"1"}',
    '{"string_vid":null,"string_class3_list":["retired"]}',
    '{"string_vid":1.5}',
    '{"string_vid":9223372036854775808}',
    "{'string_vid':1}",
    '{"string_vid":1,"string_time":"0_9000","string_class3_list":["car"',
    '{"string_vid":1} and more',
    '{"string_vid":1}{"string_vid":2}',
    '{"string_vid":1},{"string_vid":2}',
    '{"string_vid":1},"x":2',
    '{"string_vid":1,"string_time":"0_9000"},"string_class3_list":["car"]',
    '{"string_vid":1}]',
    '{"string_vid":1},{"text_digest":""}]',
    '{"string_vid":1},"is_whole":true}',
    '{"string_vid":1,"rest":',
]


@cache
def odd_tables() -> dict[str, list]:
    """Return deterministic rows for all input tables, keyed by table name."""
    rng = random.Random(7)
    detections = {
        table: _generate_with_duplicates(rng, _random_detection, 220)
        for table in DETECTION_TABLES.values()
    }
    # Video 8 is a re-upload of video 1 with a longer intro. The placeholder image is in too many videos to count as a match.
    detections[FACES] += [
        _shift_detection(row, 8, 5000)
        for row in detections[FACES]
        if row.media_id == 1 and row.is_valid
    ]
    detections[SCENES] += [
        Detection(video_id, 13, 0, 1000, "placeholder.jpg")
        for video_id in range(20, 25)
    ]
    requests = [
        Request(request_id, _random_video_id(rng), _random_timestamp(rng))
        for request_id in range(40)
    ]
    stored_cuts = _generate_with_duplicates(rng, _random_stored_cut, 120) + [
        StoredCut("0-0", text) for text in UNREADABLE_DOCUMENTS
    ]
    return detections | {
        CLASSES: DICTIONARY,
        VIDEOS: CATALOGUE,
        SEARCHES: SAVED_SEARCHES,
        REQUESTS: [*requests, *requests[:5], Request(40, 7)],
        STORED_CUTS: stored_cuts,
    }


def make_edge_case_detections() -> list[tuple[str, Detection]]:
    """Return all detections as (detector, detection) pairs."""
    return [
        (detector, row)
        for detector, table in DETECTION_TABLES.items()
        for row in odd_tables()[table]
    ]


def _generate_with_duplicates(dice: random.Random, row_factory, count: int) -> list:
    rows = [row_factory(dice) for _ in range(count)]
    return rows + dice.choices(rows, k=count // 10)


def _random_video_id(dice: random.Random) -> int | None:
    return dice.choice([CHANNEL_VIDEO_ID] * 5 + [1, 1, 2, 2, 3, 4, 5, 6, 99, None])


def _random_timestamp(dice: random.Random) -> datetime:
    return FIRST_DAY + timedelta(
        days=dice.choice([0, 0, 0, 2, 9]), minutes=10 * dice.randrange(14)
    )


def _random_detection(dice: random.Random) -> Detection:
    video_id = _random_video_id(dice)
    # A coarse time grid makes ties and adjacent intervals common, and the offsets fall just before block boundaries.
    offset = dice.choice(
        [0, 540_000, 21_540_000, 4_319_940_000]
        if video_id == CHANNEL_VIDEO_ID
        else [0, 0, 540_000]
    )
    start = offset + 2000 * dice.randrange(60) + dice.choice([0, 0, 0, 1])
    end = start + dice.choice(
        [0, 0, 500, 1000, 2000, 2000, 4000, 6000] * 6 + [30_000, 30_000, 60_000]
    )
    end += 1_300_000 * (dice.random() < 0.01)
    start, end = dice.choice(
        [(start, end)] * 40
        + [(None, end), (start, None), (end + 1, start), (-1, end), (0, 0)]
    )
    still_image = f"stills/{dice.randrange(900)}.jpg"
    reused_image = f"reused/{dice.randrange(7)}.jpg"
    image = dice.choice([still_image, reused_image, None, "", "placeholder.jpg"])
    return Detection(
        video_id,
        dice.choice([0] * 6 + [*range(17), None]),
        start,
        end,
        image,
        _random_timestamp(dice),
    )


def _shift_detection(row: Detection, video_id: int, shift_ms: int) -> Detection:
    return row._replace(
        media_id=video_id,
        time_start=row.time_start + shift_ms,
        time_end=row.time_end + shift_ms,
    )


def _random_stored_cut(dice: random.Random) -> StoredCut:
    tags = dice.sample(
        [*TAGS[:1], *TAGS[6:], "retired", None], dice.choice([0, 1, 1, 2, 3])
    )
    images = [dice.choice(["a.jpg", "b.jpg", None]) for _ in tags]
    video = dice.choice(CATALOGUE[:-1] + [Video(99)])
    fields = {
        "string_vid": video.video_id,
        "media_name": dice.choice([video.video_name, "An outdated title"]),
        "string_drama_name": video.category,
        "string_drama_type_name": video.classify,
        "string_media_area_name": video.area,
        "string_media_release_date": video.release_time,
        "string_time": dice.choice(
            ["0_9000"] * 4
            + ["3000_12000", "03000_12000", "10_500", "9000_0", "0-9000", None]
        ),
        "string_time_long": dice.choice(["9000"] * 6 + ["09000", "490", None]),
        "string_class3_list": dice.choice([tags] * 9 + [None]),
        "string_class2_list": dice.choice(
            [[dice.choice(["things", None]) for _ in tags]] * 6 + [["extra"] * 4, None]
        ),
        "string_class_img_list": images,
        "string_class3_to_img": {tag: "a.jpg" for tag in tags if tag is not None},
        "string_frame_img_list": dice.choice(
            [images, images, {"$ref": "$.string_class_img_list"}, None]
        ),
        "note": dice.choice([None] * 5 + [{"checked": True, "by": [1, 2]}]),
    }
    non_null_fields = [field for field in fields.items() if field[1] is not None]
    dice.shuffle(non_null_fields)
    return StoredCut(
        f"3000-{dice.randrange(50)}",
        json.dumps(dict(non_null_fields), ensure_ascii=dice.random() < 0.3),
    )
