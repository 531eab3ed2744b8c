"""Synthetic archive in which each video's faces are sampled from one theme, giving models a signal to learn."""

import random
from functools import cache
from pathlib import Path

from tests.support import Detection, TagClass, Video, write_small_archive

THEMES, CLASSES_PER_THEME, VIDEOS = 6, 14, 240
# An isolated tag: it occurs once, with no other detections close in time.
LONER, LONER_CLASS = "loner", 999
# Image name that marks outlier detections injected into a video with a different theme.
OUTLIER_IMAGE = "stray.jpg"


def theme_of(tag: str) -> int:
    """Return the index of the theme that a tag belongs to."""
    return int(tag.removeprefix("face ")) // CLASSES_PER_THEME


def genre_of(video_id: int) -> str:
    """Return a video's ground-truth genre, regardless of its catalogue entry."""
    return f"genre {video_id % THEMES}"


@cache
def themed_faces() -> list[Detection]:
    """Generate face detections, including some outliers, duplicates and invalid rows."""
    rng, rows = random.Random(5), []
    for video_id in range(VIDEOS):
        first_class_id = video_id % THEMES * CLASSES_PER_THEME
        class_ids = rng.sample(
            range(first_class_id, first_class_id + CLASSES_PER_THEME), 9
        )
        for start_ms in range(0, 120_000, 4000):
            rows.append(
                Detection(
                    video_id,
                    rng.choice(class_ids),
                    start_ms,
                    start_ms + rng.randint(1000, 4000),
                )
            )
        if video_id % 7 == 0:
            outlier_id = (
                class_ids[0] + rng.randint(1, THEMES - 1) * CLASSES_PER_THEME
            ) % (THEMES * CLASSES_PER_THEME)
            rows.append(
                Detection(
                    video_id,
                    outlier_id,
                    61_000,
                    61_000 + rng.randint(1000, 4000),
                    OUTLIER_IMAGE,
                )
            )
    invalid = [
        Detection(None, 1, 0, 1),
        Detection(1, None, 0, 1),
        Detection(1, 70, 5, 1),
        Detection(900, 1, None, 1),
    ]
    return [
        *rows,
        *rows[:40],
        *invalid,
        Detection(1, LONER_CLASS, 9_000_000, 9_001_000),
    ]


def write_themed_archive(output_dir: Path, genre_fn=genre_of) -> str:
    """Write the archive. Videos 1 to 4 have an empty, null, conflicting and uncatalogued genre, respectively."""
    videos = [
        Video(video_id, classify=genre_fn(video_id))
        for video_id in range(VIDEOS)
        if video_id not in (1, 2, 4)
    ]
    videos += [
        Video(1, classify=""),
        Video(2, classify=None),
        Video(3, classify="other"),
        Video(6, classify=""),
    ]
    classes = [
        TagClass(class_id, f"face {class_id}", "1")
        for class_id in range(THEMES * CLASSES_PER_THEME)
    ]
    classes.append(TagClass(LONER_CLASS, LONER, "1"))
    return write_small_archive(
        output_dir,
        recognition_face=themed_faces(),
        recognition_class=classes,
        original_video=videos,
    )
