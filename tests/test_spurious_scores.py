"""Test that detection scores match a plain Python reference, regardless of how a tag's detections are partitioned."""

import math
from collections import Counter
from statistics import mean

import pytest

from tagreel.models import spurious
from tests.support import Detection, listed, write_small_archive

TIMELINES = {1: [1, 2, 1, 1, 2, 1, 2, 2, 1, 1, 1, 2], 2: [2, 1], 3: [3]}


def expected_surprisals() -> list[float]:
    detections = [
        (tag, tags[max(index - 3, 0) : index] + tags[index + 1 : index + 4])
        for tags in TIMELINES.values()
        for index, tag in enumerate(tags)
    ]
    tags = Counter(tag for tag, _ in detections)
    pair_counts = Counter(
        (tag, other) for tag, context in detections for other in context
    )
    context_counts = Counter(other for _, context in detections for other in context)
    surprisals = []
    for tag, context in detections:
        prior = tags[tag] / len(detections)
        probabilities = [
            (pair_counts[tag, other] - 1 + 5 * prior) / (context_counts[other] - 1 + 5)
            for other in context
        ]
        surprisals.append(-math.log(mean(probabilities or [prior])))
    return surprisals


@pytest.mark.parametrize("lot_findings", [2, 1000])
def test_detections_are_scored_without_exploding_context(
    spark, tmp_path, monkeypatch, capsys, lot_findings
):
    monkeypatch.setattr(spurious, "LOT_FINDINGS", lot_findings)
    rows = [
        Detection(video, tag, begin, begin + 1)
        for video, tags in TIMELINES.items()
        for begin, tag in enumerate(tags)
    ]
    scored_df = spurious.score_spurious_detections(
        spark, write_small_archive(tmp_path, rows)
    )
    actual = listed(scored_df, "video_id", "time_start", "context_surprise")
    assert [surprisal for *_, surprisal in actual] == pytest.approx(
        expected_surprisals()
    )
    scored_df.explain()
    assert "explode(context" not in capsys.readouterr().out
