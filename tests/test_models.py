"""Test that the models recover synthetic patterns, evaluated on holdout data."""

from collections import Counter
from statistics import mean

import numpy as np
import pytest

from tagreel import models
from tagreel.models.embeddings import (
    build_tag_sentences,
    choose_training_partition_count,
)
from tagreel.operators import clustering
from tests.support import (
    Detection,
    row_multiset,
    group_rows,
    listed,
    read_report,
    write_small_archive,
    run_sql_statement,
)
from tests.themed_archive import (
    CLASSES_PER_THEME,
    LONER,
    OUTLIER_IMAGE,
    THEMES,
    VIDEOS,
    genre_of,
    theme_of,
    write_themed_archive,
    themed_faces,
)

PAIRS = {(row.media_id, row.class_id) for row in themed_faces() if row.is_valid}
HOLDOUT_PAIRS = {pair for pair in PAIRS if sum(pair) % 10 == 0}


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    return write_themed_archive(tmp_path_factory.mktemp("themed"))


def test_predicts_genres_for_holdout_and_unlabelled_videos(spark, archive, output):
    predictions = models.predict_video_genre(spark, archive, output).collect()
    assert sorted(row.video_id for row in predictions) == sorted(
        [1, 2, 3, 4, *range(0, VIDEOS, 5)]
    )
    assert {row.video_id for row in predictions if row.genre is None} == {1, 2, 3, 4}
    assert all(
        row.predicted_genre == genre_of(row.video_id) and 0.5 < row.confidence <= 1
        for row in predictions
    )
    metrics = read_report(output, "genre_accuracy")
    assert metrics == pytest.approx(
        {"held_out": 48, "accuracy": 1, "baseline_accuracy": 1 / 6}
    )


def test_holdout_labels_do_not_leak_into_genre_model(spark, archive, tmp_path):
    relabelled = write_themed_archive(
        tmp_path, lambda video: genre_of(video) if video % 5 else "never seen"
    )
    original_df, relabelled_df = (
        models.predict_video_genre(spark, path).drop("genre")
        for path in (archive, relabelled)
    )
    assert row_multiset(original_df) == row_multiset(relabelled_df)


def test_single_training_genre_is_always_predicted(spark, tmp_path):
    archive = write_small_archive(
        tmp_path, [Detection(1, 1, 0, 1), Detection(9, 2, 0, 1)]
    )
    assert listed(models.predict_video_genre(spark, archive)) == [
        (9, None, "crime", 1.0)
    ]


def test_clustering_converges_with_exact_distances(spark, archive):
    clustered = listed(models.cluster_videos(spark, archive))
    videos, class_counts, clusters, distances = map(
        np.array, zip(*clustered, strict=True)
    )
    has_class = np.zeros((VIDEOS, 1000))
    has_class[tuple(zip(*PAIRS, strict=True))] = 1
    vectors = has_class / np.linalg.norm(has_class, axis=1, keepdims=True)
    centroid_distances = {
        label: ((vectors - vectors[clusters == label].mean(axis=0)) ** 2).sum(axis=1)
        for label in set(clusters)
    }

    assert list(videos) == list(range(VIDEOS)) and list(class_counts) == list(
        has_class.sum(axis=1)
    )
    assert len(centroid_distances) >= 10 and set(centroid_distances) <= set(range(12))
    assert distances == pytest.approx(
        [centroid_distances[clusters[video]][video] for video in videos]
    )
    assert (
        np.isclose(distances, np.min(list(centroid_distances.values()), axis=0)).mean()
        >= 0.98
    )
    assert (
        sum(
            max(Counter(videos[clusters == label] % THEMES).values())
            for label in centroid_distances
        )
        >= 0.8 * VIDEOS
    )


def test_fewer_distinct_videos_than_clusters(spark, tmp_path):
    archive = write_small_archive(
        tmp_path, [Detection(1, 1, 0, 1), Detection(2, 1, 0, 1), Detection(3, -7, 0, 1)]
    )
    actual = listed(
        models.cluster_videos(spark, archive), "video_id", "cluster_no", "distance"
    )
    assert actual[0][1] == actual[1][1] != actual[2][1]
    assert [row[2] for row in actual] == [0, 0, 0]


def test_widely_spaced_class_ids_do_not_collide(spark, tmp_path):
    archive = write_small_archive(
        tmp_path, [Detection(video, (video - 2) * 2**40, 0, 1) for video in range(12)]
    )
    assert listed(models.cluster_videos(spark, archive), "cluster_no") == list(
        range(12)
    )


def test_empty_clusters_are_reinitialized(spark, tmp_path, monkeypatch):
    original_first_sets = clustering._first_sets

    def init_identical_centroids(vectors, order, k):
        return original_first_sets(vectors, order, k).take(
            [0] * k if k == 12 else list(range(k))
        )

    monkeypatch.setattr(clustering, "_first_sets", init_identical_centroids)
    archive = write_small_archive(
        tmp_path, [Detection(video, video % 15, 0, 1) for video in range(30)]
    )
    assert set(listed(models.cluster_videos(spark, archive), "cluster_no")) == set(
        range(12)
    )


def test_face_suggestions_outperform_popularity_baseline(spark, archive, output):
    suggestions = listed(models.suggest_missed_faces(spark, archive, output))
    training_pairs = PAIRS - HOLDOUT_PAIRS
    popularity = Counter(face for _, face in training_pairs)
    by_popularity = sorted(popularity, key=lambda face: (-popularity[face], face))
    baseline_hits = 0
    for video, video_suggestions in group_rows(suggestions, lambda row: row[0]).items():
        _, ranks, faces, scores, hits = map(list, zip(*video_suggestions, strict=True))
        eligible = [
            face for face in by_popularity if (video, face) not in training_pairs
        ]
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert Counter(faces) <= Counter(eligible)
        assert hits == [(video, face) in HOLDOUT_PAIRS for face in faces]
        baseline_hits += sum((video, face) in HOLDOUT_PAIRS for face in eligible[:10])

    hits = sum(row[-1] for row in suggestions)
    assert len(suggestions) == 10 * VIDEOS and hits > 3 * baseline_hits
    assert read_report(output, "face_hits") == {
        "hidden": len(HOLDOUT_PAIRS),
        "hits": hits,
        "baseline_hits": baseline_hits,
    }


def test_holdout_faces_do_not_leak_into_model(spark, archive, tmp_path):
    train_archive = write_small_archive(
        tmp_path,
        recognition_face=[
            row for row in themed_faces() if row[:2] not in HOLDOUT_PAIRS
        ],
    )
    full_df, train_only_df = (
        models.suggest_missed_faces(spark, path).drop("hit")
        for path in (archive, train_archive)
    )
    assert row_multiset(full_df) == row_multiset(train_only_df)


def test_returns_fewer_suggestions_when_few_faces_are_known(spark, tmp_path):
    faces = [
        Detection(1, 1, 0, 1),
        Detection(1, 2, 0, 1),
        Detection(8, 1, 0, 1),
        Detection(8, 2, 0, 1),
    ]
    suggestions_df = models.suggest_missed_faces(
        spark, write_small_archive(tmp_path, recognition_face=faces)
    )
    assert listed(suggestions_df.drop("score")) == [(8, 1, 2, True)]


def test_related_tags_share_a_theme(spark, archive, output):
    related = listed(models.related_tag_embeddings(spark, archive, output))
    assert len(related) == 10 * (THEMES * CLASSES_PER_THEME + 1)
    themed_pairs = [(tag, other) for tag, _, other, _ in related if tag != LONER]
    assert (
        mean(
            other != LONER and theme_of(tag) == theme_of(other)
            for tag, other in themed_pairs
        )
        > 0.95
    )
    embeddings = spark.read.parquet(f"{output}/tag_vectors").collect()
    vectors = {tag: vector / np.linalg.norm(vector) for tag, vector in embeddings}
    assert all(
        similarity == pytest.approx(vectors[tag] @ vectors[other])
        for tag, _, other, similarity in related
    )


@pytest.mark.parametrize("block_ms", [1, 40, 10**6])
def test_sentences_preserve_time_order_for_any_block_size(spark, block_ms):
    rows = [(1, tag, 30 * index) for index, tag in enumerate("abcdefghijklmnop")] + [
        (2, "alone", 0)
    ]
    sentences_df = build_tag_sentences(
        spark.createDataFrame(rows, "video_id int, tag string, begin_ms bigint"),
        8,
        block_ms,
    )
    assert list(map("".join, listed(sentences_df, "tags"))) == [
        "abcdefgh",
        "defghijklmnop",
    ]


def test_injected_outliers_get_the_highest_scores(spark, archive):
    outliers = {row[:4] for row in themed_faces() if row.object_img == OUTLIER_IMAGE}
    scored_df = models.score_spurious_detections(spark, archive)
    top_rows = listed(
        scored_df, "score", "video_id", "class_id", "time_start", "time_end"
    )[-len(outliers) :]
    assert mean(row[1:] in outliers for row in top_rows) > 0.8


def test_each_edge_case_detection_gets_one_finite_score(spark, odd_archive):
    key_columns = ("detector", "video_id", "class_id", "time_start", "time_end", "tag")
    scored = models.score_spurious_detections(spark, odd_archive).toArrow()
    assert row_multiset(scored, *key_columns) == Counter(
        set(row_multiset(run_sql_statement("sightings", odd_archive), *key_columns))
    )
    assert np.isfinite(scored["score"].to_numpy()).all()


@pytest.mark.parametrize(
    ("sentences", "partitions"), [(0, 4), (10, 4), (3000, 6), (20_000, 12)]
)
def test_training_partition_count_scales_with_input(spark, sentences, partitions):
    sentences_df = spark.range(sentences).selectExpr("array_repeat('car', 500) AS tags")
    assert choose_training_partition_count(sentences_df, cores=12) == partitions
