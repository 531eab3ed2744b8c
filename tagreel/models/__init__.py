"""Models trained on detections: genre prediction, video clustering, tag embeddings and detector error analysis."""

from tagreel.models.embeddings import related_tag_embeddings
from tagreel.models.faces import suggest_missed_faces
from tagreel.models.genres import predict_video_genre
from tagreel.models.segments import cluster_videos
from tagreel.models.spurious import score_spurious_detections

__all__ = [
    "cluster_videos",
    "predict_video_genre",
    "related_tag_embeddings",
    "score_spurious_detections",
    "suggest_missed_faces",
]
