"""Lazy DataFrame plans shared across jobs: valid detections, tags, islands, cuts and rejects."""
