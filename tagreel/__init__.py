"""Turn video recognition results into tagged cuts and ad inventory with Spark."""

from tagreel.plans.rules import CutRules
from tagreel.session import build_session
from tagreel.sources.jdbc import Database
from tagreel.sources.settings import source_from_file, target_from_file
from tagreel.sources.storage import scratch_space
from tagreel.sources.tables import Folder, SplitSource, Tables, open_tables

__all__ = [
    "CutRules",
    "Database",
    "Folder",
    "SplitSource",
    "Tables",
    "build_session",
    "open_tables",
    "scratch_space",
    "source_from_file",
    "target_from_file",
]
