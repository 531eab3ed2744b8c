"""Helpers for building small input tables and comparing results regardless of row order."""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tagreel.sources.schemas import CLASSES, DETECTION_TABLES, SCHEMAS, VIDEOS
from tagreel.statements import build_statement

BEHAVIORS, FACES, OBJECTS, SCENES = DETECTION_TABLES.values()
MARCH = datetime(2024, 3, 1, tzinfo=UTC)
JULY = datetime(2024, 7, 1, tzinfo=UTC)


class Detection(NamedTuple):
    media_id: int | None
    class_id: int | None
    time_start: int | None
    time_end: int | None
    object_img: str | None = "still.jpg"
    detected_at: datetime = MARCH

    @property
    def is_valid(self) -> bool:
        return None not in self[:4] and 0 <= self.time_start <= self.time_end


class TagClass(NamedTuple):
    class_id: int | None
    class2_name: str | None
    class_type: str | None = "2"
    class1_name: str | None = "things"


class Video(NamedTuple):
    video_id: int | None
    video_name: str | None = "Pilot"
    category: str | None = "series"
    classify: str | None = "crime"
    area: str | None = "north"
    release_time: str | None = "2019"
    original_url: str | None = "https://media.example/pilot.mp4"


class Search(NamedTuple):
    search_id: int
    all_tags: list | None
    none_tags: list | None = None
    category: str | None = None
    area: str | None = None
    min_length_ms: int | None = None
    wanted_slots: int | None = 10


class Request(NamedTuple):
    request_id: int
    video_id: int | None
    requested_at: datetime = MARCH


class StoredCut(NamedTuple):
    cut_key: str
    doc: str | None


def write_tables(
    directory: Path | str, tables: Mapping[str, Sequence[NamedTuple]]
) -> str:
    """Append one Parquet file to each given table under ``directory`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(directory, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            [row._asdict() for row in rows], to_arrow_schema(SCHEMAS[name])
        )
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(
            table_dir / f"part-{uuid.uuid4().hex}.parquet"
        )
    return str(directory)


def write_small_archive(
    directory: Path, objects: Sequence[Detection] = (), **tables: Sequence[NamedTuple]
) -> str:
    """Write all input tables to a new archive, defaulting to videos 1-3 and classes 1-3 (car, cup, dog)."""
    defaults = {
        OBJECTS: objects,
        CLASSES: [TagClass(1, "car"), TagClass(2, "cup"), TagClass(3, "dog")],
        VIDEOS: [Video(1), Video(2), Video(3)],
    }
    return write_tables(
        directory / f"archive-{uuid.uuid4().hex}",
        dict.fromkeys(SCHEMAS, ()) | defaults | tables,
    )


def run_sql_statement(name: str, directory: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the tables in ``directory``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(directory, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(build_statement(name)).to_arrow_table()


def row_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count the occurrences of each row as a tuple of the given columns (all columns by default)."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = (
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    )
    return Counter(zip(*values, strict=True))


def listed(data: DataFrame | pa.Table, *columns: str) -> list:
    """Collect rows as tuples in ascending order, nulls last. Return scalars if exactly one column is requested."""
    sorted_rows = sorted(
        row_multiset(data, *columns).elements(),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def group_rows(rows: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    """Group rows by key, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def read_report(output_dir: str, name: str) -> dict:
    """Read the metrics from a job's JSON report. Exactly one report with this name must exist."""
    (path,) = Path(output_dir, "reports").glob(f"{name}-*.json")
    return json.loads(path.read_text())


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[pytest.Item, Future]]:
    """Call ``run_case`` with each selected test's parameters, four at a time, and yield the futures keyed by test.

    Use as the body of a module-scoped fixture. Jobs on tiny tables mostly wait on stage scheduling,
    so several can share the available cores.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {test: pool.submit(run_case, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


def _normalize_value(column: str, value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, list):
        return tuple(value)
    if column == "doc":
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except (TypeError, ValueError):
            return value
    return value
