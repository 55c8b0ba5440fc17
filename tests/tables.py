"""Helpers for building small input datasets and for reading and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelmart import schemas
from reelmart.plain_sql import statement
from reelmart.sources.table import Table

INPUT_SCHEMAS = {
    "topics": schemas.TOPICS,
    "run_log": schemas.RUN_LOG,
    "search_candidates": schemas.SEARCH_CANDIDATES,
    "search_responses": schemas.SEARCH_RESPONSES,
    "video_responses": schemas.DETAIL_RESPONSES,
    "channel_responses": schemas.DETAIL_RESPONSES,
    "staged_videos": schemas.STAGED_VIDEOS,
    "staged_channels": schemas.STAGED_CHANNELS,
    "staged_queries": schemas.STAGED_PAIRS,
    "prior_channels": schemas.DIM_CHANNEL,
    "prior_dates": schemas.PRIOR_DATES,
    "prior_channel_stats": schemas.FACT_CHANNEL_STAT,
    "stored_videos": schemas.STORED_VIDEOS,
    "stored_video_stats": schemas.FACT_VIDEO_STAT,
    "quarantined_rows": schemas.QUARANTINED_ROWS,
    "takedown_channels": schemas.TAKEDOWN_CHANNELS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_parquet_file(path, table_name, rows):
    """Write dict rows to one Parquet file with the table's schema; missing columns are null."""
    columns = [column.split() for column in INPUT_SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder, **tables):
    """Create any missing input tables, empty unless rows are given, and return the folder path."""
    for name in INPUT_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if not path.exists():
            write_parquet_file(path, name, tables.get(name, ()))
    return str(folder)


def write_landing_file(folder, table_name, rows):
    """Add one Parquet file to the table's landing directory."""
    directory = Path(folder) / f"{table_name}.parquet"
    write_parquet_file(
        directory / f"{len(list(directory.glob('*')))}.parquet", table_name, rows
    )


def hit(video_id, channel_id):
    return {"id": {"videoId": video_id}, "snippet": {"channelId": channel_id}}


def video_item(video_id, channel_id, views="10", likes="1", duration="PT1M", **snippet):
    defaults = {
        "title": video_id,
        "description": "",
        "publishedAt": "2024-02-12T09:00:00Z",
    }
    return {
        "id": video_id,
        "snippet": {**defaults, "channelId": channel_id, **snippet},
        "statistics": {"viewCount": views, "likeCount": likes},
        "contentDetails": {"duration": duration},
    }


def channel_item(channel_id, subscribers="1000", videos="1", **snippet):
    defaults = {
        "title": channel_id,
        "description": "",
        "publishedAt": "2020-01-05T08:00:00Z",
    }
    return {
        "id": channel_id,
        "snippet": {**defaults, **snippet},
        "statistics": {"subscriberCount": subscribers, "videoCount": videos},
    }


def make_response(response_id, items, batch_id=1, at="2024-03-01 12:00:00", topic=None):
    return {
        "response_id": response_id,
        "batch_id": batch_id,
        "fetched_at": utc(at),
        "query_text": topic,
        "body": json.dumps({"items": items}),
    }


def run_sql(folder, sql):
    """Run a DuckDB query against the folder's input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table):
    """Collect a DataFrame or Arrow table as sorted tuples, with naive UTC timestamps."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        column.cast(_normalize_arrow_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_row_sort_key)


def collect_layer_rows(layer):
    """Return the rows of every table in a mart or staging layer, keyed by table name."""
    return {table.name: collect_sorted_rows(table.read()) for table in layer.tables}


@contextmanager
def failing_write(name, after=0, once_stored=False):
    """Fail a write to table ``name`` after ``after`` successes and expect the block to raise.

    If ``once_stored`` is set, the failure is injected just after the rows are written.
    """
    attempts = count()

    def inject_failure(original_write):
        def wrapper(table, df):
            should_fail = table.name == name and next(attempts) == after
            if once_stored or not should_fail:
                original_write(table, df)
            if should_fail:
                raise OSError("storage went away")

        return wrapper

    with (
        patch.object(Table, "append", inject_failure(Table.append)),
        patch.object(Table, "replace", inject_failure(Table.replace)),
        pytest.raises(Exception, match="storage went away"),
    ):
        yield


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual = actual.toArrow()
    assert _normalize_schema(actual) == _normalize_schema(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_reference_sql(actual, folder, name):
    assert_same_table(actual, run_sql(folder, statement(name)))


def _normalize_arrow_type(data_type):
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _normalize_schema(table):
    return [(field.name, _normalize_arrow_type(field.type)) for field in table.schema]


def _row_sort_key(row):
    return [
        (0,) if value is None else (1,) if value != value else (2, value)
        for value in row
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (a != a and b != b)
    return a == b
