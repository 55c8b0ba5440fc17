"""Helpers for capturing and inspecting the physical plans of a job's intermediate steps."""

import re
from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


@contextmanager
def plans_of_writes():
    """Capture the physical plan of every Parquet write inside the ``with`` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def count_table_scans(plans):
    """Count file scans by table name. Paths in the plans must not be truncated."""
    scan_pattern = r"FileScan .*?Location: .*?\[[^,\]]*/(\w+)(?:\.parquet|/version=)"
    return Counter(re.findall(scan_pattern, "\n".join(plans)))


def get_broadcast_join_keys(plans):
    """Return the column names used by any broadcast hash join in the plans."""
    joins = re.findall(r"BroadcastHashJoin .*", "\n".join(plans))
    return set(re.findall(r"(\w+)#\d+", " ".join(joins)))


def measure_broadcast_sizes(df):
    """Execute ``df`` and return the in-memory size in bytes of each broadcast table."""

    def iter_broadcast_sizes(node):
        if node.nodeName() == "BroadcastExchange":
            yield node.metrics().apply("dataSize").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_broadcast_sizes(node.plan())
        for i in range(node.children().size()):
            yield from iter_broadcast_sizes(node.children().apply(i))

    df.collect()
    return list(
        iter_broadcast_sizes(df._jdf.queryExecution().executedPlan().executedPlan())
    )
