"""Idempotent writes of typed rows and rejected responses to staging."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from reelmart.operators.keys import max_stored_value
from reelmart.session import run_concurrently
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import ITEM_KEY, deduplicate_items
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Staged, Staging, in_batches


def bootstrap_staging(staging: Staging) -> None:
    """Initialize missing staging tables from any rows another tool wrote to the staging folder.

    Readers prefer a stored table over an input dataset, so an empty table would shadow those rows.
    """
    inputs = Inputs(staging.spark, staging.folder)
    missing_tables = [
        table
        for table in staging.staged_tables
        if inputs.has(table.name) and not table.exists()
    ]
    if missing_tables:
        seed_data = dict(zip(staging.staged_tables, inputs.staged))
        run_concurrently(
            staging.spark,
            *(partial(table.create, seed_data[table]) for table in missing_tables)
        )


def quarantine_responses(
    staging: Staging, rejects: DataFrame, batches: Sequence[int] | None = None
) -> None:
    """Append the malformed response bodies and invalid items that are not already quarantined.

    If ``batches`` is given, existing rejects from other batches are not scanned.
    """
    batch_filter = None if batches is None else in_batches(batches)
    key_columns = ["source", *ITEM_KEY]
    staging.rejects.append(
        staging.rejects.missing(deduplicate_items(rejects), key_columns, batch_filter)
    )


def stage_items(
    table: Table, items: DataFrame, batches: Sequence[int], order: Sequence[str] = ()
) -> None:
    """Append the given batches' items that are not yet staged, assigning row ids in ``order``."""
    new_items = table.missing(items, ["batch_id", *ITEM_KEY], in_batches(batches))
    if order:
        new_items = new_items.orderBy(*order)
    # Row ids increase across loads, so the latest load holds the maximum. Ids are assigned by the
    # task that writes the rows, so a retried task reuses its own range.
    row_id = (
        max_stored_value(table.read_newest(), "row_id")
        + 1
        + monotonically_increasing_id()
    )
    table.append(new_items.withColumn("row_id", row_id))


def write_to_staging(
    staging: Staging, selected: Staged, batches: Sequence[int]
) -> None:
    """Append the given batches' selected videos, channels and pairs to staging."""
    bootstrap_staging(staging)
    new_pairs = staging.pairs.missing(
        selected.pairs, staging.pairs.schema.names, in_batches(batches)
    )
    run_concurrently(
        staging.spark,
        partial(stage_items, staging.videos, selected.videos, batches),
        partial(stage_items, staging.channels, selected.channels, batches),
        partial(staging.pairs.append, new_pairs),
    )
