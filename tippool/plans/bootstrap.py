"""Initialise a warehouse and load historical data into it."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tippool.schemas import RAW_TABLES
from tippool.session import run_concurrently
from tippool.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def bootstrap(
    warehouse: Warehouse, history: Mapping[str, DataFrame] | None = None
) -> list[str]:
    """Create the warehouse layers and any missing raw tables, and return the new tables' names.

    Each new table is populated from ``history``; a null in a required column fails that table's
    entire load. A table counts as created only once fully loaded, so rerunning after an
    interruption completes the remaining tables and skips the finished ones.
    """
    warehouse.create_layers()
    initial_data = {**dict.fromkeys(RAW_TABLES), **(history or {})}
    tasks = [
        partial(warehouse.raw_table(name).create, df)
        for name, df in initial_data.items()
    ]
    results = run_concurrently(warehouse.spark, *tasks)
    created = [name for name, is_new in zip(initial_data, results) if is_new]
    if created:
        log.info("Created %s in %s", ", ".join(created), warehouse.root)
    return created
