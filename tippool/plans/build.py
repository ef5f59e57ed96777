"""Run a full rebuild of the mart from the raw tables."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tippool.operators.pay.models import Models, derive_models
from tippool.operators.reports.weekly import summarise_payouts
from tippool.plans.publish import publish_tables, publish_views
from tippool.plans.refresh import building_in_full
from tippool.schemas import RAW_TABLES
from tippool.session import run_concurrently
from tippool.settings import GRATUITY_RATE
from tippool.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_warehouse_models(
    warehouse: Warehouse, rate: float = GRATUITY_RATE, by_date: bool = False
) -> Models:
    """Derive the models from the current contents of the warehouse's raw tables."""
    return derive_models(
        *(warehouse.raw_table(name).read() for name in RAW_TABLES), rate, by_date
    )


def read_stored_payouts(warehouse: Warehouse) -> DataFrame:
    """Read the payouts as of the latest build or refresh."""
    return warehouse.daily_payouts.read().drop("refreshed")


def build_warehouse(warehouse: Warehouse, rate: float = GRATUITY_RATE) -> Models:
    """Rebuild the payouts from the raw tables and publish all models to the catalog."""
    with building_in_full(warehouse, rate):
        models = read_warehouse_models(warehouse, rate, by_date=True)
        built_models, _ = run_concurrently(
            warehouse.spark,
            lambda: build_payouts(warehouse, models),
            lambda: publish_views(warehouse, rate),
        )
    publish_tables(warehouse)
    return built_models


def build_payouts(warehouse: Warehouse, models: Models) -> Models:
    """Register session views, write the payout table and return models backed by that table."""
    models.publish_views()
    payouts = models.daily_payouts.withColumn("refreshed", lit(False))
    table = warehouse.daily_payouts
    write_result = (table.as_laid_out() if models.by_date else table).replace_all(
        payouts
    )
    log.info("Built %d payouts on %d dates", write_result.rows, len(write_result.dates))
    return replace(models, daily_payouts=read_stored_payouts(warehouse))


def build_summary(
    warehouse: Warehouse, payouts: DataFrame, venues: DataFrame
) -> DataFrame:
    """Overwrite the dashboard's summary table and return it."""
    warehouse.payout_summary.replace_all(summarise_payouts(payouts, venues))
    return warehouse.payout_summary.read()
