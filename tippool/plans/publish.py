"""Publish the models to the Spark catalog so analysts can query them from their own sessions.

Persistent views must be defined in SQL, so the five models are reimplemented here. They read the
raw folders directly, so new loads are visible immediately, even in sessions that queried them
before.
"""

from tippool.functions.text import WHITE_SPACE
from tippool.settings import GRATUITY_RATE
from tippool.storage.files import Location
from tippool.storage.table import Table
from tippool.storage.warehouse import Warehouse

PAYOUT_TABLE = "fct_daily_employee_payouts"

# Listed in dependency order. abs(x) < {infinity} checks that a double is finite.
_VIEWS = {
    "stg_shifts": """
        SELECT * FROM (
            SELECT venue_id, shift_date, {name} AS employee_name, clock_in, clock_out,
                coalesce(
                    if(abs(hours_worked) < {infinity}, hours_worked, NULL),
                    rint((clock_out - clock_in) div INTERVAL 1 MINUTE * 100 / 60) / 100,
                    0
                ) AS hours_worked,
                coalesce(is_mid_shift_clockout, false) AS is_mid_shift_clockout, loaded_at
            FROM {shifts}
        )
        WHERE hours_worked > 0
    """,
    "stg_daily_tips": """
        SELECT venue_id, shift_date, gross_sales, cash_tips, credit_tips,
            round(gross_sales * {rate} * 100) / 100 AS auto_gratuity_amount,
            round((gross_sales * {rate} + cash_tips + credit_tips) * 100) / 100 AS total_tip_pool,
            loaded_at
        FROM (
            SELECT venue_id, shift_date, gross_sales, loaded_at,
                if(abs(cash_tips) < {infinity}, cash_tips, 0) AS cash_tips,
                if(abs(credit_tips) < {infinity}, credit_tips, 0) AS credit_tips
            FROM {daily_tips}
            WHERE abs(gross_sales) < {infinity}
        )
    """,
    "stg_audit_log": """
        SELECT audit_id, venue_id, {name} AS employee_name, shift_date, snapshot_timestamp,
            clock_in, clock_out, hours_at_snapshot, event_type, loaded_at
        FROM {audit_log}
    """,
    "int_daily_tip_pool": "SELECT * EXCEPT (loaded_at) FROM {staging}.stg_daily_tips",
    "int_employee_daily_hours": """
        SELECT venue_id, shift_date, employee_name,
            double(coalesce(sum(try_cast(hours_worked AS decimal(28, 6))), 0))
                + sum(if(hours_worked >= 1e22, hours_worked, 0)) AS hours_worked,
            count(*) AS shift_count
        FROM {staging}.stg_shifts
        GROUP BY venue_id, shift_date, employee_name
    """,
}


def publish_views(warehouse: Warehouse, rate: float = GRATUITY_RATE) -> None:
    """Create or replace the five views in the database ``<warehouse name>_staging``.

    The views live in the catalog, so with a metastore they persist across applications.
    """
    staging_db = warehouse.database("staging")
    params = {
        "shifts": _parquet_scan_sql(warehouse.shifts),
        "daily_tips": _parquet_scan_sql(warehouse.daily_tips),
        "audit_log": _parquet_scan_sql(warehouse.audit_log),
        "staging": staging_db,
        "name": f"btrim(employee_name, string(X'{WHITE_SPACE.encode().hex()}'))",
        "rate": f"double('{rate}')",
        "infinity": "double('inf')",
    }
    for name, sql in _VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {staging_db}.{name} AS {sql.format(**params)}"
        )


def publish_tables(warehouse: Warehouse) -> None:
    """Register the stored tables, exposing payouts as ``<warehouse name>_mart.PAYOUT_TABLE``."""
    warehouse.register()
    warehouse.register_table(
        warehouse.daily_payouts, PAYOUT_TABLE, hidden=["refreshed"]
    )


def _parquet_scan_sql(table: Table) -> str:
    table.ensure_a_file()
    uri = Location(table.spark, table.path).full_address().replace("`", "``")
    columns = ", ".join(
        f"CAST({col} AS {dtype}) AS {col}" for col, dtype in table.schema.items()
    )
    return f"(SELECT {columns} FROM parquet.`{uri}`)"
