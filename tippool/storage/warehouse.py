"""Warehouse layout: a root directory with raw, staging and mart layers.

Table names match the input data directory, so queries can use ``<root>/raw`` as their input.
"""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import SparkSession

from tippool import schemas
from tippool.storage.files import Location
from tippool.storage.scratch import create_scratch_folder
from tippool.storage.table import Table

LAYERS = ("raw", "staging", "mart")
DEFAULT_NAME = "tippool"

_SUFFIX = ".parquet"
_AUDIT_REQUIRED_COLUMNS = (
    "audit_id",
    *schemas.SHIFT_KEY,
    "snapshot_timestamp",
    "hours_at_snapshot",
    "event_type",
)


class Warehouse:
    """The tables that the batch jobs maintain under ``root``, on any Hadoop file system.

    Each layer maps to a database named ``<name>_<layer>`` in the Spark catalog.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = DEFAULT_NAME):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        journaled_options = {"sorted_by": ["venue_id"], "journaled": True}
        self.shifts = self.table(
            "raw/shifts",
            schemas.SHIFTS,
            required=schemas.SHIFT_KEY,
            **journaled_options,
        )
        self.daily_tips = self.table(
            "raw/daily_tips",
            schemas.DAILY_TIPS,
            required=(*schemas.VENUE_DAY_KEY, "gross_sales"),
            **journaled_options,
        )
        self.audit_log = self.table(
            "raw/audit_log", schemas.AUDIT_LOG, required=_AUDIT_REQUIRED_COLUMNS
        )
        self.employees = self.table(
            "raw/employees",
            schemas.EMPLOYEES,
            required=schemas.EMPLOYEE_KEY,
            date_column=None,
        )
        self.quarantine = self.table(
            "staging/quarantine",
            schemas.QUARANTINE,
            date_column=None,
            subfolders=["dataset"],
        )
        self.daily_payouts = self.table(
            "mart/daily_payouts",
            {**schemas.PAYOUTS, "refreshed": "boolean"},
            **journaled_options,
        )
        self.payout_summary = self.table(
            "mart/payout_summary", schemas.PAYOUT_SUMMARY, date_column=None
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that is deleted on application exit."""
        return cls(
            spark, create_scratch_folder(spark, "warehouse"), f"trial_{uuid4().hex}"
        )

    def table(self, place: str, schema: schemas.Schema, **options) -> Table:
        """Return the table at ``place``, a relative path of the form ``<layer>/<name>``."""
        return Table(self.spark, f"{self.root}/{place}{_SUFFIX}", schema, **options)

    def raw_table(self, name: str) -> Table:
        """Return a raw table by name: ``shifts``, ``daily_tips``, ``audit_log`` or ``employees``."""
        return {
            "shifts": self.shifts,
            "daily_tips": self.daily_tips,
            "audit_log": self.audit_log,
            "employees": self.employees,
        }[name]

    def create_layers(self) -> None:
        for layer in LAYERS:
            Location(self.spark, f"{self.root}/{layer}").make_folder()

    def batch_tables(self) -> list[Table]:
        """Return the batch tables that exist in storage."""
        tables = (table for table in vars(self).values() if isinstance(table, Table))
        return [table for table in tables if Location(self.spark, table.path).exists()]

    def database(self, layer: str) -> str:
        """Create the layer's catalog database if needed and return its quoted name."""
        name = f"`{self.name}_{layer}`"
        location = self._quoted(f"{self.root}/catalog/{layer}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")
        return name

    def register(self) -> None:
        """Register the batch tables in the catalog as ``<name>_<layer>.<table>``.

        New partitions are discovered without re-registering. As with any Parquet table, a session
        that read the table before it changed must run ``REFRESH TABLE``.
        """
        for table in self.batch_tables():
            self.register_table(table, table.path.removesuffix(_SUFFIX).split("/")[-1])

    def register_table(
        self, table: Table, table_name: str, hidden: Collection[str] = ()
    ) -> None:
        qualified_name = f"{self.database(table.path.split('/')[-2])}.{table_name}"
        location = self._quoted(table.path)
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
            return
        # Spark discovers partitions automatically if the partition columns come last.
        columns = [
            column
            for column in table.schema
            if column not in (*table.partition_columns, *hidden)
        ]
        columns += table.partition_columns
        schema = schemas.to_ddl({column: table.schema[column] for column in columns})
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema}) USING parquet LOCATION {location}"
        )

    def _quoted(self, path: str) -> str:
        qualified_path = Location(self.spark, path).full_address()
        return "'" + qualified_path.replace("\\", "\\\\").replace("'", "\\'") + "'"
