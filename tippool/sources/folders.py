"""Read exports from a directory tree into the ``csv_files`` and ``sheet_tabs`` schemas.

The layout is ``<root>/<venue_id>/[<folder>/]<file>``. A single restaurant can omit the venue level
and pass its ``venue_id`` instead; otherwise files outside a venue directory get a null venue ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, expr, lit, split, substr, xxhash64

from tippool.functions.times import to_utc
from tippool.storage.files import Location

MAIN_FOLDER = "main"


def read_csv_folder(
    spark: SparkSession, root: str, venue_id: int | None = None
) -> DataFrame:
    """Read all ``.csv`` files under ``root`` into the ``csv_files`` schema."""
    return _read_files(spark, root, "*.csv", venue_id)


def read_sheet_folder(
    spark: SparkSession, root: str, venue_id: int | None = None
) -> DataFrame:
    """Read all ``<tab name>.json`` files under ``root`` into the ``sheet_tabs`` schema.

    Each file is a JSON object with the cell grid in ``values``, as returned by spreadsheet APIs.
    """
    return _read_files(spark, root, "*.json", venue_id).selectExpr(
        "file_id AS fetch_id",
        "venue_id",
        "left(file_name, length(file_name) - length('.json')) AS tab_name",
        "received_at AS fetched_at",
        "from_json(content, 'values array<array<string>>').values AS grid",
    )


def _read_files(
    spark: SparkSession, root: str, pattern: str, venue_id: int | None
) -> DataFrame:
    """Read matching files, hashing path and modification time to give each version its own ID."""
    root = Location(spark, root).full_address()
    folder_start = 2 if venue_id is None else 1
    venue = expr("try_cast(steps[0] AS bigint)") if venue_id is None else lit(venue_id)
    folder_sql = (
        f"array_join(slice(steps, {folder_start}, size(steps) - {folder_start}), '/')"
    )
    relative_path = substr("path", lit(len(f"{root}/") + 1))
    return (
        spark.read.load(
            root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )
        .withColumn("steps", split(relative_path, "/"))
        .withColumn("venue_id", venue.cast("bigint"))
        .select(
            xxhash64("venue_id", "steps", "modificationTime").alias("file_id"),
            "venue_id",
            expr(f"coalesce(nullif({folder_sql}, ''), '{MAIN_FOLDER}') AS folder"),
            element_at("steps", -1).alias("file_name"),
            to_utc(col("modificationTime")).alias("received_at"),
            expr("make_valid_utf8(string(content)) AS content"),
        )
    )
