"""Entity resolution: group each venue's name variants into employees."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, expr

from tippool.functions.numbers import sum_hours
from tippool.operators.names.variants import list_spellings, list_templates
from tippool.operators.pay.hours import read_staged_shifts
from tippool.operators.skew.components import connected_components
from tippool.operators.skew.joins import skew_join
from tippool.schemas import EMPLOYEE_KEY


def resolve_identities(spellings: DataFrame) -> DataFrame:
    """Map each name to the most frequent name in its connected component of single-edit variants.

    Forms that share a template are each linked to the minimum form rather than pairwise. They
    differ by one character, so the alphabet size bounds each window partition.
    """
    node = concat_ws(":", "venue_id", "form")
    template_window = Window.partitionBy("venue_id", "wildcard", "template")
    edges = list_templates(spellings).select(
        node.alias("a"),
        concat_ws(":", "venue_id", F.min("form").over(template_window)).alias("b"),
    )
    members = (
        spellings.withColumn("node", node)
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    identities = members.groupBy("component").agg(
        expr("min((-shifts, employee_name)).employee_name AS canonical_name"),
        count("*").alias("name_count"),
        sum_hours().alias("person_hours"),
    )
    return skew_join(members, identities, ["component"]).select(
        *EMPLOYEE_KEY, "canonical_name", "name_count", "person_hours"
    )


def employee_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name variant with its canonical name and the employee's total hours."""
    return resolve_identities(list_spellings(read_staged_shifts(spark, data_dir)))
