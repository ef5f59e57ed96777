"""Fuzzy matching of employee names within a venue (edit distance <= 1) without a cross join.

A template is a name with a wildcard that either replaces one character or is inserted. Two
distinct names have edit distance 1 if and only if they share a template, so an equi-join on
templates finds every match with no false positives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tippool.functions.numbers import sum_hours
from tippool.functions.text import fold
from tippool.operators.pay.hours import read_staged_shifts
from tippool.schemas import EMPLOYEE_KEY
from tippool.storage.scratch import materialize

# Templates up to this length are compared as text, longer ones by their SHA-256 digest.
_MAX_UNHASHED_LENGTH = 64


def list_spellings(staged_df: DataFrame) -> DataFrame:
    """Return each venue's distinct non-empty names with their ``shifts`` and ``hours_worked``.

    ``folded`` is the normalized name. ``form`` is its join key, hashed if long to bound key size.
    """
    join_key = expr(
        f"if(length(folded) < {_MAX_UNHASHED_LENGTH}, folded, sha2(folded, 256))"
    )
    spellings_df = (
        staged_df.groupBy(*EMPLOYEE_KEY)
        .agg(count("*").alias("shifts"), sum_hours().alias("hours_worked"))
        .withColumn("folded", fold("employee_name"))
        .filter("employee_name <> ''")
        .withColumn("form", join_key)
    )
    return materialize(spellings_df, "spellings")


def list_templates(spellings_df: DataFrame) -> DataFrame:
    """Generate the ``(venue_id, form, wildcard, template)`` rows for each normalized name.

    ``wildcard`` is the wildcard position and ``template`` is the surrounding text. Building every
    template in full is quadratic in name length, which is costly for pasted free text. Long
    templates are therefore split into blocks of about sqrt(length) characters, and the text outside
    a block is hashed once for all wildcard positions inside it.
    """
    forms_df = spellings_df.select("venue_id", "form", "folded").distinct()
    # "inserted" is 1 for an insertion and 0 for a substitution.
    edits_df = (
        forms_df.selectExpr("*", "explode(array(0, 1)) AS inserted")
        .withColumn("size", expr("length(folded) + inserted"))
        .withColumn("width", expr(f"greatest({_MAX_UNHASHED_LENGTH}, int(sqrt(size)))"))
    )
    outside_sql = "left(folded, start) || substr(folded, start + width - inserted + 1)"
    blocks_df = edits_df.selectExpr(
        "*", "explode(sequence(0, size - 1, width)) AS start"
    ).selectExpr(
        "venue_id",
        "form",
        "inserted",
        "start",
        "substr(folded, start + 1, width - inserted) AS block",
        f"if(size > width, sha2({outside_sql}, 256), NULL) AS outside",
    )
    inside_sql = "left(block, place) || substr(block, place + 2 - inserted)"
    return blocks_df.selectExpr(
        "*", "explode(sequence(0, length(block) + inserted - 1)) AS place"
    ).selectExpr(
        "venue_id",
        "form",
        "start + place AS wildcard",
        f"if(outside IS NULL, {inside_sql}, sha2(outside || {inside_sql}, 256)) AS template",
    )


def find_similar_name_pairs(spellings_df: DataFrame) -> DataFrame:
    """Return name pairs within a venue whose normalized forms have edit distance 0 or 1."""
    # Force a sort-merge join: Spark underestimates the exploded templates and would broadcast them.
    templates_df = list_templates(spellings_df).hint("merge")
    fuzzy_matches_df = (
        templates_df.withColumnRenamed("form", "form_a")
        .join(
            templates_df.withColumnRenamed("form", "form_b"),
            ["venue_id", "wildcard", "template"],
        )
        .filter("form_a < form_b")
        .select("venue_id", "form_a", "form_b")
    )
    exact_matches_df = spellings_df.selectExpr(
        "venue_id", "form AS form_a", "form AS form_b"
    )
    return (
        fuzzy_matches_df.union(exact_matches_df)
        .distinct()
        .join(_select_join_side(spellings_df, "a"), ["venue_id", "form_a"])
        .join(_select_join_side(spellings_df, "b"), ["venue_id", "form_b"])
        .filter("form_a <> form_b OR name_a < name_b")
        .selectExpr(
            "venue_id",
            "least(name_a, name_b) AS name_a",
            "greatest(name_a, name_b) AS name_b",
            "if(form_a = form_b, 0, 1) AS distance",
        )
    )


def _select_join_side(spellings_df: DataFrame, side: str) -> DataFrame:
    return spellings_df.selectExpr(
        "venue_id", f"form AS form_{side}", f"employee_name AS name_{side}"
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name pairs within a venue that likely refer to the same employee."""
    return find_similar_name_pairs(list_spellings(read_staged_shifts(spark, data_dir)))
