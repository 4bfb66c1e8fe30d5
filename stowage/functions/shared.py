"""Cleaning rules stored in the catalog as SQL functions.

Every session that uses the catalog can call them by name. They are part of the query
that calls them, so no Python runs for them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLEAN = r"regexp_replace(value, r'\A[\x00-\x20]+|[\x00-\x20]+\z', '')"

#: Name -> (description, SQL expression of ``value``, a STRING).
CLEANING_RULES = {
    "clean_text": ("The text without characters up to U+0020 at both ends", CLEAN),
    "iso_date": (
        "A month/day/year date as yyyy-MM-dd; NULL for other texts and impossible dates",
        rf"CASE WHEN {CLEAN} RLIKE r'\A[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}\z' "
        rf"THEN CAST(try_to_date({CLEAN}, 'M/d/yyyy') AS STRING) END",
    ),
}


def store_functions(spark: SparkSession, database: str) -> list[str]:
    """Create or replace the cleaning rules in ``database`` and return their full names."""
    names = []
    for name, (comment, body) in CLEANING_RULES.items():
        names.append(f"{database}.{name}")
        spark.sql(f"CREATE OR REPLACE FUNCTION {names[-1]}(value STRING) RETURNS STRING COMMENT '{comment}' RETURN {body}")
    return names
