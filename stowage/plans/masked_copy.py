"""A copy of the driver tables for test use, without personal data but with working joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.masking import masked_number, masked_text
from stowage.session import read_table


def masked_tables(tables: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """drivers, timesheet and truck_events with driver numbers, names and social security numbers replaced.

    Replacements depend on the value and ``secret`` only, so tables that are copied
    later, or in part, still join with earlier copies. Whoever knows the secret can
    test guesses; keep it away from the copy.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    driver = masked_number(F.col("driverid"), f"{secret}/driver", "int")

    def name(column: str):
        return masked_text(F.col(column), f"{secret}/name")

    ssn = masked_number(F.col("ssn"), f"{secret}/ssn")
    # The key of an event begins with its driver's number.
    rest = F.regexp_extract("eventkey", r"(?s)\A[^|]*(.*)\z", 1)
    key = F.when(F.col("eventkey").isNotNull(), F.concat(F.coalesce(driver.cast("string"), F.lit("")), rest))
    return {
        "drivers": tables["drivers"].withColumns({"driverid": driver, "name": name("name"), "ssn": ssn}),
        "timesheet": tables["timesheet"].withColumns({"driverid": driver}),
        "truck_events": tables["truck_events"].withColumns(
            {"driverid": driver, "eventkey": key, "drivername": name("drivername")}
        ),
    }


def write_masked_copy(spark: SparkSession, data_dir: str, database: str, secret: str) -> None:
    """Write the masked tables into ``database``, each under its own name."""
    tables = {name: read_table(spark, data_dir, name) for name in ("drivers", "timesheet", "truck_events")}
    for name, masked in masked_tables(tables, secret).items():
        masked.write.format("parquet").saveAsTable(f"{database}.{name}")
