"""Catalog tables in the session's table catalog: a database with the catalog and
its two activity logs as Parquet tables at a chosen location."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from ..schema import CATALOG_SCHEMA, INTERACTION_SCHEMA, SEARCH_SCHEMA

TABLES = {
    "titles": CATALOG_SCHEMA,
    "user_interactions": INTERACTION_SCHEMA,
    "recommendation_logs": SEARCH_SCHEMA,
}

LOG_TABLES = ("user_interactions", "recommendation_logs")

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def ensure_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and the three tables when absent (existing ones are left
    as they are); returns the qualified table names."""
    if not _NAME.match(database):
        raise ValueError(f"not a plain database name: {database!r}")
    root = location.rstrip("/").replace("'", "''")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    names = []
    for name, schema in TABLES.items():
        # The logs are partitioned by UTC day, as the log writers lay them out.
        partitioned = name in LOG_TABLES
        columns = schema.toDDL() + (", day DATE" if partitioned else "")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet "
            + ("PARTITIONED BY (day) " if partitioned else "")
            + f"LOCATION '{root}/{name}'"
        )
        names.append(f"{database}.{name}")
    return names
