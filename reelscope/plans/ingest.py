"""Loading, ingesting and merging jobs, and the validated log writers.

Each job that writes takes an output folder and, when none is given, uses a fresh
folder under the cluster's shared root; it returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.catalog_merge import export_diff
from ..operators.hygiene import hygiene_report
from ..schema import CATALOG_COLUMNS
from ..session import fresh_dir
from ..sources import logs
from ..sources.catalog import ingest_exports, load_catalog, read_table, read_titles, table_path
from ..sources.merged import merge_into_catalog, merge_into_history
from ..sources.store import load_report
from ..sources.store import refresh_store as refresh
from .catalog import FILLED_TITLES_SQL


def load_filled_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The filled catalog from the titles table, or from the export when the table
    is unreadable or empty, written as a table."""
    catalog = load_catalog(spark, table_path(data_dir, "titles"), table_path(data_dir, "title_exports"))
    out_dir = out_dir or fresh_dir(spark, "catalog")
    catalog.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


LOAD_CATALOG_SQL = f"SELECT *, false AS is_fallback FROM ({FILLED_TITLES_SQL})"


def ingest_title_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated export lines written to ``<out>/lines``; lines without an
    id written to ``<out>/quarantine``."""
    good, quarantine = ingest_exports(read_table(spark, data_dir, "title_exports"))
    out_dir = out_dir or fresh_dir(spark, "title_exports")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    good.write.mode("overwrite").parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines")


def typed_exports_sql(where: str = "TRUE") -> str:
    cols = []
    for c in CATALOG_COLUMNS:
        src = '"cast"' if c == "cast_members" else c
        if c in ("release_year", "year_added"):
            cols.append(f"TRY_CAST(trunc(TRY_CAST(trim({src}) AS DECIMAL(38, 6))) AS INTEGER) AS {c}")
        else:
            cols.append(f"{src} AS {c}")
    return f"SELECT {', '.join(cols)}, exported_at FROM title_exports WHERE {where}"


_HAS_ID = "show_id IS NOT NULL AND trim(show_id) <> ''"

INGEST_TITLE_EXPORTS_SQL = f"SELECT DISTINCT * FROM ({typed_exports_sql(_HAS_ID)})"

_LATEST_EXPORT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY exported_at DESC) AS rn FROM ({typed_exports_sql(_HAS_ID)}))
WHERE rn = 1
"""


def upsert_catalog_from_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the newest export line of each title into the merged catalog at ``out_dir``,
    which starts from the titles table, and return it. Merging the same export again
    changes nothing."""
    out_dir = out_dir or fresh_dir(spark, "catalog_merged")
    exports = read_table(spark, data_dir, "title_exports")
    return merge_into_catalog(spark, read_titles(spark, data_dir), exports, out_dir)


UPSERT_CATALOG_FROM_EXPORTS_SQL = f"""
WITH l AS ({_LATEST_EXPORT_SQL})
SELECT {', '.join(CATALOG_COLUMNS)}, 'export' AS source, exported_at AS updated_at FROM l
UNION ALL
SELECT {', '.join('t.' + c for c in CATALOG_COLUMNS)}, 'titles', NULL FROM titles t
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.show_id = t.show_id)
"""


def catalog_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the export into the history of every title at ``out_dir``, which starts from
    the titles table, and return all versions with the times between which each held."""
    out_dir = out_dir or fresh_dir(spark, "catalog_history")
    return merge_into_history(spark, read_titles(spark, data_dir), read_table(spark, data_dir, "title_exports"), out_dir)


_VALUES = [c for c in CATALOG_COLUMNS if c != "show_id"]

CATALOG_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT {', '.join(CATALOG_COLUMNS)}, exported_at AS valid_from FROM ({typed_exports_sql(_HAS_ID)})
           UNION ALL SELECT {', '.join(CATALOG_COLUMNS)}, NULL FROM titles),
c AS (SELECT *, row_number() OVER w = 1 OR ({' OR '.join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _VALUES)}) AS changed
      FROM e WINDOW w AS (PARTITION BY show_id ORDER BY valid_from NULLS FIRST))
SELECT show_id, (row_number() OVER w)::INT AS version, {', '.join(_VALUES)}, valid_from, lead(valid_from) OVER w AS valid_to
FROM c WHERE changed WINDOW w AS (PARTITION BY show_id ORDER BY valid_from NULLS FIRST)
"""


def catalog_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the newest export line of each title changes against the catalog."""
    return export_diff(read_titles(spark, data_dir), read_table(spark, data_dir, "title_exports"))


_CHANGED = ", ".join(
    f"CASE WHEN t.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in CATALOG_COLUMNS if c != "show_id"
)

CATALOG_EXPORT_DIFF_SQL = f"""
WITH l AS ({_LATEST_EXPORT_SQL})
SELECT t.show_id, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed, l.exported_at
FROM titles t JOIN l ON l.show_id = t.show_id
"""


def catalog_hygiene_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty values per catalog column, in the catalog and in each day's export."""
    return hygiene_report(read_titles(spark, data_dir), read_table(spark, data_dir, "title_exports"))


def log_interactions(spark: SparkSession, data_dir: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Validate the logged clicks and append them to an interaction table (a fresh
    one by default); running it again adds nothing."""
    target = target or fresh_dir(spark, "interactions")
    quarantine = quarantine or f"{target}_quarantine"
    return logs.log_interactions(spark, read_table(spark, data_dir, "user_interactions"), target, quarantine)


LOG_INTERACTIONS_SQL = """
SELECT interaction_id, show_id, title, coalesce(lower(trim(action_type)), 'view') AS action_type, interaction_time
FROM user_interactions
WHERE show_id IS NOT NULL AND coalesce(lower(trim(action_type)), 'view') IN ('view', 'view_filter_rec', 'view_ml_rec')
"""


def log_searches(spark: SparkSession, data_dir: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Append the searches with their parameters as JSON (a fresh table by default)."""
    target = target or fresh_dir(spark, "searches")
    quarantine = quarantine or f"{target}_quarantine"
    return logs.log_searches(spark, read_table(spark, data_dir, "recommendation_logs"), target, quarantine)


def refresh_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the catalog, its export and both logs into the store at ``store_dir`` (a fresh one
    by default) and report what each of its tables received, rejected and now holds."""
    names = ("titles", "title_exports", "user_interactions", "recommendation_logs")
    tables = [read_table(spark, data_dir, name) for name in names]
    return load_report(refresh(spark, *tables, store_dir or fresh_dir(spark, "store")), *tables)


REFRESH_STORE_SQL = f"""
SELECT 'catalog' AS table_name, (SELECT count(*) FROM titles) + (SELECT count(*) FROM title_exports) AS received,
       (SELECT count(*) FROM title_exports WHERE NOT coalesce({_HAS_ID}, false)) AS rejected, (SELECT count(*) FROM ({UPSERT_CATALOG_FROM_EXPORTS_SQL})) AS stored
UNION ALL
SELECT 'user_interactions', (SELECT count(*) FROM user_interactions), (SELECT count(*) FROM user_interactions) - stored, stored
FROM (SELECT count(*) AS stored FROM ({LOG_INTERACTIONS_SQL}))
UNION ALL
SELECT 'recommendation_logs', count(*), count(*) - stored, stored FROM recommendation_logs,
       (SELECT count(*) AS stored FROM recommendation_logs WHERE query_parameters IS NULL OR trim(query_parameters) LIKE '{{%}}')
GROUP BY stored
"""
