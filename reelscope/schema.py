"""Table schemas and the catalog's fill defaults."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 catalog columns in table order.
CATALOG_COLUMNS = [
    "show_id", "type", "title", "director", "cast_members", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description", "year_added",
]

INT_COLUMNS = {"release_year", "year_added"}

CATALOG_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c in INT_COLUMNS else T.StringType()) for c in CATALOG_COLUMNS]
)

# The flat-file export keeps every value as text, names the cast column ``cast``
# and adds the time each line was written.
EXPORT_SCHEMA = T.StructType(
    [T.StructField("cast" if c == "cast_members" else c, T.StringType()) for c in CATALOG_COLUMNS]
    + [T.StructField("exported_at", T.TimestampType())]
)

INTERACTION_SCHEMA = T.StructType([
    T.StructField("interaction_id", T.LongType()),
    T.StructField("show_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("interaction_time", T.TimestampType()),
])

SEARCH_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("search_method", T.StringType()),
    T.StructField("query_parameters", T.StringType()),
    T.StructField("results_count", T.IntegerType()),
    T.StructField("search_time", T.TimestampType()),
])

# Who made each logged click.
VISITOR_SCHEMA = T.StructType([
    T.StructField("interaction_id", T.LongType()),
    T.StructField("visitor_id", T.LongType()),
])

# What each logged search showed, and to whom.
RESULT_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("shown", T.ArrayType(T.StringType())),
])

QUESTION_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])

# Values that replace nulls in the dashboards' "filled" view of the catalog.
FILL_DEFAULTS = {
    "director": "Unknown",
    "cast_members": "Unknown",
    "country": "Unknown",
    "date_added": "Unknown",
    "duration": "Unknown",
    "rating": "TV-MA",
    "year_added": 2021,
}

# Column aliases accepted when reading catalog files: the export calls the cast ``cast``.
CAST_ALIASES = ("cast", "cast_members")

# Interaction actions the app logs.
VIEW_ACTIONS = ("view", "view_filter_rec", "view_ml_rec")

# Search methods the recommendation page logs.
FILTER_METHOD = "Multi-Attribute Filter"
SIMILARITY_METHOD = "ML Cosine Similarity"
