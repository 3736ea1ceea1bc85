"""The catalog's hygiene report on a few made-up dirty rows."""

import datetime as dt

from helpers import scale_dir
from reelscope.operators.hygiene import hygiene_report
from reelscope.schema import CATALOG_SCHEMA, EXPORT_SCHEMA

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_dirty_values_are_counted_per_day(spark):
    titles = _rows(spark, CATALOG_SCHEMA, [
        {"show_id": "a", "title": " Padded", "rating": "90 min", "country": "India,"},
        {"show_id": "b", "title": "Clean", "rating": "PG", "country": "India, Japan", "date_added": "May 1 "},
    ])
    exports = _rows(spark, EXPORT_SCHEMA, [
        {"show_id": "a", "exported_at": DAY, "cast": ",Jun"},
        {"show_id": "a", "exported_at": DAY, "cast": ",Jun"},
        {"show_id": "b", "exported_at": DAY + dt.timedelta(hours=2), "rating": " 2 SEASONS "},
        {"show_id": "a", "exported_at": DAY + dt.timedelta(days=1), "director": "Kern, ,Orr"},
        {"show_id": None, "exported_at": DAY + dt.timedelta(days=1), "rating": "2 seasonss"},
    ])
    rows = hygiene_report(titles, exports).collect()
    assert len(rows) == 3 * 8
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=1)
    assert {(r.export_day, r.rows) for r in rows} == {(None, 2), (first, 3), (second, 2)}
    assert {(r.export_day, r.column_name): r.dirty for r in rows if r.dirty} == {
        (None, "title"): 1, (None, "date_added"): 1, (None, "country"): 1, (None, "rating"): 1,
        (first, "show_id"): 1, (first, "cast_members"): 2, (first, "rating"): 1,
        (second, "show_id"): 1, (second, "director"): 1,
    }


def test_later_exports_leave_earlier_days_as_they_are(spark):
    from reelscope.sources.catalog import read_table, read_titles

    d = scale_dir("odd")
    titles, exports = read_titles(spark, d), read_table(spark, d, "title_exports")
    whole = {tuple(r) for r in hygiene_report(titles, exports).collect()}
    last = max(r[1] for r in whole if r[1])
    before = hygiene_report(titles, exports.where(f"exported_at < timestamp '{last} 00:00:00+00:00'")).collect()
    assert before and {tuple(r) for r in before} == {r for r in whole if r[1] != last}
