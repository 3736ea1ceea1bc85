"""The catalog CSV reader: header aliases, quoting, embedded newlines, missing and
extra columns. The rows are made up for the test."""

import os


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_with_cast_header_and_multiline_text(spark, scratch_dir):
    from reelscope.sources.catalog import read_csv_catalog

    path = os.path.join(scratch_dir, "catalog.csv")
    _write(path, (
        "show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description,year_added,extra\n"
        's1,Movie,"Harbor, Lights",Dana Oak,"Ana Ruiz, Bo Chen",Canada,"May 1, 2020",2019,PG-13,95 min,Dramas,'
        '"Line one\nline ""two""",2020.0,x\n'
        "s2,TV Show,River,,,,, 2000,TV-G,1 Season,Docuseries,,,y\n"
    ))
    rows = {r.show_id: r for r in read_csv_catalog(spark, path).collect()}
    assert list(rows["s1"].asDict()) == [
        "show_id", "type", "title", "director", "cast_members", "country", "date_added", "release_year",
        "rating", "duration", "listed_in", "description", "year_added",
    ]
    assert rows["s1"].title == "Harbor, Lights" and rows["s1"].cast_members == "Ana Ruiz, Bo Chen"
    assert rows["s1"].description == 'Line one\nline "two"' and rows["s1"].year_added == 2020
    assert rows["s2"].release_year == 2000 and rows["s2"].year_added is None and rows["s2"].director is None


def test_csv_missing_columns_and_both_cast_headers(spark, scratch_dir):
    from reelscope.sources.catalog import read_csv_catalog

    path = os.path.join(scratch_dir, "partial.csv")
    _write(path, "show_id,title,cast,cast_members\ns9,Élan,From Cast,From Members\n")
    row = read_csv_catalog(spark, path).first()
    assert row.cast_members == "From Cast"
    assert row.type == "Unknown" and row.release_year is None and row.year_added is None
