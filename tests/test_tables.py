"""Get-or-create ids, appends, lookups and the CSV exchange format, on small
made-up tables."""

import datetime as dt
from rankforge.sources.tables import (
    MATCHES_SCHEMA, export_table, import_table, load_typed_table, read_csv_table, write_report,
)


def test_csv_round_trip_keeps_nulls_and_microseconds(spark, tmp_path):
    t = dt.datetime(2022, 3, 4, 5, 6, 7, 123456)
    rows = [(1, 1, None, 0, 3, None, t, t), (2, 7, 120, None, 1, False, None, t)]
    df = spark.createDataFrame(rows, MATCHES_SCHEMA)
    target = str(tmp_path / "m")
    export_table(df, target)
    back = import_table(spark, target, MATCHES_SCHEMA)
    assert back.schema == MATCHES_SCHEMA
    assert sorted(back.collect()) == sorted(df.collect())


def test_typed_tables_and_reports_in_files(spark, tmp_path):
    """Made-up schema and data files; the report is read back as text."""
    (tmp_path / "schema.csv").write_text("column_name,type\nid,long\nname,string\nwon,bool\nat,dttm\n")
    (tmp_path / "data.csv").write_text("id,name,won,at\n007,Ann,true,2023-01-02 03:04:00\n,,,\n")
    schema, data = str(tmp_path / "schema.csv"), str(tmp_path / "data.csv")
    assert read_csv_table(spark, data).first().id == "007"
    assert load_typed_table(spark, schema).count() == 0
    rows = load_typed_table(spark, schema, data)
    assert rows.dtypes == [("id", "bigint"), ("name", "string"), ("won", "boolean"), ("at", "timestamp_ntz")]
    assert [tuple(r) for r in rows.collect()] == [(7, "Ann", True, dt.datetime(2023, 1, 2, 3, 4)), (None,) * 4]
    for _ in range(2):
        write_report(rows.select("id", "name").coalesce(1), str(tmp_path / "report"))
    (part,) = (tmp_path / "report").glob("*.csv")
    assert part.read_text().splitlines()[:2] == ["id\tname", "7\tAnn"]
