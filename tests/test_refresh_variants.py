"""Refreshes into one table per series and one store per setting."""

import pytest
from pyspark.sql import functions as F
from oscilla.plans.series_tables import read_series_table, read_series_tables, refresh_series_tables
from oscilla.plans.store import refresh_indicators
from oscilla.sinks.versioned import latest_path
from oscilla.sources.tables import read_named
from tests.compare import spark_rows


def _sorted(df, *columns):
    return sorted(spark_rows(df.select(*columns)), key=str)


def test_series_tables_hold_the_refreshed_store(spark, sf0001, tmp_path):
    root, columns = str(tmp_path / "tables"), ["schema_name", "indicator_table", "date_time", "slowd", "cci3", "cci9", "updated_at"]
    catalog = read_named(spark, sf0001, "series_catalog").where("enabled")
    expected = _sorted(refresh_indicators(spark, sf0001).join(catalog, ["symbol", "timeframe"]), *columns)
    for _ in range(2):
        assert _sorted(refresh_series_tables(spark, sf0001, out=root), *columns) == expected
    for name in catalog.select("schema_name", "indicator_table").collect():
        rows = [r for r in expected if r[:2] == tuple(name)]
        assert read_series_table(spark, root, *name).count() == len(rows)


def _folder(spark, source, path, name, change):
    for table in ("ohlc_bars", "series_catalog", "indicator_store", "indicator_settings"):
        rows = read_named(spark, source, table)
        (change(rows) if table == name else rows).write.parquet(f"{path}/{table}.parquet")
    return str(path)


def test_clashing_table_names_write_nothing(spark, sf0001, tmp_path):
    clash = F.when(F.col("symbol") < "F", F.upper("indicator_table")).otherwise(F.col("indicator_table"))
    folder = _folder(spark, sf0001, tmp_path / "in", "series_catalog", lambda c: c.unionByName(c.withColumn("indicator_table", clash)))
    with pytest.raises(ValueError, match="share a table"):
        refresh_series_tables(spark, folder, out=str(tmp_path / "out"))
    assert latest_path(spark, str(tmp_path / "out")) is None


def test_a_series_without_rows_has_an_empty_table(spark, sf0001, tmp_path):
    def grown(catalog):
        return catalog.unionByName(catalog.limit(1).withColumns({"symbol": F.lit("NEW"), "indicator_table": F.lit("new/6h: a=b"), "enabled": F.lit(True)}))

    folder = _folder(spark, sf0001, tmp_path / "in", "series_catalog", grown)
    root = str(tmp_path / "out")
    refresh_series_tables(spark, folder, out=root)
    schema = read_named(spark, folder, "series_catalog").where("symbol = 'NEW'").first()["schema_name"]
    assert read_series_table(spark, root, schema, "new/6h: a=b").count() == 0
    assert read_series_tables(spark, root).where("indicator_table = 'new/6h: a=b'").count() == 0
