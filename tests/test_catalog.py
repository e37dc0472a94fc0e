"""Stored tables: overwrite, create once, refresh by name, read by name."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import bag_of
from strata.plans.workspace import fresh_folder, fresh_layers
from strata.sources import catalog
from strata.sources.landing import snapshot_path, write_snapshot
from strata.sources import (
    ColumnMismatchError,
    Layers,
    TableExistsError,
    TableMissingError,
    create_table,
    overwrite_table,
    read_table,
    refresh_table,
    table_exists,
)


@pytest.fixture()
def layer(spark):
    lay = fresh_layers(spark)
    lay.ensure(spark, "silver")
    return lay


def _boom(df):
    """A query that fails when it runs (ANSI cast error on a non-numeric string)."""
    return df.withColumn("a", F.col("b").cast("int"))


def test_overwrite_creates_replaces_and_takes_new_schema(spark, layer):
    name = layer.table("silver", "t")
    first = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    assert overwrite_table(first, name) == 2
    second = spark.createDataFrame([(9.5,)], "z double")
    assert overwrite_table(second, name) == 1
    out = read_table(spark, name)
    assert out.columns == ["z"] and bag_of(out) == bag_of(second)


def test_failed_overwrite_keeps_old_rows(spark, layer):
    name = layer.table("silver", "t2")
    old = spark.createDataFrame([(1, "1")], "a int, b string")
    overwrite_table(old, name)
    bad = spark.createDataFrame([(2, "not a number")], "a int, b string")
    with pytest.raises(Exception):
        overwrite_table(_boom(bad), name)
    assert bag_of(read_table(spark, name)) == bag_of(old)


def test_overwrite_of_its_own_input(spark, layer):
    name = layer.table("silver", "t3")
    overwrite_table(spark.createDataFrame([(1,), (2,)], "a int"), name)
    overwrite_table(read_table(spark, name).where("a > 1"), name)
    assert [r.a for r in read_table(spark, name).collect()] == [2]


def test_create_once(spark, layer):
    name = layer.table("silver", "once")
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert create_table(df, name) == 1
    with pytest.raises(TableExistsError):
        create_table(spark.createDataFrame([(5,)], "z int"), name.upper())
    out = read_table(spark, name)
    assert out.columns == ["a", "b"] and bag_of(out) == bag_of(df)


def test_refresh_by_name_aligns_reordered_columns(spark, layer):
    name = layer.table("silver", "r")
    create_table(spark.createDataFrame([(1, "x")], "a int, b string"), name)
    new = spark.createDataFrame([("y", 2), ("z", 3)], "B string, A int")
    assert refresh_table(new, name) == 2
    out = read_table(spark, name)
    assert out.columns == ["a", "b"]
    assert bag_of(out) == bag_of(spark.createDataFrame([(2, "y"), (3, "z")], "a int, b string"))


@pytest.mark.parametrize(
    "schema,rows",
    [("a int", [(7,)]), ("a int, b string, c int", [(7, "q", 1)])],
)
def test_refresh_rejects_missing_or_extra_columns(spark, layer, schema, rows):
    name = layer.table("silver", "r2")
    old = spark.createDataFrame([(1, "x")], "a int, b string")
    overwrite_table(old, name)
    with pytest.raises(ColumnMismatchError):
        refresh_table(spark.createDataFrame(rows, schema), name)
    assert bag_of(read_table(spark, name)) == bag_of(old)


def test_refresh_failure_keeps_old_rows_and_missing_target_errors(spark, layer):
    name = layer.table("silver", "r3")
    old = spark.createDataFrame([(1, "1")], "a int, b string")
    overwrite_table(old, name)
    bad = spark.createDataFrame([(2, "nope")], "a int, b string")
    with pytest.raises(Exception):
        refresh_table(_boom(bad), name)
    assert bag_of(read_table(spark, name)) == bag_of(old)
    with pytest.raises(TableMissingError):
        refresh_table(old, layer.table("silver", "absent"))


def test_read_table_by_two_and_three_part_names(spark, layer):
    name = layer.table("silver", "Cards")
    df = spark.createDataFrame([(1,), (1,)], "a int")
    overwrite_table(df, name)
    catalog = spark.catalog.currentCatalog()
    for n in (name.upper(), name.lower(), f"{catalog}.{name}", f"LAKE.{name}"):
        assert bag_of(read_table(spark, n, catalog_aliases=["lake"])) == bag_of(df)
    assert table_exists(spark, name.upper())
    with pytest.raises(AnalysisException):
        read_table(spark, layer.table("silver", "unknown"))


def test_create_once_creates_the_layer(spark):
    lay = fresh_layers(spark)
    name = lay.table("newlayer", "t")
    assert not spark.catalog.databaseExists(lay.database("newlayer"))
    create_table(spark.createDataFrame([(1,)], "a int"), name)
    assert spark.catalog.databaseExists(lay.database("newlayer"))
    assert read_table(spark, name).count() == 1


def test_layers_with_an_explicit_catalog(spark):
    base = fresh_layers(spark)
    lay = Layers(root=base.root, suffix=base.suffix, catalog=spark.catalog.currentCatalog())
    lay.ensure(spark, "gold")
    name = lay.table("gold", "t")
    assert name.count(".") == 2
    overwrite_table(spark.createDataFrame([(1,), (2,)], "a int"), name)
    assert read_table(spark, base.table("gold", "t")).count() == 2


def test_refresh_keeps_comment_and_properties(spark, layer):
    plain, parted = layer.table("silver", "kept"), layer.table("silver", "parted")
    for name, layout in ((plain, ""), (parted, "PARTITIONED BY (b)")):
        spark.sql(f"CREATE TABLE {name} (a INT, b STRING) USING parquet {layout} "
                  "COMMENT \"it's kept\" TBLPROPERTIES ('steward' = 'catalog team')")
        for value in (1, 2):
            new = spark.createDataFrame([(value, "x"), (value, "y")], "a int, b string")
            assert refresh_table(new, name) == 2
            assert bag_of(read_table(spark, name)) == bag_of(new)
        described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        assert described["Comment"] == "it's kept"
        assert ("steward", "catalog team") in [tuple(r) for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()]


@pytest.mark.parametrize("step", ["_write", "_point_to", "_register", "_rename"])
def test_old_rows_survive_a_failure_at_each_step(spark, layer, monkeypatch, step):
    name = layer.table("silver", "survives")
    old = spark.createDataFrame([(1, "1")], "a int, b string")
    overwrite_table(old, name)
    same = step in ("_write", "_point_to")
    new = old if same else spark.createDataFrame([(2.5,)], "z double")
    real, calls = getattr(catalog, step), []

    def failing(*args):
        calls.append(args)
        # Of two renames the second fails, when the old table is already out of the way.
        if step == "_rename" and len(calls) != 2:
            return real(*args)
        raise OSError("made-up fault")

    monkeypatch.setattr(catalog, step, failing)
    with pytest.raises(OSError):
        overwrite_table(new, name)
    assert bag_of(read_table(spark, name)) == bag_of(old)


def test_stored_files_are_densely_compressed(spark):
    lay = fresh_layers(spark)
    lay.ensure(spark, "silver")
    overwrite_table(spark.range(5).toDF("id"), lay.table("silver", "t"))
    path = snapshot_path(fresh_folder(spark, "landing"), "t")
    write_snapshot(spark.range(5).toDF("id"), path)
    for stored in (read_table(spark, lay.table("silver", "t")), spark.read.parquet(path)):
        assert all(file.endswith(".zstd.parquet") for file in stored.inputFiles())


def test_rows_stored_in_buckets_are_replaced_in_place(spark, layer, monkeypatch):
    monkeypatch.setattr(catalog, "_bucket_count", lambda df: 2)
    name = layer.table("silver", "bucketed")
    for rows in ([(1, "a"), (1, "a"), (None, "b"), (2, None)], [(3, "c"), (4, "c"), (4, "d"), (None, "d")]):
        df = spark.createDataFrame(rows, "CardId bigint, b string")
        assert overwrite_table(df, name, bucket_by="cardid") == 4
        assert bag_of(read_table(spark, name)) == bag_of(df)
        described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        assert described["Bucket Columns"] == "[`CardId`]"
    assert [t.name for t in spark.catalog.listTables(layer.database("silver"))] == ["bucketed"]
    overwrite_table(df.select("b"), name, bucket_by="CardId")  # without the column, without buckets
    assert bag_of(read_table(spark, name)) == bag_of(df.select("b"))


@pytest.mark.parametrize("step", ["_write_buckets", "_point_to", "_rename"])
def test_old_rows_in_buckets_survive_a_failure(spark, layer, monkeypatch, step):
    monkeypatch.setattr(catalog, "_bucket_count", lambda df: 2)
    name = layer.table("silver", "survives_in_buckets")
    old = spark.createDataFrame([(1, "1"), (2, "2")], "a int, b string")
    overwrite_table(old, name, bucket_by="a")
    new = spark.createDataFrame([(3, 2.5), (4, 3.5)], "a int, z double") if step == "_rename" else old

    def failing(*args):
        raise OSError("made-up fault")

    monkeypatch.setattr(catalog, step, failing)
    with pytest.raises(OSError):
        overwrite_table(new, name, bucket_by="a")
    assert bag_of(read_table(spark, name)) == bag_of(old)
    assert [t.name for t in spark.catalog.listTables(layer.database("silver"))] == ["survives_in_buckets"]
