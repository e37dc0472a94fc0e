"""The partitioned JDBC extract, against a recording stand-in for ``spark.read``.

No database is started: the fake reader records the calls the extract makes and
answers the bounds query with made-up bounds.
"""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from strata.sources import JdbcSource, jdbc_extract


class _Reader:
    def __init__(self, bounds):
        self.calls = []
        self._bounds = bounds

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound,
                               upper=upperBound, parts=numPartitions, props=dict(properties or {})))
        if table.startswith("(SELECT MIN("):
            return SimpleNamespace(first=lambda: self._bounds)
        return f"frame:{table}"


def _fake_spark(bounds):
    return SimpleNamespace(read=_Reader(bounds))


def test_partitioned_read_fetches_bounds_then_splits():
    spark = _fake_spark((5, 104))
    out = jdbc_extract(spark, "jdbc:made-up://db", "cards", properties={"user": "u"},
                       partition_column="CardId", num_partitions=4)
    bounds_call, read_call = spark.read.calls
    assert "MIN(CardId)" in bounds_call["table"] and "FROM cards" in bounds_call["table"]
    assert (read_call["column"], read_call["lower"], read_call["upper"], read_call["parts"]) == ("CardId", 5, 105, 4)
    assert read_call["props"]["user"] == "u" and read_call["props"]["fetchsize"] == "10000"
    assert out == "frame:cards"


def test_empty_table_and_unpartitioned_reads_use_one_connection():
    empty = _fake_spark((None, None))
    assert jdbc_extract(empty, "jdbc:made-up://db", "exile", partition_column="CardId") == "frame:exile"
    assert empty.read.calls[-1]["column"] is None
    plain = _fake_spark(None)
    with pytest.warns(UserWarning, match="forecast has no partition column"):
        assert jdbc_extract(plain, "jdbc:made-up://db", "forecast") == "frame:forecast"
    assert len(plain.read.calls) == 1


def test_source_maps_tables_to_partition_columns_and_names():
    spark = _fake_spark((1, 9))
    source = JdbcSource("jdbc:made-up://db", partition_columns={"cards": "CardId"},
                        table_names={"cards": "dbo.CARD_CATALOG"}, num_partitions=3)
    assert source.read(spark, "cards") == "frame:dbo.CARD_CATALOG"
    assert spark.read.calls[-1]["parts"] == 3
    with pytest.warns(UserWarning):
        assert source.read(spark, "forecast") == "frame:forecast"
