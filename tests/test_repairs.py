"""Cases that small, tidy tables do not show."""

import time
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from auditlake.functions import values
from auditlake.operators import load
from auditlake.operators.ranking import sequence_within
from auditlake.operators.sinks import write_csv, write_parquet


def test_ranks_equal_a_plain_window_on_many_files(spark):
    files = spark.range(0, 200_000, numPartitions=7).select(
        F.when(F.col("id") % 3 > 0, F.lit("users")).when(F.col("id") % 5 > 0, F.lit("groups")).alias("kind"),
        F.when(F.col("id") % 11 > 0, F.col("id") * 7919 % 300).alias("hour"),
        F.sha1(F.col("id").cast("string")).alias("path"),
    )
    plain = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc_nulls_last("hour"), "path"))
    ranked = sequence_within(files, "kind", "hour", [F.asc("path")]).withColumn("plain", plain)
    assert ranked.where("rank = plain").count() == 200_000


@pytest.mark.parametrize(
    ("line", "good"),
    [
        ('{"a":1}', True),
        ('\t {"a":1} \t', True),
        ('{"a":1}{"b":2}', False),
        ('{"a":1},{"b":2}', False),
        ("{'a':1}", False),
        ('{"a":{"k":1,"k":2}}', False),
        ('{"a":', False),
        ("[1]", False),
    ],
)
def test_a_line_is_either_read_or_malformed(spark, line, good):
    row = spark.createDataFrame([(line,)], "line string").select(
        values.parse_object("line").isNotNull(), values.is_object_line("line")
    )
    assert tuple(row.first()) == (good, good)


def test_times_without_seconds(spark):
    rows = [("2026-03-10T10:00Z",), ("2026-03-10T12:00+02:00",), ("2026-03-10T10:00",), ("2026-03-10T10:00:00Z",)]
    df = spark.createDataFrame(rows, "t string").select(values.iso_timestamp(F.col("t")).alias("t")).distinct()
    assert [r[0] for r in df.select(F.unix_timestamp("t")).collect()] == [1773136800]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_marks_do_not_depend_on_the_drivers_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        collected = spark.range(1).select(F.timestamp_seconds(F.lit(1773136800)).alias("t")).first()["t"]
        assert isinstance(collected, datetime) and load._text(collected) == "2026-03-10T10:00:00Z"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_failed_rewrite_keeps_the_old_table(spark, tmp_dir):
    path = write_parquet(spark.range(3), f"{tmp_dir}/table")
    with pytest.raises(Exception, match="broken"):
        write_parquet(spark.range(5).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 3
    write_parquet(spark.read.parquet(path).limit(2), path)
    assert spark.read.parquet(path).count() == 2


def test_csv_keeps_outer_white_space(spark, tmp_dir):
    path = write_csv(spark.createDataFrame([(" u1 ",)], "user_id string"), f"{tmp_dir}/users")
    assert spark.read.option("header", "true").csv(path).first()["user_id"] == " u1 "
