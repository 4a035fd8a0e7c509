"""Lenient typing of raw JSON values (made-up event lines)."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from auditlake.functions import values
from auditlake.functions.barrier import settled_column
from auditlake.sources.tables import read_spread

P = "pod=p/siteLuid=s/y=2026/m=03/d=01/h=00/eventType=t/f.txt"


def typed_values(spark, line, key, type_name):
    df = spark.createDataFrame([(line,)], "line string")
    raw = values.parse_object(F.col("line"))
    return df.select(values.typed(values.field(raw, key), type_name).alias("v")).collect()[0]["v"]


def test_bigint_rules(spark):
    cases = {
        '{"a": 3}': 3, '{"a": 3.7}': 3, '{"a": -3.7}': -3, '{"a": true}': 1, '{"a": false}': 0,
        '{"a": "12"}': 12, '{"a": " -12 "}': -12, '{"a": "3.7"}': None, '{"a": "x"}': None,
        '{"a": null}': None, '{}': None, '{"a": {"b": 1}}': None, '{"a": 4290672328711}': 4290672328711,
    }
    for line, want in cases.items():
        assert typed_values(spark, line, "a", "int64") == want, line


def test_boolean_rules(spark):
    cases = {
        '{"a": true}': True, '{"a": "yes"}': True, '{"a": "No"}': False, '{"a": "1"}': True,
        '{"a": "TRUE"}': True, '{"a": "maybe"}': None, '{"a": 0}': False, '{"a": 2.5}': True,
        '{"a": null}': None, '{"a": " true"}': None,
    }
    for line, want in cases.items():
        assert typed_values(spark, line, "a", "boolean") == want, line


def test_timestamp_rules(spark):
    utc = timezone.utc

    def ts(*a):
        return datetime(*a, tzinfo=utc).astimezone(utc).replace(tzinfo=None)

    cases = {
        '{"t": "2026-03-10T00:41:38Z"}': ts(2026, 3, 10, 0, 41, 38),
        '{"t": "2026-03-10T02:41:38+02:00"}': ts(2026, 3, 10, 0, 41, 38),
        '{"t": "2026-03-09T19:41:38.123456-05:00"}': ts(2026, 3, 10, 0, 41, 38, 123456),
        '{"t": "2026-03-10T00:41:38.499721141Z"}': ts(2026, 3, 10, 0, 41, 38, 499721),
        '{"t": "2026-03-10T00:41:38"}': ts(2026, 3, 10, 0, 41, 38),
        '{"t": "2026-03-10 00:41:38"}': None, '{"t": ""}': None, '{"t": "n/a"}': None,
        '{"t": 1773532800}': None, '{"t": null}': None,
    }
    for line, want in cases.items():
        got = typed_values(spark, line, "t", "datetime")
        if got is not None:
            got = got.replace(tzinfo=None)
        assert got == want, line


def test_text_rules(spark):
    assert typed_values(spark, '{"a": "x"}', "a", "string") == "x"
    assert typed_values(spark, '{"a": 12}', "a", "string") == "12"
    assert typed_values(spark, '{"a": true}', "a", "string") == "true"
    assert typed_values(spark, '{"a": [1, 2]}', "a", "string") == "[1,2]"
    assert typed_values(spark, '{"a": null}', "a", "string") is None


def test_dotted_paths_and_literal_dots(spark):
    line = '{"reason.code": 3, "reason": {"code": 7}, "n": 1}'
    assert typed_values(spark, line, "reason.code", "int64") == 7
    assert typed_values(spark, '{"reason.code": 3}', "reason.code", "int64") is None
    assert typed_values(spark, '{"n": 1}', "n.x", "int64") is None


def test_parse_object_rejects_non_objects(spark):
    rows = [('{"a": 1}',), ('[1]',), ('"s"',), ('{"a": ',), ('{"a": 1} tail',), ('   ',), ('{"a": 1, "a": 2}',)]
    df = spark.createDataFrame(rows, "line string").select(values.parse_object("line").isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True, False, False, False, False, False, True]


def test_a_generator_parses_each_line_once(spark):
    df = spark.createDataFrame([('{"a": 1}',)], "line string")
    parsed = df.select(settled_column(values.parse_object("line"), "raw"))
    assert parsed._jdf.queryExecution().analyzed().toString().count("from_json(") == 1


def test_whole_numbers_in_text_may_have_white_space_but_no_control_characters(spark):
    assert typed_values(spark, '{"a": "\\t7\\n"}', "a", "int64") == 7
    assert typed_values(spark, '{"a": "\\u00017"}', "a", "int64") is None


def test_wide_typing_fits_methods_that_the_jvm_compiles(spark, tmp_path):
    spark.createDataFrame([(P, 1, "{}")], "path string, line_no int, line string").write.parquet(f"{tmp_path}/event_lines.parquet")
    read_spread(spark, str(tmp_path), "event_lines")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_blank_lines_and_braces_after_the_first_character(spark):
    rows = [("", True, False), (" \t\x0b\r\n", True, False), (" \u2028", True, False), ("\u2028 ", False, False), ("é", False, False),
            ("{}", False, False), ('{"é": {}}', False, True), (None, None, None)]
    df = spark.createDataFrame(rows, "line string, blank boolean, nested boolean")
    found = df.select("blank", "nested", values.is_blank("line").alias("b"), values.has_nested_object("line").alias("n")).collect()
    assert all((r["b"], r["n"]) == (r["blank"], r["nested"]) for r in found)
