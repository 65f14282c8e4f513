"""CSV and JSON text sources on small invented inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.sources.csv_text import (csv_fields, parse_csv_lines, positional_columns, read_csv,
                                        write_csv)
from tidewater.sources.json_text import json_scan, staff_bad_records

HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
LINES_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


def _lines(spark, texts, name="m/a.csv"):
    import datetime
    t = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame([(name, i + 1, s, t) for i, s in enumerate(texts)], LINES_SCHEMA)


def test_quotes_are_unescaped_and_types_checked(spark):
    # Made-up manifest lines for the test.
    lines = _lines(spark, [
        HEADER,
        '1,3,"Doe, Ms. Ann (Annie"")""",female,abt 30,0,0,A 1,7.25,,S\r',
        "",
        HEADER,
        "2,3rd,Short,male,,,,B 2,n/a,,Q",
        "3,1,Long,male,40,1,0,C 3,10,C1,S,EXTRA",
        "4,1,Few,male",
    ])
    rows = {r.line_no: r for r in parse_csv_lines(lines).collect()}
    assert sorted(rows) == [2, 5, 6, 7]
    assert rows[2].Name == 'Doe, Ms. Ann (Annie")"' and rows[2].Age is None
    assert rows[2].Embarked == "S" and rows[2].Fare == 7.25
    assert rows[5].Pclass is None and rows[5].Fare is None and rows[5].Embarked == "Q"
    assert rows[6].Embarked == "S"
    assert rows[7].Sex == "male" and rows[7].Age is None and rows[7].Embarked is None


def test_positional_keeps_header_and_skips_blank(spark):
    lines = _lines(spark, ["A", "", "A", '""', "B"])
    got = [r._c0 for r in parse_csv_lines(lines, positional_columns(1), header=False)
           .orderBy("line_no").collect()]
    assert got == ["A", "A", None, "B"]


def test_csv_round_trip_keeps_quotes_spaces_and_nulls(spark, tmp_dir):
    rows = [(1, 'Doe, "Jack"', " lead", "trail ", ""), (2, None, "x", None, "a,b")]
    schema = "id bigint, a string, b string, c string, d string"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, tmp_dir)
    back = read_csv(spark, tmp_dir, schema=schema).drop("file_name")
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_fields_and_reasons(spark):
    # Made-up staff lines for the test.
    texts = ['{"name": "Ann", "salary": 4500}', '{"salary": 4500.0, "name": " bo"}',
             '{"name": "Cy", "salary": "4500"}', '{"name": null, "salary": 1}',
             '{"name": "Di", "salary": 1.5}', '{"name": "Ed"', "", "   ",
             '{"name": "Fa", "salary": 7, "meta": {"name": 1}}', "[1, 2]"]
    df = spark.createDataFrame([("s.json", i + 1, t) for i, t in enumerate(texts)],
                               "file_name string, line_no bigint, line string")
    scan = {r.line_no: (r.name, r.salary) for r in json_scan(df).collect()}
    assert scan == {1: ("Ann", 4500), 2: (" bo", 4500), 3: ("Cy", None), 4: (None, 1),
                    5: ("Di", None), 9: ("Fa", 7)}
    bad = {r.line_no: r.reason for r in staff_bad_records(df).collect()}
    assert bad == {3: "bad_salary", 4: "no_name", 5: "bad_salary", 6: "not_json", 10: "not_json"}


def test_line_parser_reads_what_the_writer_writes(spark, tmp_dir):
    # Made-up values with commas, quotes, spaces and non-ASCII text.
    values = ['plain', 'a,b', 'say "hi"', ' both ', '"', ',', 'Ωmega, "x"', 'é😀']
    rows = [(i, v, values[-1 - i]) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    write_csv(df, tmp_dir)
    lines = (spark.read.text(tmp_dir)
             .select(F.lit("f").alias("file_name"), F.monotonically_increasing_id().alias("line_no"),
                     F.col("value").alias("line")))
    parsed = parse_csv_lines(lines, [("id", "bigint"), ("a", "string"), ("b", "string")], header=True)
    assert sorted(tuple(r)[2:] for r in parsed.collect()) == sorted(rows)


def test_commas_inside_quotes_never_split(spark):
    lines = ['1,ab"c,d"e,f', "a,,b", "a,", ",a", '"x, y",z', '"a ""b"", c",d,', "abc", '""', '1,3,"Doe Ann,male,20']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    assert [r[0] for r in df.select(csv_fields("line")).collect()] == [
        ["1", 'ab"c,d"e', "f"], ["a", None, "b"], ["a", None], [None, "a"], ["x, y", "z"],
        ['a "b", c', "d", None], ["abc"], [None], ["1", "3", '"Doe Ann,male,20']]


def test_fields_of_a_million_characters(spark):
    df = spark.createDataFrame([('1,"' + "x, " * 350_000 + '",2',)], "line string")
    assert df.select(F.transform(csv_fields("line"), F.length)).first()[0] == [1, 1_050_000, 1]


def test_columns_follow_the_header(spark):
    lines = spark.createDataFrame([("f", 1, "b,id"), ("f", 2, "x,7"), ("g", 1, "id,b"), ("g", 2, "8,y")],
                                  "file_name string, line_no long, line string")
    got = parse_csv_lines(lines, [("id", "bigint"), ("b", "string")])
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(7, "x"), (8, "y")]


def test_lines_that_are_not_one_json_object(spark):
    """Broken on purpose for this test."""
    bad = ['{"name":"A","salary":1} junk', '{"name":"A","salary":1}{"name":"B","salary":2}',
           '{"name":"A","salary":1},', '[{"name":"A"}]', '{"name":"A","salary":1},{"a":0}', '{"name":"A"', "1"]
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate([*bad, '{"name":"A","salary":4500.0000000001}', '{"name":"A","salary":4500.0} '])],
                                  "file_name string, line_no long, line string")
    reasons = {r["line_no"]: r["reason"] for r in staff_bad_records(lines).collect()}
    assert reasons == {**dict.fromkeys(range(len(bad)), "not_json"), len(bad): "bad_salary"}


def test_objects_with_a_repeated_key_are_records(spark):
    """Made-up lines; the last of several values counts."""
    texts = ['{"name":"A","dept":"x","dept":"x","salary":2}', '{"name":"B","name":"C","salary":1,"salary":3.0}', '{"m":{"a":1,"a":2},"name":"D","salary":4}']
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(texts)], "file_name string, line_no long, line string")
    assert sorted(tuple(r)[2:] for r in json_scan(lines).collect()) == [("A", 2), ("C", 3), ("D", 4)]
    assert staff_bad_records(lines).count() == 0
