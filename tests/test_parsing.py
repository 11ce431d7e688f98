"""Parsers on hand-made odd records."""

import csv
import io

from pyspark.sql import functions as F

from tidemark.functions import formatting, parsing
from tidemark.operators import lookup, records


def test_order_payload_edge_cases(spark):
    # Payloads are made up for the test: quoted numbers, spaces, nulls, wrong types, broken JSON.
    payloads = [
        ('{"provinceCode":"11000","cityCode":11005,"userId":"  u1 ","money":"4.5"}', (11000, 11005, "  u1 ", 4.5)),
        ('{"userId":"ü","cityCode": 12,"money":null}', (0, 12, "ü", None)),
        ('{"provinceCode":1,"cityCode":2,"userId":null,"money":-3,"channel":"app"}', (1, 2, None, -3.0)),
        ('{"provinceCode":1.5,"cityCode":2}', None),
        ('{"provinceCode":1,"userId":12}', None),
        ('{"provinceCode":1,"money":"abc"}', None),
        ('{"provinceCode":1,"money":12.5', None),
        ('\n\t{"provinceCode":1,"cityCode":2,"userId":"u"}\r\n', (1, 2, "u", None)),
        ('{"userId":"u1","channel":{"userId":5}}', (0, 0, "u1", None)),
        ('{"userId":"u"} trailing', None),
        ('{"userId":"u"}{"userId":"v"}', None),
        ('{"userId":"u"},{"userId":"v"}', None),
        ('{"userId":"u"}]', None),
        ("{'userId':'u'}", None),
        ('{"money":"12d"}', None),
        ('{"money":"NaN"}', None),
        ('{"money":NaN}', None),
        ('[1,2]', None),
        ('', None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(payloads)], "msg_id long, payload string") \
        .withColumns({"topic": F.lit("orders"), "kafka_ts": F.current_timestamp()})
    good, bad = records.parse_orders(df)
    got = {r.msg_id: (r.province_code, r.city_code, r.user_id, r.money) for r in good.collect()}
    for i, (_, want) in enumerate(payloads):
        assert got.get(i) == want, (i, got.get(i))
    assert bad.count() == sum(1 for _, w in payloads if w is None)


def test_word_and_sensor_lines(spark):
    # Lines are made up for the test.
    lines = ["A_1709251214488", "a_-5", " B_1_extra", "Ä_12", "_12", "A12", "A_12ms", "A_12\r", "A_", "A_99999999999999999999"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string") \
        .withColumn("arrived_at", F.current_timestamp())
    good, bad = records.parse_words(df)
    got = {r.line_id: (r.word, r.ts_ms) for r in good.collect()}
    assert got == {0: ("A", 1709251214488), 1: ("a", -5), 2: (" B", 1), 3: ("Ä", 12)}
    assert bad.count() == len(lines) - 4
    sensors = ["C_55_2024/03/01 00:00:04", "C_999_2024/03/01 00:00:04_x", "C_-3_2024/03/01 00:00:04",
               "C_NaN_2024/03/01 00:00:04", "C__2024/03/01 00:00:04", "C_50_2024-03-01 00:00:04",
               "C_50_2024/03/01", "_50_2024/03/01 00:00:04", "C_50_2024/02/30 00:00:04"]
    sdf = spark.createDataFrame([(i, l) for i, l in enumerate(sensors)], "line_id long, line string") \
        .withColumn("arrived_at", F.current_timestamp())
    sgood, _ = records.parse_sensors(sdf)
    assert sorted((r.line_id, r.temp) for r in sgood.collect()) == [(0, 55), (1, 999), (2, -3)]


def test_number_and_time_text(spark):
    df = spark.createDataFrame([(81.44, "115.801235", "-0.0000004"), (1e9, "1.000005", "abc"), (5.0, "", None)],
                               "m double, lng string, lat string")
    out = df.select(formatting.double_text(F.col("m")).alias("m"), formatting.fixed_point_text(F.col("lng"), 5).alias("lng"),
                    formatting.fixed_point_text(F.col("lat"), 6).alias("lat")).collect()
    assert [(r.m, r.lng, r.lat) for r in out] == [("81.44", "115.80124", "0.000000"), ("1.0E9", "1.00001", None),
                                                  ("5.0", None, None)]
    whole = spark.createDataFrame([("2.5",), ("3.5",), ("-2.5",), ("14058750.00",)], "d string") \
        .select(formatting.whole_number_text(F.col("d").cast("decimal(38,6)")).alias("t")).collect()
    assert [r.t for r in whole] == ["2", "4", "-2", "14058750"]
    t = spark.createDataFrame([(-1,), (1709251214488,)], "ms long").select(formatting.epoch_ms_text(F.col("ms")).alias("t"))
    assert [r.t for r in t.collect()] == ["1969/12/31 23:59:59", "2024/03/01 00:00:14"]


def test_reply_fields(spark):
    # Reply bodies are made up for the test.
    bodies = ['{"status":"1","regeocode":{"formatted_address":"甲路1号"}}', '{"status":"0","regeocode":[]}',
              '{"status":"1","regeocode":{}}', '{"status":"1","regeocode":{"formatted_address":[]}}',
              '{"status":"1","regeocode":{"formatted_address":[],"poi":{"formatted_address":"乙路"}}}',
              '{"status":"1","regeocode":{"formatted_address":""}}', '<html>busy</html>', '{"status":"1"}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    out = df.select(parsing.geocoder_reply_fields(F.col("body")).alias("f")).select("f.*").collect()
    assert [(r.status, r.formatted_address) for r in out] == [
        ("1", "甲路1号"), ("0", None), ("1", None), ("1", None), ("1", None), ("1", None), (None, None), ("1", None)]


def test_csv_side_file_against_csv_module(spark):
    # Passenger lines are made up for the test.
    text = ['PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked',
            '1,1,3,"Smith, Mr. ""Jo""",male,22,1,0,A,7.25,,S', '', ' 2,0,1,Brown Mrs. Ann,female,38,1,0,B,71.3,C85,C',
            'n/a,0,1,Nobody,male,1,0,0,C,1,,S', '3,1', '1,0,2,"Later, Ms. Zoë",female,30,0,0,D,10,,Q']
    lines = spark.createDataFrame([(i + 1, l) for i, l in enumerate(text)], "line_no long, line string")
    got = {r.id: r.name for r in lookup.csv_id_name_map(lines).collect()}
    want = {}
    for i, row in enumerate(csv.reader(io.StringIO("\n".join(text[1:])))):
        if len(row) >= 4 and row[0].strip().lstrip("-").isdigit():
            want[int(row[0].strip())] = row[3]
    assert got == want == {1: "Later, Ms. Zoë", 2: "Brown Mrs. Ann"}
