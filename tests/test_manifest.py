"""Table summaries: repeated and missing keys, and how little is held for each key."""

import re

from pyspark.sql import functions as F

from matchcast.operators.quality import table_summary


def test_a_null_or_repeated_first_column_is_an_anomaly(spark):
    for keys, expected in (([1, 2, 3], False), ([1, 2, 2], True), ([1, None, 3], True), ([], False)):
        df = spark.createDataFrame([(k, 1.5) for k in keys], "id bigint, price double")
        row = table_summary(df, "made_up", None).first()
        assert (row["records"], row["_key_anomaly"]) == (len(keys), expected)


def test_looking_for_repeats_keeps_one_count_for_each_key(spark, capsys):
    wide = spark.range(100).select("id", *[F.rand(i).alias(f"c{i}") for i in range(20)])
    table_summary(wide, "made_up", None).explain()
    by_key = re.findall(r"HashAggregate\(keys=\[id#\d+L?\], functions=\[(.*?)\]\)", capsys.readouterr().out)
    assert by_key and set(by_key) <= {"partial_count(1)", "count(1)"}
