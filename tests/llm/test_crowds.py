from pyspark.sql import functions as F

from feedfold.llm.crowds import PARTS, join_spread


def test_a_crowded_key_is_spread_and_joined_whole(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"))
    table = rows.groupBy("k").agg(F.count("*").alias("met"), F.max("id").alias("top"))
    found = join_spread(rows, table, ["k"], ["id"])
    assert found.columns == ["k", "id", "top"]
    assert found.exceptAll(rows.join(table.drop("met"), "k").select(*found.columns)).count() == 0
    assert found.count() == 5000 and PARTS > 1


def test_only_listed_keys_are_joined(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, k string")
    table = rows.groupBy("k").agg(F.count("*").alias("met"))
    assert sorted(r.id for r in join_spread(rows, table.where("met > 1"), ["k"], ["id"]).collect()) == [1, 2]
    assert join_spread(rows, table.limit(0), ["k"], ["id"]).count() == 0
