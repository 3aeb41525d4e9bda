from pyspark.sql import functions as F

from riskspark.operators import joins


def test_facts_of_a_frequent_key_are_joined_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_KEY", 100)
    facts = spark.range(2000).select("id", F.when(F.col("id") % 10 == 0, None).when(F.col("id") % 10 < 7, "often").otherwise(
        F.concat(F.lit("k"), F.col("id") % 300)).alias("key"))
    lookup = facts.where("key IS NOT NULL").groupBy("key").agg(F.count("id").alias("n"), F.sum("id").alias("total"))
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "-1")
    spark.conf.set(names[1], "false")
    try:
        found = joins.spread_lookup_join(facts, lookup, "key", "n").withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    wanted = facts.join(lookup, "key", "left").toPandas()
    columns = ["id", "key", "n", "total"]
    assert found[columns].sort_values("id").reset_index(drop=True).equals(wanted[columns].sort_values("id").reset_index(drop=True))
    for rows in (found[found.key == "often"], found[found.key.isna()]):
        assert rows.groupby("task").size().max() < 0.6 * len(rows)
