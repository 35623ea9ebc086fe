from pyspark.sql import functions as F

from quayside.llm.corpus import hint_shuffle_join, store


def test_skewed_key_is_split_when_session_disables_skew_join(spark):
    session = spark.newSession()
    settings = {
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    df = session.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined = df.join(
        hint_shuffle_join(store(df.select("key").distinct())), "key"
    ).withColumn("task", F.spark_partition_id())
    grouped = store(
        joined.groupBy("key").agg(
            F.sum("id").alias("total"), F.collect_set("task").alias("tasks")
        )
    )

    hot_key_row = grouped.filter("key = 0").first()
    assert hot_key_row.total == sum(range(0, 300_000, 3)) and len(hot_key_row.tasks) > 1
    assert {name: session.conf.get(name) for name in settings} == settings
