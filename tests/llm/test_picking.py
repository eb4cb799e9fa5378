"""Rows that a join needs, told from the others."""

import pytest
from pyspark.sql import functions as F

from tessera.llm.order_minhash import _shingles_of, without_duplicates
from tessera.llm.picking import part_by_keys
from tessera.llm.private_data import redacted


def test_no_wanted_row_is_missed(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("x").alias("text"))
    wanted = spark.createDataFrame([(None,), *((i * 97,) for i in range(1, 150)), (97,), (-5,)], "key bigint")
    some, others = part_by_keys(rows, [F.col("id")], wanted, [F.col("key")])
    some, others = ([r.id for r in part.collect()] for part in (some, others))
    assert {None, *(i * 97 for i in range(1, 150))} <= set(some) and len(some) < 160
    assert len(some) + len(others) == 20_000 and not set(some) & set(others)


def test_lists_of_other_texts_are_left_out(spark):
    table = spark.range(5_000).select("id", F.array(F.lit(1)).alias("runs"))
    assert _shingles_of(table, spark.range(7, 10), "id").count() < 10


@pytest.mark.parametrize("job", [without_duplicates, redacted])
def test_texts_that_need_no_change_are_not_shuffled(spark, scratch, job):
    # Made-up texts; the last one repeats another and holds an address made up for the test.
    texts = [" ".join(f"w{i * k}" for k in range(1, 9)) for i in range(1, 60)] + ["Write to ann@example.org today."] * 2
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1).write.parquet(f"{scratch}/docs")
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in plain}
    try:
        for key, value in plain.items():
            spark.conf.set(key, value)
        found = job(spark.read.parquet(f"{scratch}/docs")).select("doc_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == (60 if job is without_duplicates else 61)
    assert len({r.task for r in found if r.doc_id < 59}) == 1
