"""Property tests on random small inputs."""

import math
import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import salary
from tessera.operators import text as text_ops
from tessera.operators.topn import rank_within
from tessera.operators.upsert import upsert
from tessera.plans import salary as salary_plans
from tests.compare import assert_same_rows, spark_rows
from tests.salary_model import load

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

names = st.sampled_from(["Ann", "Bo", "Cy"])
teams = st.sampled_from(["X", "Y", None])
rows = st.tuples(
    names,
    st.integers(1, 9),
    st.just(1990),
    st.sampled_from([1991, 1992]),
    teams,
    st.sampled_from(["Full", None]),
    st.sampled_from(["w1.xlsx", "w2.xlsx", "w3.xlsx"]),
)


@SETTINGS
@given(st.lists(rows, min_size=1, max_size=25))
def test_one_pass_load_equals_batch_by_batch(spark, batch_rows):
    df = spark.createDataFrame(
        batch_rows,
        "player_name string, salary long, season_start int, season_end int, team string, "
        "team_full_name string, workbook string",
    )
    root = f"{spark.conf.get('spark.checkpoint.dir', None) or spark.sparkContext.getCheckpointDir()}/prop-{uuid.uuid4().hex}"
    table = salary_plans.run_incremental_load(salary.conform(df), root)
    states, stats = load(batch_rows)
    assert_same_rows(spark_rows(table.read()), states[-1])
    snaps = spark_rows(table.snapshots())
    assert [s[3:] for s in snaps] == [st_[1:] for st_ in stats]


@SETTINGS
@given(st.lists(st.text(alphabet="ab' xyzcé", max_size=30), min_size=1, max_size=15))
def test_term_frequency_sums_to_one(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "text string")
    tf = spark_rows(text_ops.term_frequency(df, 1))
    if tf:
        assert math.isclose(sum(r[2] for r in tf), 1.0)
        assert all(r[1] > 0 for r in tf)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.integers(0, 5)), max_size=30), st.integers(-1, 4))
def test_rank_within_returns_min_of_n_and_group_size(spark, values, n):
    df = spark.createDataFrame(values, "g string, v int")
    out = spark_rows(rank_within(df, ["g"], [F.asc("v")], n))
    sizes = Counter(g for g, _ in values)
    got = Counter(r[0] for r in out)
    for g, size in sizes.items():
        assert got.get(g, 0) == min(max(n, 0), size)


@SETTINGS
@given(st.lists(rows, min_size=1, max_size=15))
def test_upsert_is_idempotent_for_unique_present_keys(spark, source_rows):
    keyed = {}
    for r in source_rows:
        if r[4] is not None:
            keyed[(r[0], r[3], r[4])] = r[:6]
    source = spark.createDataFrame(list(keyed.values()) or [("Z", 1, 1990, 1991, "X", None)], salary.SALARY_SCHEMA)
    target = spark.createDataFrame([("Ann", 5, 1990, 1991, "X", "Old")], salary.SALARY_SCHEMA)
    once = upsert(target, source, salary.MATCH_KEYS, salary.UPDATED).table
    twice = upsert(once, source, salary.MATCH_KEYS, salary.UPDATED).table
    assert_same_rows(spark_rows(twice), spark_rows(once))
