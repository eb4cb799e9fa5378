"""Versioned salary table against a plain-Python model of the merge rules."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators import salary
from tessera.operators.upsert import upsert
from tessera.operators.versioned import VersionedTable
from tessera.plans import salary as salary_plans
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir
from tests.salary_model import load, merge
from tests.test_plans import plan


def _accepted_rows(sf):
    t = pq.read_table(f"{tables_dir(sf)}/salary_workbook.parquet").to_pylist()
    return [
        (r["player_name"], r["salary_in_usd"], r["season_start"], r["season_end"], r["team"], r["full_team_name"], r["workbook"])
        for r in t
        if None not in (r["player_name"], r["salary_in_usd"], r["season_start"], r["season_end"])
    ]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(request, spark):
    sf = request.param
    accepted = salary.conform(spark.read.parquet(f"{tables_dir(sf)}/salary_workbook.parquet"))
    root = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/test-salary-{sf}-{dt.datetime.now().timestamp()}"
    table = salary_plans.run_incremental_load(accepted, root)
    states, stats = load(_accepted_rows(sf))
    return sf, accepted, table, states, stats


def test_conform_keeps_rows_with_required_fields(spark, loaded):
    sf, accepted, *_ = loaded
    expected = _accepted_rows(sf)
    actual = spark_rows(accepted.select(*salary.SALARY_SCHEMA.fieldNames(), "workbook"))
    assert_same_rows(actual, expected)


def test_rejects_name_missing_fields(spark):
    # Made-up workbook rows with missing fields.
    raw = spark.createDataFrame(
        [(1, "w", None, 5, 1990, 1991, "T", "Team"), (2, "w", "A", None, 1990, None, None, None), (3, "w", "B", 7, 1990, 1991, None, None)],
        "register_value long, workbook string, player_name string, salary_in_usd long, season_start int, season_end int, team string, full_team_name string",
    )
    assert spark_rows(salary.rejects(raw).orderBy("register_value")) == [(1, "w", "player_name"), (2, "w", "salary,season_end")]


def test_final_table_matches_model(loaded):
    _, _, table, states, _ = loaded
    assert_same_rows(spark_rows(table.read()), states[-1])


def test_every_version_matches_model(loaded):
    _, _, table, states, _ = loaded
    for version in (1, len(states) // 2, len(states) - 1):
        assert_same_rows(spark_rows(table.read(version)), states[version - 1])


def test_snapshots_and_history(loaded):
    _, _, table, _, stats = loaded
    snaps = spark_rows(table.snapshots())
    expected = [(i, lab[0], lab[1], n, ins, upd, held, total) for i, (lab, n, ins, upd, held, total) in enumerate(stats, 1)]
    assert snaps == expected
    hist = spark_rows(table.history())
    assert [r[0] for r in hist] == list(range(1, len(stats) + 1))
    assert [r[1] for r in hist] == [None] + list(range(1, len(stats)))
    times = [r[4] for r in hist]
    assert all(a < b for a, b in zip(times, times[1:]))


def test_time_travel(loaded):
    _, _, table, states, _ = loaded
    hist = spark_rows(table.history())
    mid = len(hist) // 2
    assert_same_rows(spark_rows(table.as_of(hist[mid - 1][4])), states[mid - 1])
    between = hist[mid - 1][4] + (hist[mid][4] - hist[mid - 1][4]) / 2
    assert_same_rows(spark_rows(table.as_of(between)), states[mid - 1])
    with pytest.raises(ValueError):
        table.as_of(hist[0][4] - dt.timedelta(seconds=1))


def test_rerun_applies_nothing(loaded):
    _, accepted, table, states, _ = loaded
    log = table.apply_batches(accepted)
    assert log.count() == 0
    assert_same_rows(spark_rows(table.read()), states[-1])


def test_restart_after_stops_matches_one_run(spark, scratch, monkeypatch):
    sf = "sf0.01"
    accepted = salary.conform(spark.read.parquet(f"{tables_dir(sf)}/salary_workbook.parquet"))
    root = f"{scratch}/restart"
    salary_plans.run_incremental_load(accepted, root, max_batches=5)
    table = salary_plans.salary_table(spark, root)

    def stop(self, entries):
        raise RuntimeError("stopped before commit")

    # A stop in the middle of a batch: its images are written, its commit is not.
    with monkeypatch.context() as mp:
        mp.setattr(VersionedTable, "_commit", stop)
        with pytest.raises(RuntimeError):
            table.apply_batches(accepted, max_batches=3)
    assert table.history().count() == 5
    states, _ = load(_accepted_rows(sf))
    assert_same_rows(spark_rows(table.read()), states[4])
    salary_plans.run_incremental_load(accepted, root, max_batches=20)
    salary_plans.run_incremental_load(accepted, root)
    assert_same_rows(spark_rows(table.read()), states[-1])
    assert [r[0] for r in spark_rows(table.history())] == list(range(1, len(states) + 1))


def test_single_upsert_matches_model(spark):
    rows = _accepted_rows("sf0.01")
    target = [r[:6] for r in rows if r[6] == salary_plans.FIRST_EDITION]
    source = [r[:6] for r in rows if r[6] == salary_plans.SECOND_EDITION]
    expected, *_ = merge(target, source)
    actual = spark_rows(salary_plans.salary_upsert(spark, tables_dir("sf0.01")))
    assert_same_rows(actual, expected)


def test_upsert_rules_on_small_rows(spark):
    schema = salary.SALARY_SCHEMA
    target = spark.createDataFrame(
        [("A", 1, 1990, 1991, "X", "Xs"), ("B", 2, 1990, 1991, "Y", "Ys"), ("N", 3, 1990, 1991, None, None), ("D", 9, 1990, 1991, "Z", "Zs")],
        schema,
    )
    source = spark.createDataFrame(
        [
            ("A", 10, 1990, 1991, "X", None),  # match: NULL overwrites team_full_name
            ("C", 5, 1990, 1991, "X", "Xs"),  # new key
            ("N", 3, 1990, 1991, None, None),  # NULL team never matches
            ("D", 11, 1990, 1991, "Z", "Zs"),  # duplicate key matching a row: set aside
            ("D", 12, 1990, 1991, "Z", "Zs"),
            ("E", 1, 1990, 1991, "Q", "Qs"),  # duplicate new key: both inserted
            ("E", 2, 1990, 1991, "Q", "Qs"),
        ],
        schema,
    )
    result = upsert(target, source, salary.MATCH_KEYS, salary.UPDATED)
    expected = [
        ("A", 10, 1990, 1991, "X", None), ("B", 2, 1990, 1991, "Y", "Ys"), ("N", 3, 1990, 1991, None, None),
        ("D", 9, 1990, 1991, "Z", "Zs"), ("C", 5, 1990, 1991, "X", "Xs"), ("N", 3, 1990, 1991, None, None),
        ("E", 1, 1990, 1991, "Q", "Qs"), ("E", 2, 1990, 1991, "Q", "Qs"),
    ]
    assert_same_rows(spark_rows(result.table), expected)
    assert result.quarantined.count() == 2
    assert result.source_rows() == 7
    again = upsert(result.table, source.filter(F.col("player_name") != "E"), salary.MATCH_KEYS, salary.UPDATED)
    # A and C now match and are rewritten, D is set aside again, the NULL-team row is inserted again.
    assert again.table.count() == len(expected) + 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (salary_plans.salary_workbook_conform, "SALARY_WORKBOOK_CONFORM_SQL"),
        (salary_plans.salary_batch_rejects, "SALARY_BATCH_REJECTS_SQL"),
    ],
    ids=["conform", "rejects"],
)
def test_workbook_checks_match_reference_sql(spark, sf, query, sql):
    from tessera.plans import salary_sql
    from tests.compare import duckdb_rows

    d = tables_dir(sf)
    assert_same_rows(spark_rows(query(spark, d)), duckdb_rows(d, getattr(salary_sql, sql), ["salary_workbook"]))


def test_the_name_follows_the_latest_version(spark, scratch):
    accepted = salary.conform(spark.read.parquet(f"{tables_dir('sf0.01')}/salary_workbook.parquet"))
    states, _ = load(_accepted_rows("sf0.01"))
    name = "salary_name_test.salaries"
    salary_plans.salary_table(spark, f"{scratch}/named", name).ensure_table()
    assert spark.table(name).columns == salary.SALARY_SCHEMA.fieldNames() and spark.table(name).count() == 0
    for done in (12, len(states) - 1, len(states)):
        left = done - salary_plans.salary_table(spark, f"{scratch}/named").history().count()
        salary_plans.run_incremental_load(accepted, f"{scratch}/named", max_batches=left, name=name)
        assert_same_rows(spark_rows(spark.table(name)), states[done - 1])
    season = spark.sql(f"SELECT * FROM {name} WHERE season_end = 2016")
    assert_same_rows(spark_rows(season), [r for r in states[-1] if r[3] == 2016])
    assert "season_end" in season._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]


def test_version_diff_is_a_multiset_difference(loaded):
    _, _, table, states, stats = loaded
    old = next(i for i, st_ in enumerate(stats, 1) if st_[0][0] == salary_plans.SECOND_EDITION) - 1
    diff = spark_rows(table.diff(old))
    before, after = Counter(states[old - 1]), Counter(states[-1])
    expected = [("added", *r) for r in (after - before).elements()] + [("removed", *r) for r in (before - after).elements()]
    assert_same_rows(diff, expected)


def _season_order(rows):
    return sorted(rows, key=lambda r: (-r[1], r[0], r[4] is None, r[4] or ""))


def test_season_reports_match_model(loaded):
    sf, accepted, table, states, _ = loaded
    final = states[-1]
    season = [r for r in final if r[3] == 2016]
    got = spark_rows(salary_plans.season_salaries(table, 2016))
    assert_same_rows(got, season)
    assert [r[1] for r in got] == sorted((r[1] for r in season), reverse=True)
    top = spark_rows(salary_plans.top_paid(table, 2016, 10))
    expected_top = sorted(season, key=lambda r: (-r[1], r[0], r[4] is None, r[4] or "", r[5] is None, r[5] or ""))[:10]
    assert top == [(r[0], r[1], r[4], r[5], r[3]) for r in expected_top]


def test_salary_counts_match_model(spark, loaded):
    sf, accepted, table, states, _ = loaded
    raw = spark.read.parquet(f"{tables_dir(sf)}/salary_workbook.parquet")
    rows = _accepted_rows(sf)
    seasons = {r[3] for r in rows}
    (got,) = spark_rows(salary_plans.salary_counts(raw, accepted, table.read()))
    assert got == (
        raw.count(), len(rows), len(seasons), min(seasons), max(seasons),
        len(states[-1]), sum(1 for r in states[-1] if r[3] == 2016),
    )


def test_salary_history_job(spark, scratch):
    sf = "sf0.01"
    raw = spark.read.parquet(f"{tables_dir(sf)}/salary_workbook.parquet")
    result = salary_plans.run_salary_history(raw, f"{scratch}/hist", name="salary_test_db.salaries")
    states, stats = load(_accepted_rows(sf))
    assert_same_rows(spark_rows(result.table.read()), states[-1])
    assert set(result.reports) == {"season_salaries", "top_paid", "history", "snapshots", "counts"}
    assert result.reports["history"].count() == len(stats)
    assert spark.read.parquet(f"{scratch}/hist/rejects").count() == 12
    assert spark.catalog.tableExists("salary_test_db.salaries")


def test_two_writers_are_an_error(spark, scratch, monkeypatch):
    accepted = salary.conform(spark.read.parquet(f"{tables_dir('sf0.001')}/salary_workbook.parquet"))
    table = salary_plans.salary_table(spark, f"{scratch}/race")
    late = salary_plans.salary_table(spark, f"{scratch}/race")
    # The late load read the commit log before the other one committed.
    monkeypatch.setattr(late, "_log", lambda: None)
    table.apply_batches(accepted, max_batches=2)
    with pytest.raises(Exception, match="one writer"):
        late.apply_batches(accepted, max_batches=2)
        table.read().collect()


def test_salary_history_runs_again_on_its_own_table(spark, scratch):
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/salary_workbook.parquet")
    first = salary_plans.run_salary_history(raw, f"{scratch}/again").table
    before = spark_rows(first.read())
    again = salary_plans.run_salary_history(raw, f"{scratch}/again").table
    assert_same_rows(spark_rows(again.read()), before)
    assert again.history().count() == first.history().count()


def test_rows_get_their_batch_number_without_a_shuffle(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([("A", 1, 1990, 1991, "X", "Xs", "w")], "player_name string, salary long, season_start int, season_end int, team string, team_full_name string, workbook string")
    table, fold, numbered = salary_plans.salary_table(spark, f"{scratch}/numbered"), VersionedTable._fold, []
    monkeypatch.setattr(VersionedTable, "_fold", lambda self, base, batch: numbered.append(plan(batch)) or fold(self, base, batch))
    table.apply_batches(rows)
    assert "BroadcastHashJoin" in numbered[0] and "hashpartitioning" not in numbered[0]


def test_an_update_keeps_columns_that_it_does_not_set(spark, scratch):
    # Made-up rows: id, team, pay, desk, batch. A desk is given once and stays.
    rows = [
        (1, "X", 10, "d1", 1), (1, "X", 11, "d2", 1), (2, None, 5, "d3", 1), (3, "X", 7, "d4", 1),
        (1, "X", 20, "d5", 2), (2, None, 6, "d6", 2), (3, "X", 8, "d7", 2), (3, "X", 9, "d8", 2), (4, "Y", 1, "d9", 2),
        (1, "X", 30, None, 3), (3, "X", None, "d0", 3), (4, "Y", 2, "d9", 3),
    ]
    schema = "id int, team string, pay int, desk string, batch int"
    expected = [(1, "X", 30, "d1"), (1, "X", 30, "d2"), (2, None, 5, "d3"), (2, None, 6, "d6"), (3, "X", None, "d4"), (4, "Y", 2, "d9")]
    for sittings in (1, 3):
        source = spark.createDataFrame(rows, schema)
        table = VersionedTable(
            spark, f"{scratch}/{sittings}", source.drop("batch").schema, ["id", "team"], ["pay"], ["batch"], [source.schema["batch"].dataType], "id"
        )
        for _ in range(sittings):
            table.apply_batches(source, max_batches=3 // sittings)
        assert_same_rows(spark_rows(table.read()), expected)
        assert_same_rows(spark_rows(table.quarantined().select("pay", "batch_id")), [(8, 2), (9, 2)])
