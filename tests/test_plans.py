"""Physical plans: pruning, pushed filters, per-group limits, and no Python in the hot paths."""

import pytest

from tessera.operators import efficiency as eff
from tessera.plans import efficiency, retail, salary, text
from tessera.sources.tables import read_parquet
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_products_prunes_columns_and_pushes_filters(spark):
    p = plan(retail.top_products(spark, tables_dir("sf0.01")))
    assert "TakeOrderedAndProject" in p
    assert "PushedFilters: [IsNotNull(InvoiceNo), IsNotNull(Quantity), IsNotNull(UnitPrice), Not(StringStartsWith(InvoiceNo,C))" in p
    assert "ReadSchema: struct<InvoiceNo:string,StockCode:string,Description:string,Quantity:int,UnitPrice:double,CustomerID:string>\n" in p


@pytest.mark.parametrize(
    "query",
    [retail.top_products_per_country, retail.top_customers_per_country],
    ids=["products", "customers"],
)
def test_per_group_top_n_limits_before_the_shuffle(spark, query):
    p = plan(query(spark, tables_dir("sf0.01")))
    assert p.count("WindowGroupLimit") >= 2


def test_season_slice_reads_one_folder(spark, tmp_path):
    path = str(tmp_path / "eff")
    efficiency.run_efficiency_table(*efficiency._sources(spark, tables_dir("sf0.01")), path)
    p = plan(eff.season_slice(read_parquet(spark, path), 2000))
    assert "PartitionFilters: [isnotnull(season_year" in p and "= 2000)]" in p
    ranked = plan(eff.top_per_season(read_parquet(spark, path), 3))
    assert "WindowGroupLimit" in ranked


def test_season_report_prunes_change_log(spark, tmp_path):
    accepted = salary.salary_workbook_conform(spark, tables_dir("sf0.01"))
    table = salary.run_incremental_load(accepted, str(tmp_path / "salary"))
    p = plan(salary.season_salaries(table, 2016))
    assert "PartitionFilters: [isnotnull(season_end" in p


@pytest.mark.parametrize(
    "query",
    [
        retail.customer_statistics,
        retail.monthly_sales,
        retail.sales_ingest,
        text.top_terms,
        text.corpus_tokens,
        text.approx_vocabulary_size,
        efficiency.join_season_stats,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_evaluation(spark, query):
    p = plan(query(spark, tables_dir("sf0.01")))
    assert not any(node in p for node in PYTHON_NODES)


def test_partition_sizing():
    from tessera import workspace

    assert workspace.shuffle_partitions_for(10**6) == 200
    assert workspace.shuffle_partitions_for(100 * 2**30) == 400
    assert workspace.shuffle_partitions_for(100 * 2**40) == 409_600
    conf = workspace.recommended_conf(100 * 2**30)
    assert conf["spark.sql.shuffle.partitions"] == "400" and conf["spark.sql.adaptive.enabled"] == "true"
