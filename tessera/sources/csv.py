"""CSV sources and report sinks.

Quotes inside fields are escaped by doubling them, on both read and write, so a
description holding ``"`` and ``,`` survives a round trip. Leading and trailing
spaces are kept on write, since they are part of the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The fixed column layout of the raw sales export, bound by position.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

SALES_ENCODING = "ISO-8859-1"


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    schema: T.StructType | None = None,
    encoding: str = "UTF-8",
    null_value: str = "",
    multi_line: bool = False,
) -> DataFrame:
    """Read every CSV file under ``path`` with a header line.

    With ``schema`` the columns are bound by position and a field that cannot
    be read as its type becomes NULL while the row is kept. Without it the
    types are inferred from the data, which costs one extra pass. ``null_value`` is the
    text that stands for NULL; ``multi_line`` allows line breaks inside quoted fields.
    """
    reader = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw sales export: Latin-1 CSV files with a header and eight fixed columns.

    Descriptions may hold line breaks, so each file is read by one task; export large tables
    as many files.
    """
    return read_csv(spark, path, schema=SALES_SCHEMA, encoding=SALES_ENCODING, multi_line=True)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    encoding: str = "UTF-8",
    null_value: str = "",
    rows_per_file: int = 0,
) -> None:
    """Write ``df`` as CSV with a header into the new folder ``path``.

    Fails if ``path`` already holds data (nothing is ever deleted);
    ``single_file`` writes one file through one task, for small reports. A file gets at
    most ``rows_per_file`` rows, 0 meaning any number.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("encoding", encoding)
        .option("maxRecordsPerFile", rows_per_file)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
