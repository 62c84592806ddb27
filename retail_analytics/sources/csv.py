"""CSV exports of the source system: spaced headers, ISO dates, CRLF lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retail_analytics.schemas import CSV_HEADERS, csv_schema

# Reader and writer options that keep text exactly as exported: no trimming,
# empty unquoted fields are nulls and quoted empty fields are empty strings.
_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def read_retail_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load the CSV export of raw table ``table`` into a typed DataFrame with
    snake-case column names.

    The file is read with a declared schema whose field names are the
    export's headers, and Spark checks the file's header line against them
    (``enforceSchema`` off), so a file with other or reordered headers is
    rejected. Malformed rows fail the read instead of turning into nulls.
    The file is split across tasks like any other CSV input.
    """
    headers = CSV_HEADERS[table]
    typed = csv_schema(table)
    spaced = T.StructType([T.StructField(h, f.dataType, True) for h, f in zip(headers, typed.fields)])
    df = (spark.read.options(**_CSV_OPTIONS)
          .option("enforceSchema", "false")
          .option("mode", "FAILFAST")
          .schema(spaced)
          .csv(path))
    return df.withColumnsRenamed({h: f.name for h, f in zip(headers, typed.fields)})


def write_retail_csv(df: DataFrame, path: str, table: str) -> None:
    """Write ``df`` (with the table's snake-case columns) in the export format:
    spaced headers, CRLF line ends, ISO dates, quoting only where needed.

    Spark writes one file per task; a reader takes the folder as one table.
    """
    headers = CSV_HEADERS[table]
    typed = csv_schema(table)
    out = df.select([df[f.name].alias(h) for h, f in zip(headers, typed.fields)])
    (out.write.options(**_CSV_OPTIONS)
     .option("lineSep", "\r\n")
     .option("emptyValue", '""')
     .mode("errorifexists")
     .csv(path))
