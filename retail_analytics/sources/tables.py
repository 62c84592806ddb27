"""Reading the raw tables of a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_analytics.schemas import RAW_TABLES


def read_table(spark: SparkSession, location: str, name: str, declared: bool = True) -> DataFrame:
    """Scan table ``name`` of ``location``.

    ``location`` is a folder holding one Parquet dataset per table
    (``<location>/<name>.parquet``) or, when it has no slash, a catalog
    database whose table is read with ``spark.table``.

    Raw tables are read with their declared schema, which spares reading
    file footers to infer one; a stored column of another type then fails
    the scan. ``declared=False`` reads the schema the files carry, as the
    schema checks (``validate_schema``) need.
    """
    if "/" in location or ":" in location:
        path = f"{location.rstrip('/')}/{name}.parquet"
        if declared and name in RAW_TABLES:
            return spark.read.schema(RAW_TABLES[name]).parquet(path)
        return spark.read.parquet(path)
    return spark.table(f"{location}.{name}")


def load_tables(spark: SparkSession, location: str, *names: str, declared: bool = True) -> dict[str, DataFrame]:
    """Read several raw tables of a location by name."""
    return {name: read_table(spark, location, name, declared) for name in (names or RAW_TABLES)}


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Fail unless ``df`` has every column of raw table ``table`` with its type.

    Extra columns are allowed; the returned frame holds the declared
    columns only, in schema order.
    """
    expected = RAW_TABLES[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))
    return df.select([f.name for f in expected.fields])
