"""CSV interchange files and typed staging.

Interchange files are UTF-8 CSV with a header line, comma separators,
double-quote quoting (a quote inside a value is doubled), and the marker
``\\N`` for null. Values are written as they are: no trimming, '' is an
empty quoted field distinct from null, and commas, quotes, accents and line
breaks survive. Reading declares the schema and matches columns by header
name; staging loads match them by position and fail the whole load on any
value that does not fit its type.

A literal text value equal to the marker cannot be told apart from null;
that is the format's own limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.config import NULL_MARKER

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def csv_export(df: DataFrame, path: str) -> int:
    """Write ``df`` as interchange CSV files under ``path``; returns the data records written.

    An empty input gives a header-only file.
    """
    observation = Observation()
    text = df.select(*[F.col(c).cast("string").alias(c) if not isinstance(df.schema[c].dataType, StructType)
                       else F.to_json(c).alias(c) for c in df.columns])
    text.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
        .options(**WRITE_OPTIONS).csv(path)
    return int(observation.get.get("rows", 0) or 0)


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read interchange CSV files back with a declared schema, matching columns by header name.

    Files may order their columns differently from ``schema``: the header
    line decides. Records may span lines (quoted line breaks), so each file is
    read whole by one task; write many files for parallel reads.
    """
    header = spark.read.options(**READ_OPTIONS).csv(path).columns
    known = {f.name: f for f in schema.fields}
    file_schema = StructType([known[name] if name in known else _string_field(name) for name in header])
    df = spark.read.options(**READ_OPTIONS).schema(file_schema).option("enforceSchema", "false").csv(path)
    return df.select(*schema.fieldNames())


def _string_field(name: str):
    from pyspark.sql.types import StringType, StructField
    return StructField(name, StringType(), True)


def _typed_csv(spark: SparkSession, csv_path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**READ_OPTIONS).option("mode", "FAILFAST").option("enforceSchema", "true") \
        .schema(schema).csv(csv_path)


def staging_load(spark: SparkSession, loads: list[tuple[str, StructType, str]]) -> list[DataFrame]:
    """Load interchange CSV files into typed staging tables by column position, all or nothing.

    ``loads`` lists (csv path, staging schema, staging table path). Every file
    is parsed with its schema in FAILFAST mode before anything is written, so
    one value that does not fit fails the whole step and leaves staging as it
    was. Each load then replaces its staging table (staging holds one run).
    """
    typed = [_typed_csv(spark, csv_path, schema) for csv_path, schema, _ in loads]
    for df in typed:
        # Touch every column: a bare count would let the CSV reader skip parsing them.
        df.agg(*[F.count(c) for c in df.columns]).collect()
    for df, (_, schema, table_path) in zip(typed, loads):
        df.write.mode("overwrite").parquet(table_path)
    return [spark.read.schema(schema).parquet(table_path) for _, schema, table_path in loads]
