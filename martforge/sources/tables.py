"""Source tables of the order-entry system, as DataFrames.

``Sources`` holds one DataFrame per source table. It is built from a folder
of Parquet files (one file or folder per table) and can carry an optional
upper bound on order dates, which turns a full source into the source as it
stood at a point in time: that is how backfills replay history run by run.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.normalize import wall_clock

# Source tables whose size is fixed by the business (a few dozen rows each,
# whatever the order volume): they are broadcast to the joins that use them.
FIXED_SIZE_TABLES = ("sales_territories", "state_provinces", "product_subcategories", "sales_staff")
# Largest on-disk size at which a lookup table is broadcast by hint; beyond it
# (or when the size cannot be measured) the join is left to the planner.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
# On-disk size from which names and addresses are never broadcast: in memory they take some thirty times as much.
SPREAD_FROM_BYTES = 2 * 1024 * 1024

GROWING_TABLES = ("order_headers", "order_details", "header_extract_text", "customer_accounts",
                  "persons", "addresses", "stores", "products")

SOURCE_TABLES = GROWING_TABLES + FIXED_SIZE_TABLES


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored_size(df: DataFrame) -> int | None:
    """Bytes of the files a file-based DataFrame reads (None when it reads no files, e.g. JDBC)."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        total += int(path.getFileSystem(conf).getFileStatus(path).getLen())
    return total


@dataclass(frozen=True)
class Sources:
    """The source tables a load reads, plus an optional order-date upper bound.

    ``until`` (exclusive) hides orders dated on or after it, and orders without
    a date, so a run sees the source as it stood then. Lines follow their
    header: the extracts only take lines of qualifying headers.
    """

    tables: dict = field(default_factory=dict)
    until: datetime | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, names=SOURCE_TABLES) -> "Sources":
        return cls({name: read_table(spark, source_dir, name) for name in names})

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, table_names: dict, split_keys: dict | None = None,
                  properties: dict | None = None) -> "Sources":
        """Source tables read from a relational database.

        ``table_names`` maps each source table to its table (or subquery) in
        the database. ``split_keys`` maps large tables to (key, lower, upper,
        parts): they are read in ``parts`` parallel key ranges that cover every
        row exactly once. Filters such as the extract cutoff are pushed into
        the database query.
        """
        from martforge.sources.scan import read_jdbc_table
        split_keys = split_keys or {}
        tables = {}
        for name, db_table in table_names.items():
            if name in split_keys:
                key, lower, upper, parts = split_keys[name]
                tables[name] = read_jdbc_table(spark, url, db_table, key, lower, upper, parts, properties)
            else:
                tables[name] = spark.read.jdbc(url, db_table, properties=properties or {})
        return cls(tables)

    def table(self, name: str) -> DataFrame:
        df = self.tables[name]
        if name == "order_headers" and self.until is not None:
            df = df.filter(F.col("order_date") < wall_clock(self.until))
        return df

    def lookup(self, name: str) -> DataFrame:
        """A fixed-size lookup table, hinted for broadcast once its files are measured to be small."""
        if name not in FIXED_SIZE_TABLES:
            raise ValueError(f"{name} is not a fixed-size lookup table")
        df = self.tables[name]
        size = stored_size(df)
        return F.broadcast(df) if size is not None and size <= BROADCAST_LIMIT_BYTES else df

    def spread(self, name: str) -> DataFrame:
        """A growing table for joins that shuffle it once its files are measured to be large, so that no task holds it whole."""
        df = self.table(name)
        return df.hint("merge") if (stored_size(df) or 0) > SPREAD_FROM_BYTES else df

    def bounded(self, until: datetime | None) -> "Sources":
        """The same source seen with an order-date upper bound (or none)."""
        return replace(self, until=until)

    def delivered_before(self, time: datetime) -> "Sources":
        """The same source with only the orders and lines that had arrived before ``time``."""
        arrived = F.col("modified_date") < wall_clock(time)
        return self.with_table("order_headers", self.tables["order_headers"].filter(arrived)) \
            .with_table("order_details", self.tables["order_details"].filter(arrived))

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        tables = dict(self.tables)
        tables[name] = df
        return replace(self, tables=tables)

    @property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def order_details(self) -> DataFrame:
        return self.table("order_details")
