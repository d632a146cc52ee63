"""Where a mart lives: run-scoped table folders and an append-only control log.

Layout under the mart root::

    <table>/run=<n>/          dimensions: the whole table as of run n
                              facts: the rows run n appended
    <fact>/streamed/stream=<s>/batch=<b>/  the rows a stream's batch appended
    <fact>/retracted/run=<n>/ the keys of earlier rows that run n withdrew
    staging/<extract>/run=<n>/  the run's extracts, typed
    control_loads/entry=<k>/  one audit row per write, never rewritten

Runs are numbered through the whole mart, whichever process makes them. A run
reads run n-1 and writes run n, so no write replaces its own input. The control
row is written last, and never over another one; readers take the latest run
with a control row, so a run that fails part-way is invisible and the next one
overwrites its leftovers. One writer per mart at a time is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampNTZType

from martforge import schemas

FACT_TABLES = ("fact_internet_sales", "fact_reseller_sales")
DIMENSION_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_reseller", "dim_salesperson")

_CONTROL_LOG = StructType(schemas.CONTROL_LOADS.fields + [
    StructField("entry", LongType(), True), StructField("largest_keys", MapType(StringType(), LongType()), True),
    StructField("last_delivery", TimestampNTZType(), True)])


@dataclass(frozen=True)
class ControlState:
    """What a process starts from: the mart's last successful run and the process's own bookmark (wall-clock).

    ``largest_keys`` holds the largest ``sale_sk`` that loads gave out in each fact table, if the log knows it;
    ``last_delivery`` is the bookmark of a process that follows deliveries instead of order dates.
    """

    run_id: int = 0
    last_run: datetime | None = None
    entry: int = 0
    largest_keys: dict | None = None
    last_delivery: datetime | None = None


class MartStore:
    """Reads and writes the mart's run-scoped tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -----------------------------------------------------------
    def path(self, table: str, run_id: int) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def staging_path(self, extract: str, run_id: int) -> str:
        return f"{self.root}/staging/{extract}/run={run_id}"

    def streamed_path(self, table: str) -> str:
        return f"{self.root}/{table}/streamed"

    def retracted_path(self, table: str) -> str:
        return f"{self.root}/{table}/retracted"

    def violations_path(self, check: str, run_id: int) -> str:
        return f"{self.root}/violations/{check}/run={run_id}"

    # -- reading ---------------------------------------------------------
    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], schemas.MART_TABLES[table])

    def read(self, table: str, run_id: int) -> DataFrame:
        """A dimension as of ``run_id`` (empty before the first run)."""
        if run_id <= 0:
            return self.empty(table)
        return self.spark.read.schema(schemas.MART_TABLES[table]).parquet(self.path(table, run_id))

    def read_facts(self, table: str, up_to_run: int, but_batch: tuple[str, int] | None = None, with_run: bool = False) -> DataFrame:
        """All rows a fact table gained in runs 1..``up_to_run`` and from streams, without those withdrawn since.

        Streamed rows are there as soon as their batch is. ``but_batch`` names a
        stream and one of its batches to leave out. ``with_run`` adds
        ``load_run``, the run that added the row (null for streamed ones).
        """
        schema = schemas.MART_TABLES[table]
        paths = [self.path(table, r) for r in range(1, up_to_run + 1)]
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.empty(table)
        if with_run:
            run = F.regexp_extract("_metadata.file_path", "/run=([0-9]+)/", 1) if paths else F.lit(None)
            rows = rows.select("*", run.cast("int").alias("load_run"))
        if self.exists(self.streamed_path(table)):
            rows = rows.unionByName(self._streamed(table, but_batch), allowMissingColumns=True)
        if self.exists(self.retracted_path(table)):
            rows = rows.join(self._retracted(table).filter(F.col("run") <= up_to_run), "sale_sk", "left_anti")
        return rows

    def _retracted(self, table: str) -> DataFrame:
        schema = StructType([StructField("sale_sk", LongType()), StructField("run", IntegerType())])
        return self.spark.read.schema(schema).parquet(self.retracted_path(table))

    def _streamed(self, table: str, but_batch: tuple[str, int] | None = None) -> DataFrame:
        schema = schemas.MART_TABLES[table]
        streamed = self.spark.read.schema(StructType([*schema.fields, StructField("stream", StringType()), StructField("batch", LongType())])) \
            .parquet(self.streamed_path(table))
        if but_batch:
            streamed = streamed.filter((F.col("stream") != but_batch[0]) | (F.col("batch") != but_batch[1]))
        return streamed.drop("stream", "batch")

    def read_facts_of_run(self, table: str, run_id: int) -> DataFrame:
        """The rows a fact table gained in run ``run_id`` alone."""
        if run_id <= 0:
            return self.empty(table)
        return self.spark.read.schema(schemas.MART_TABLES[table]).parquet(self.path(table, run_id))

    def read_staging(self, extract: str, schema, run_id: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.staging_path(extract, run_id))

    def snapshot(self, run_id: int | None = None) -> dict:
        """Every mart table as readers see it after ``run_id`` (default: the last successful run)."""
        if run_id is None:
            run_id = self.last_run()
        tables = {t: self.read(t, run_id) for t in DIMENSION_TABLES}
        tables.update({t: self.read_facts(t, run_id) for t in FACT_TABLES})
        tables["control_loads"] = self.control_table()
        return tables

    # -- writing ---------------------------------------------------------
    def write(self, df: DataFrame, path: str) -> int:
        """Write ``df`` to ``path`` (replacing a failed attempt's leftovers); returns the row count."""
        observation = Observation()
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return int(observation.get.get("rows", 0) or 0)

    def write_table(self, df: DataFrame, table: str, run_id: int) -> int:
        return self.write(df.select(*schemas.MART_TABLES[table].fieldNames()), self.path(table, run_id))

    def retract(self, rows: DataFrame | None, table: str, run_id: int) -> None:
        """Withdraw earlier fact rows (``sale_sk``) from run ``run_id`` on; None clears what a failed attempt left."""
        path = f"{self.retracted_path(table)}/run={run_id}"
        if rows is not None or self.exists(path):
            self.write(self.spark.createDataFrame([], "sale_sk long") if rows is None else rows, path)

    def create_tables(self) -> list[str]:
        """Create every mart table, empty and typed, if it does not exist yet (as run 0).

        Existing tables are left alone, so this is safe to call before every
        load; it returns the tables it created.
        """
        created = []
        for table, schema in schemas.MART_TABLES.items():
            path = f"{self.root}/control_loads/entry=0" if table == "control_loads" else self.path(table, 0)
            if not self.exists(path):
                self.spark.createDataFrame([], schema if table != "control_loads" else _CONTROL_LOG) \
                    .write.mode("ignore").parquet(path)
                created.append(table)
        return created

    # -- control log -----------------------------------------------------
    def exists(self, path: str) -> bool:
        """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def _control_log(self) -> DataFrame:
        path = f"{self.root}/control_loads"
        if not self.exists(path):
            return self.spark.createDataFrame([], _CONTROL_LOG)
        return self.spark.read.schema(_CONTROL_LOG).option("recursiveFileLookup", "true").parquet(path)

    def last_run(self) -> int:
        """The mart's last successful run, 0 before the first."""
        return self._control_log().agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]

    def control_table(self) -> DataFrame:
        """One row per process: its latest control row."""
        columns = schemas.CONTROL_LOADS.fieldNames()
        return self._control_log().groupBy("process_name").agg(F.max_by(F.struct(*columns[1:]), "entry").alias("latest")) \
            .select("process_name", "latest.*")

    def control_history(self) -> DataFrame:
        """Every control row ever written, failed runs included; ``attempt`` numbers those of a process from 1."""
        written = Window.partitionBy("process_name").orderBy("entry")
        return self._control_log().withColumn("attempt", F.row_number().over(written)) \
            .select("process_name", "attempt", *schemas.CONTROL_LOADS.fieldNames()[1:])

    def committed(self, process_name: str) -> ControlState:
        """The mart's last run, the process's bookmark and the last control entry number (one small read)."""
        mine = F.when(F.col("process_name") == process_name, F.col("entry"))
        row = self._control_log().agg(
            F.coalesce(F.max("run_id"), F.lit(0)).alias("run_id"), F.coalesce(F.max("entry"), F.lit(0)).alias("entry"),
            F.max_by(F.col("last_run").cast("timestamp_ntz"), mine).alias("last_run"),
            F.max_by("last_delivery", mine).alias("last_delivery"),
            F.max_by("largest_keys", F.when(F.col("largest_keys").isNotNull(), F.col("entry"))).alias("largest_keys")).first()
        return ControlState(**row.asDict())

    def largest_key(self, table: str, state: ControlState, but_batch: tuple[str, int] | None = None) -> int:
        """The largest ``sale_sk`` a fact table ever had: from the control row and the streamed rows, or else from all rows."""
        known, rows = (state.largest_keys or {}).get(table), []
        if known is None:
            rows.append(self.read_facts(table, state.run_id, but_batch))
            if self.exists(self.retracted_path(table)):
                rows.append(self._retracted(table))
        elif self.exists(self.streamed_path(table)):
            rows.append(self._streamed(table, but_batch))
        return max([known or 0, *(df.agg(F.max("sale_sk")).first()[0] or 0 for df in rows)])

    def record(self, process_name: str, last_run: datetime | None, rows_extracted: int, rows_loaded: int,
               status: str, message: str, run_id: int, entry: int | None = None,
               largest_keys: dict | None = None, last_delivery: datetime | None = None) -> DataFrame:
        """Append the process's new control row (the upsert of the audit row) and return it.

        ``entry`` numbers the write; by default it follows the last one in the log.
        ``largest_keys`` saves the next run from looking for them in the facts.
        """
        if entry is None:
            entry = (self._control_log().agg(F.max("entry")).first()[0] or 0) + 1
        instant = last_run.replace(tzinfo=timezone.utc) if last_run is not None and last_run.tzinfo is None \
            else last_run
        row = [(process_name, instant, int(rows_extracted), int(rows_loaded), status, message, int(run_id), entry, largest_keys,
                last_delivery)]
        self.spark.createDataFrame(row, _CONTROL_LOG).coalesce(1).write.mode("error") \
            .parquet(f"{self.root}/control_loads/entry={entry}")
        return self.control_table().filter(F.col("process_name") == process_name)
