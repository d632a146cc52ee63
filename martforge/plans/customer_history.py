"""A customer history that stays right when changes arrive late or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.normalize import wall_clock
from martforge.operators.history import FIRST_VALID, changed_customers
from martforge.sources.tables import Sources

ATTRIBUTES = ["customer_name", "email", "city", "state", "country"]


def versions_of(states: DataFrame) -> DataFrame:
    """The versions that all known states of customers amount to.

    Of states that begin at the same instant the one with the largest
    ``change_id`` counts. A state that repeats the values before it starts no version.
    """
    rest = F.struct("change_id", *ATTRIBUTES)
    latest = states.groupBy("customer_pk", "valid_from").agg(F.max(rest).alias("state")).select("customer_pk", "valid_from", "state.*")
    by_time = Window.partitionBy("customer_pk").orderBy("valid_from")
    values = F.struct(*ATTRIBUTES)
    begun = latest.withColumn("before", F.lag(values).over(by_time)).filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(values))
    return begun.withColumn("end_date", F.lead("valid_from").over(by_time)).select(
        "customer_pk", *ATTRIBUTES, F.col("valid_from").alias("start_date"), "end_date", F.col("end_date").isNull().alias("is_current"))


class CustomerHistory:
    """``dim_customer`` with dated versions under one folder, next to every state it was told of.

    States are only ever added, also those that start no version at the time:
    an older change may come between and make them count. A load works out the
    versions of the customers it names anew, splitting stored ones where needed,
    and copies all others.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.loads = spark, root.rstrip("/"), 0

    def _written(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/load={self.loads}")

    def versions(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/dim_customer/load={self.loads}")

    def start(self, dim_customer: DataFrame) -> None:
        """The first load: each customer's row holds from the beginning."""
        self.loads = 1
        first = dim_customer.select("customer_pk", *ATTRIBUTES, wall_clock(FIRST_VALID).alias("valid_from"), F.lit(None).cast("long").alias("change_id"))
        self._written(first, "customer_states")
        self._written(versions_of(self.spark.read.parquet(f"{self.root}/customer_states/load=1")), "dim_customer")

    def load(self, sources: Sources, changes: DataFrame) -> None:
        """Take in changes of known customers, whenever they were made."""
        before = self.versions()
        fresh = changed_customers(sources, changes.filter(F.col("modified_date") > wall_clock(FIRST_VALID))) \
            .join(before.select("customer_pk"), "customer_pk", "left_semi")
        self.loads += 1
        self._written(fresh, "customer_states")
        states = [self.spark.read.parquet(f"{self.root}/customer_states/load={n}") for n in range(1, self.loads + 1)]
        touched = states[-1].select("customer_pk").distinct()
        known = states[0]
        for more in states[1:]:
            known = known.unionByName(more)
        self._written(before.join(touched, "customer_pk", "left_anti").unionByName(
            versions_of(known.join(touched, "customer_pk", "left_semi"))), "dim_customer")
