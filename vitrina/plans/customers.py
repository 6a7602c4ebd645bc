"""Customer jobs: one up-to-date record for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import customers as C
from vitrina.session import run_folder, written
from vitrina.sources.tables import read_table


def run_customer_job(records: DataFrame, out_dir: str) -> dict[str, str]:
    """Write which customer each record belongs to (``members``), and the ``customers``."""
    paths = {"members": f"{out_dir}/members", "customers": f"{out_dir}/customers"}
    C.with_customer(written(C.clean_records(records), "clean-records")).write.mode("overwrite").parquet(paths["members"])
    C.latest_details(records.sparkSession.read.parquet(paths["members"])).write.mode("overwrite").parquet(paths["customers"])
    return paths


def unified_customers(spark: SparkSession, base: str) -> DataFrame:
    """Every customer known from contact details, with the latest of each detail."""
    paths = run_customer_job(read_table(spark, base, "customer_records"), run_folder(spark, "customers"))
    return spark.read.parquet(paths["customers"])
