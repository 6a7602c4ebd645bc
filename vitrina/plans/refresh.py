"""Whole refresh of the published catalogue, with a report of what changed.

A catalogue store keeps each version of its tables (snapshot, manifest, moments,
vectors, search index, serving table, id map) in a folder of its own. A version counts
once its marker file exists, so readers move from all old tables to all new ones at
once, and a failed refresh changes nothing. Order tables lie elsewhere and stay as
they are.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import mart as M
from vitrina.operators.cleaning import CATALOG_EXPORT_SCHEMA
from vitrina.operators.common import ordered_positions
from vitrina.plans.catalog import SERVING_COLUMNS, run_index_build
from vitrina.plans.mart import mart_frame
from vitrina.session import claim_file, matching_paths, ntz, run_folder, written

log = logging.getLogger(__name__)


def _latest(spark: SparkSession, store: str, mark: str) -> int:
    found = matching_paths(spark, f"{store}/{mark}-*")
    return int(found[-1].rsplit("-", 1)[1]) if found else 0


def version_folder(store: str, version: int) -> str:
    return f"{store}/version-{version:010d}"


def published_folder(spark: SparkSession, store: str) -> str | None:
    """Where the tables of the latest published version lie; None before the first."""
    version = _latest(spark, store, "published")
    return version_folder(store, version) if version else None


def publish_catalog(spark: SparkSession, base: str, store: str, rows: DataFrame | None = None) -> str:
    """Prepare all catalogue tables from an export and publish them as the store's next version.

    Each run claims a number first, so runs at the same time never share a folder.
    """
    version = 1 + _latest(spark, store, "started")
    claim_file(spark, f"{store}/started-{version:010d}")
    folder = version_folder(store, version)
    counts = run_index_build(spark, base, folder, rows=rows)
    log.info("catalogue version %d: %d rows read, %d published", version, counts["rows_in"], counts["rows_out"])
    claim_file(spark, f"{store}/published-{version:010d}")
    return folder


def export_from_mart(mart: DataFrame, exported_at: dt.datetime) -> DataFrame:
    """The mart in the form of a catalogue export, in mart order."""
    rows = ordered_positions(mart, M.mart_order(mart), "row_no", start=0, dtype="long").withColumn("exported_at", ntz(exported_at))
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_EXPORT_SCHEMA.fields))


def catalog_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed per product between two serving tables; null equals null."""
    compared = [c for c in SERVING_COLUMNS if c not in ("item_id", "product_id")]
    old = before.select("product_id", F.struct(*SERVING_COLUMNS).alias("old"))
    new = after.select("product_id", F.struct(*SERVING_COLUMNS).alias("new"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in compared)))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    columns = F.when(both, differing).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("changed_columns") > 0, "changed").otherwise("unchanged")
    return old.join(new, "product_id", "full").withColumn("changed_columns", columns).select(
        "product_id", change.alias("change"), "changed_columns",
        F.col("old.item_id").alias("old_item_id"), F.col("new.item_id").alias("new_item_id"),
        F.col("old.list_price").alias("old_list_price"), F.col("new.list_price").alias("new_list_price"),
    )


def refresh_catalog(spark: SparkSession, base: str, store: str, exported_at: dt.datetime | None = None) -> DataFrame:
    """Publish the catalogue anew from the source tables in ``base`` and report changes per product.

    ``exported_at`` (UTC) is by default the present time.
    """
    exported_at = exported_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    before = published_folder(spark, store)
    rows = written(export_from_mart(mart_frame(spark, base), exported_at), "catalogue-export")
    after = spark.read.parquet(f"{publish_catalog(spark, base, store, rows)}/serving")
    return catalog_changes(spark.read.parquet(f"{before}/serving") if before else after.limit(0), after)


def catalog_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Publish the stored catalogue export, then refresh it from the source tables."""
    store = run_folder(spark, "catalogue-store")
    publish_catalog(spark, base, store)
    return refresh_catalog(spark, base, store)
