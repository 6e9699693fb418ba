"""Curation jobs: load raw extracts with declared schemas, normalise, quarantine and write curated tables.

* ``curate_orders`` keeps every order header with an order date, folds codes,
  trims trailing spaces and writes the table partitioned by order day; headers
  without a date go to quarantine with a reason.  Curated plus quarantined rows
  always equal the raw rows.
* ``curate_stock_snapshot`` collapses repeated extract rows (counting copies),
  flags unknown items and locations and publishes the current-stock table as a
  new committed version.
* ``curate_scan_log`` loads the scan log incrementally as a stream, drops exact
  repeats, builds one scan timestamp and appends to a table partitioned by scan
  date.  Late uploads are flagged when the table is read, so the flag does not
  depend on the order in which files arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from palletry.functions.codes import code
from palletry.functions.time import scan_time
from palletry.session import job_folder
from palletry.sinks.tables import (
    _fs,
    committed_versions,
    publish,
    read_published,
    read_written,
    version_name,
    write_dated,
)
from palletry.sources.schema import schema_of
from palletry.sources.tables import CODE_COLUMNS, read_raw, tables_glob

ORDER_CODES = CODE_COLUMNS["wh_order"]
# The columns of the curated order table that its readers select; the table holds every other raw column too.
CURATED_ORDER_COLUMNS = (
    "order_number", "wh_id", "order_date", "order_day", "latest_ship_date", "priority", "status", "order_type",
    "wcs_status", "carrier_code", "carrier", "customer_name", "ship_to_name", "ship_to_city", "ship_to_country_code",
)


def curate_orders(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(curated, quarantine)`` from raw order headers, with all their columns.

    Codes are folded, other text loses its trailing spaces only.  Curated rows gain ``order_day``; rows without
    an order date go to quarantine as they are, with a ``reason``.
    """
    text = [f.name for f in raw_orders.schema.fields if f.dataType == StringType() and f.name not in ORDER_CODES]
    folded = raw_orders.withColumns({c: code(c) for c in ORDER_CODES}).withColumns({c: F.rtrim(F.col(c)) for c in text})
    curated = folded.filter(F.col("order_date").isNotNull()).withColumn("order_day", F.col("order_date").cast("date"))
    quarantine = raw_orders.filter(F.col("order_date").isNull()).withColumn(
        "reason", F.lit("missing order_date")
    )
    return curated, quarantine


def write_curated_orders(curated: DataFrame, quarantine: DataFrame, path: str) -> None:
    """Write ``<path>/orders`` partitioned by order day and ``<path>/quarantine``; a rerun overwrites both."""
    curated.write.mode("overwrite").partitionBy("order_day").parquet(os.path.join(path, "orders"))
    quarantine.write.mode("overwrite").parquet(os.path.join(path, "quarantine"))


def curate_stock_snapshot(raw_stock: DataFrame, items: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current_stock, quarantine)``: distinct normalised stock rows with copy counts and known flags."""
    folded = raw_stock.select(
        F.rtrim("item_number").alias("item_number"),
        F.upper(F.rtrim("location_id")).alias("location_id"),
        F.rtrim("hu_id").alias("hu_id"),
        "actual_qty",
        code("status").alias("status"),
        "type",
    )
    counted = folded.groupBy(*folded.columns).agg(F.count(F.lit(1)).alias("copies"))
    known_items = items.select(F.upper(F.trim("item_number")).alias("item_key")).distinct().withColumn(
        "known_item", F.lit(True)
    )
    known_locations = locations.groupBy(F.upper(F.trim("location_id")).alias("location_key")).agg(
        F.max(code("type")).alias("loc_type")
    ).withColumn("known_location", F.lit(True))
    flagged = (
        counted.withColumns({"item_key": F.upper(F.trim("item_number")), "location_key": F.upper(F.trim("location_id"))})
        .join(known_items, "item_key", "left")
        .join(known_locations, "location_key", "left")
        .select(
            "item_number", "location_id", "hu_id", "actual_qty", "status", "type", "copies",
            F.coalesce("known_item", F.lit(False)).alias("known_item"),
            F.coalesce("known_location", F.lit(False)).alias("known_location"),
            "loc_type",
        )
    )
    quarantine = flagged.filter(~F.col("known_item") | ~F.col("known_location"))
    return flagged, quarantine


def publish_stock_snapshot(current: DataFrame, quarantine: DataFrame, path: str, version: str) -> None:
    """Publish the current-stock table as a new committed version, with its quarantine rows."""
    quarantine.write.mode("overwrite").parquet(os.path.join(path, "quarantine", f"version={version}"))
    publish(current, os.path.join(path, "current_stock"), version)


# ---------------------------------------------------------------- scan log

SCAN_LOG_COLUMNS = (
    "tran_log_id", "tran_type", "scan_ts", "scan_date", "employee_id", "location_id", "location_id_2", "hu_id",
    "item_number", "order_number", "line_number", "tran_qty", "late",
)
STORED_SCAN_COLUMNS = SCAN_LOG_COLUMNS[:-1]
LATE_AFTER_MICROS = 60 * 60 * 1_000_000


def _micros(c) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def flag_late(log: DataFrame, ids_per_bucket: int = 1 << 20) -> DataFrame:
    """Adds ``late``: some row with a smaller ``tran_log_id`` was scanned more than 60 minutes later.

    The running maximum over the whole log is computed without a global window:
    ids are cut into fixed-width buckets, each bucket's maximum is taken with a
    grouped aggregate, a prefix maximum runs over the (few) bucket maxima, and a
    window partitioned by bucket finishes the job inside each bucket.  The
    bucket table has one row per million ids; adaptive execution broadcasts it
    when its measured size is small and shuffles it otherwise.
    """
    rows = log.withColumns({"_bucket": F.floor(F.col("tran_log_id") / F.lit(ids_per_bucket)),
                            "_ts": _micros(F.col("scan_ts"))})
    bucket_max = rows.groupBy("_bucket").agg(F.max("_ts").alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_max.select("_bucket", F.max("_bucket_max").over(earlier).alias("_before_bucket"))
    within = Window.partitionBy("_bucket").orderBy("tran_log_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.col("_before_bucket"), F.max("_ts").over(within))
    return (
        rows.join(offsets, "_bucket", "left")
        .withColumn("late", F.coalesce(before > F.col("_ts") + F.lit(LATE_AFTER_MICROS), F.lit(False)))
        .drop("_bucket", "_ts", "_before_bucket")
    )


def curated_scan_rows(raw_log: DataFrame) -> DataFrame:
    """Distinct raw log rows with one scan timestamp and trimmed type (before the late flag)."""
    return (
        raw_log.dropDuplicates(["tran_log_id"])
        .withColumns({"tran_type": F.trim("tran_type"), "scan_ts": scan_time()})
        .withColumn("scan_date", F.col("scan_ts").cast("date"))
    )


def curate_scan_log_batch(raw_log: DataFrame) -> DataFrame:
    """The curated scan log of a whole log at once (the result the incremental load converges to)."""
    return flag_late(curated_scan_rows(raw_log)).select(*SCAN_LOG_COLUMNS)


def curate_scan_log(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Incrementally load the scan log from ``source`` into ``<folder>/table`` and return all of it, late scans flagged.

    Exact repeats are dropped by streaming de-duplication on ``tran_log_id``
    (its state lives in the stream checkpoint).  Each micro-batch is written to
    its own ``batch=<id>`` partition under each scan date with dynamic partition
    overwrite, so a replayed batch replaces its own files and never doubles
    rows.  Whether a scan is late depends on rows of any other batch, so the
    table holds the rows alone and ``read_scan_log`` adds the flag.
    """
    table = os.path.join(folder, "table")
    stream = (
        spark.readStream.schema(schema_of("wh_tran"))
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .parquet(source)
        .dropDuplicates(["tran_log_id"])
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = curated_scan_rows(batch).select(*STORED_SCAN_COLUMNS)
        write_dated(rows.withColumn("batch", F.lit(batch_id).cast("bigint")), table, ["scan_date", "batch"])

    query = (
        stream.writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_scan_log(spark, table)


def read_scan_log(spark: SparkSession, table: str) -> DataFrame:
    """The curated scan log at ``table`` with its late flag; empty before the first load."""
    fs, path = _fs(spark, table)
    if not fs.exists(path):
        return curate_scan_log_batch(spark.createDataFrame([], schema_of("wh_tran")))
    return flag_late(spark.read.parquet(table).select(*STORED_SCAN_COLUMNS)).select(*SCAN_LOG_COLUMNS)


# ---------------------------------------------------------------- jobs over a folder of tables


def curate_orders_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the curated order table and its quarantine, and return the table's reading columns."""
    curated, quarantine = curate_orders(read_raw(spark, tables, "wh_order"))
    folder = job_folder(spark, "curate_orders", tables)
    write_curated_orders(curated, quarantine, folder)
    return read_written(curated, os.path.join(folder, "orders")).select(*CURATED_ORDER_COLUMNS)


def curate_stock_snapshot_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish a new version of the current-stock table and return it."""
    current, quarantine = curate_stock_snapshot(
        read_raw(spark, tables, "wh_stock"), read_raw(spark, tables, "wh_item"), read_raw(spark, tables, "wh_location")
    )
    folder = job_folder(spark, "curate_stock_snapshot", tables)
    stock = os.path.join(folder, "current_stock")
    publish_stock_snapshot(current, quarantine, folder, version_name(len(committed_versions(spark, stock))))
    return read_published(spark, stock, current.schema)


def curate_scan_log_job(spark: SparkSession, tables: str) -> DataFrame:
    source = tables_glob(tables, "wh_tran")
    return curate_scan_log(spark, source, job_folder(spark, "curate_scan_log", source))
