"""Loading the warehouse tables as one bundle of normalised DataFrames.

``load_warehouse(spark, path)`` reads ``<path>/<table>.parquet`` for each table
with its declared schema and folds codes and keys to one spelling (see
``palletry.functions.codes``).  Everything stays lazy: a report that touches two
tables scans two files, and Catalyst prunes columns and pushes filters into each
Parquet scan.

Current stock is an extract that can repeat identical rows; since identical
rows describe one physical fact, the bundle's ``stock`` counts each once.  The
scan log keeps its repeats, because some audit reports show rows as stored;
reports that count events remove repeats themselves.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletry.functions.codes import code, key
from palletry.sources.schema import TABLES, schema_of

# Columns folded to upper case with surrounding spaces removed (codes) or with
# trailing spaces removed (keys).  Names, addresses, descriptions and free text
# keep their spelling.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "wh_order": ("wh_id", "status", "order_type", "wcs_status", "carrier_code"),
    "wh_order_line": ("wh_id",),
    "wh_pick": ("status",),
    "wh_stock": ("status",),
    "wh_location": ("type",),
    "wh_tran": ("tran_type",),
    "wh_import": ("order_type", "carrier_code", "pre_paid", "import_status"),
    "wh_shipment": ("label_status",),
    "wh_pick_event": ("event_type",),
}

KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "wh_order": ("order_number",),
    "wh_order_line": ("order_number", "item_number"),
    "wh_pick": ("order_number", "item_number", "ilpn", "container_id"),
    "wh_item": ("item_number", "alt_item_number"),
    "wh_stock": ("item_number", "location_id", "hu_id"),
    "wh_location": ("location_id",),
    "wh_employee": ("id",),
    "wh_tran": (
        "employee_id", "employee_id_2", "hu_id", "hu_id_2", "item_number", "order_number",
    ),
    "wh_import": ("order_number",),
    "wh_handling_unit": ("hu_id", "control_number", "location_id", "load_id"),
    "wh_shipment": ("order_number", "hu_id", "tracking_number", "suid", "puid"),
    "wh_pick_event": ("order_number", "item_number", "label"),
    "wh_import_line": ("order_number", "item_number"),
    "wh_match": ("order_number", "location_id"),
    "wh_label_log": ("order_number",),
    "wh_wave_order": ("order_number",),
}

# Scan-log locations keep their case (conveyor lanes are written "Ship Lane 3");
# only trailing spaces go.  Reports compare them case-insensitively.
RTRIM_COLUMNS: dict[str, tuple[str, ...]] = {
    "wh_tran": ("location_id", "location_id_2", "generic_attribute_2"),
}


def table_path(path: str, table: str) -> str:
    return os.path.join(path, f"{table}.parquet")


def tables_glob(path: str, table: str) -> str:
    """A glob matching exactly ``<path>/<table>.parquet`` (file or folder), usable as a stream source."""
    return os.path.join(path, f"{table}[.]parquet")


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One table exactly as stored, with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(path, table))


def normalise(df: DataFrame, table: str) -> DataFrame:
    """Fold the table's codes and keys to one spelling, keeping column order."""
    changes = {c: code(c) for c in CODE_COLUMNS.get(table, ())}
    changes.update({c: key(c) for c in KEY_COLUMNS.get(table, ())})
    changes.update({c: F.rtrim(F.col(c)) for c in RTRIM_COLUMNS.get(table, ())})
    return df.withColumns(changes) if changes else df


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables of one snapshot, normalised and lazy; ``raw`` holds them as stored, by table name."""

    order: DataFrame
    order_line: DataFrame
    pick: DataFrame
    item: DataFrame
    stock: DataFrame
    location: DataFrame
    employee: DataFrame
    tran: DataFrame
    imports: DataFrame
    handling_unit: DataFrame
    shipment: DataFrame
    pick_event: DataFrame
    import_line: DataFrame
    match: DataFrame
    label_log: DataFrame
    wave_order: DataFrame
    raw: dict[str, DataFrame]
    raw_order: DataFrame | None = None
    path: str = ""

    @property
    def stock_rows(self) -> DataFrame:
        """Current stock as extracted, repeated rows included."""
        return normalise(self.raw["wh_stock"], "wh_stock")

    @property
    def spark(self) -> SparkSession:
        return self.order.sparkSession


# The bundle's field for each table.
FIELDS: dict[str, str] = {t: "imports" if t == "wh_import" else t.removeprefix("wh_") for t in TABLES}


def _bundle(tables: dict[str, DataFrame], raw: dict[str, DataFrame], path: str = "") -> Warehouse:
    return Warehouse(**{FIELDS[t]: df for t, df in tables.items()}, raw=raw, raw_order=raw["wh_order"], path=path)


def _folded(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables with normalised codes, identical stock rows counted once."""
    tables = {t: normalise(df, t) for t, df in raw.items()}
    return tables | {"wh_stock": tables["wh_stock"].distinct()}


def load_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Read every warehouse table under ``path`` with declared schemas and normalised codes."""
    raw = {t: read_raw(spark, path, t) for t in TABLES}
    return _bundle(_folded(raw), raw, path)


def write_curated(wh: Warehouse, folder: str) -> None:
    """Write every table of the bundle, as normalised, to ``folder``, in place of the last night's."""
    for table, field in FIELDS.items():
        getattr(wh, field).write.mode("overwrite").parquet(table_path(folder, table))


def load_curated(spark: SparkSession, folder: str, path: str) -> Warehouse:
    """The bundle from tables that ``write_curated`` wrote to ``folder``; ``path`` holds the extracts they came from.

    Codes were folded and repeated stock rows dropped once, when the tables were written.  A report's filters on
    status, type or carrier then reach the Parquet scan, and stock needs no shuffle before it is used.
    """
    return _bundle({t: read_raw(spark, folder, t) for t in TABLES}, {t: read_raw(spark, path, t) for t in TABLES}, path)


def from_frames(frames: dict[str, DataFrame], normalise_codes: bool = True) -> Warehouse:
    """A bundle from DataFrames keyed by table name (``wh_order`` ...); missing tables are empty."""
    spark = next(iter(frames.values())).sparkSession

    def typed(table: str) -> DataFrame:
        schema = schema_of(table)
        if table not in frames:
            return spark.createDataFrame([], schema)
        return frames[table].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    raw = {t: typed(t) for t in TABLES}
    return _bundle(_folded(raw) if normalise_codes else raw, raw)
