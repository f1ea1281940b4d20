"""Loading jobs that write new table versions: bulk loads, dimension seeding and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import ingest, quality
from ledgerlake.sources.ledger_text import parse_ledger_text, read_ledger_csv
from ledgerlake.sources.tables import SCHEMAS, write_ledger

LEDGER_COLUMNS = [c for c, _ in SCHEMAS["ledger"]]


def run_bulk_load(spark: SparkSession, paths, out_dir: str, ledger: DataFrame | None = None) -> dict[str, str]:
    """Load ledger-layout CSV exports: write the loaded ledger, the load report and a profile.

    Rows load in file and line order; of rows with an equal complete key,
    only the first is kept (also against ``ledger`` when given).
    """
    parsed = parse_ledger_text(read_ledger_csv(spark, paths))
    order = ["source_path", "position"]
    loaded = ingest.bulk_load(parsed, order, ledger).select(*LEDGER_COLUMNS)
    out = {name: f"{out_dir}/{name}" for name in ("ledger", "load_report", "profile")}
    table = loaded if ledger is None else ledger.select(*LEDGER_COLUMNS).unionByName(loaded)
    write_ledger(table, out["ledger"])
    ingest.bulk_load_report(parsed, order, ledger).write.mode("errorifexists").parquet(out["load_report"])
    written = spark.read.parquet(out["ledger"])
    quality.table_profile({"ledger": written}).write.mode("errorifexists").parquet(out["profile"])
    return out


def run_seed_dimension(existing: DataFrame, batch: DataFrame, key: str, value: str, order: str, out_dir: str) -> dict[str, str]:
    """Seed a keyed dimension: write the new table, the per-row outcome and a profile.

    Raises if the written table repeats a key (existing rows are never
    updated, so this only happens when the stored table already did).
    """
    spark = batch.sparkSession
    outcome = quality.load_dimension(existing, batch, key, value, order)
    out = {name: f"{out_dir}/{name}" for name in ("table", "outcome", "profile")}
    outcome.write.mode("errorifexists").parquet(out["outcome"])
    stored = spark.read.parquet(out["outcome"])
    quality.loaded_dimension(existing, stored, key, value).write.mode("errorifexists").parquet(out["table"])
    table = spark.read.parquet(out["table"])
    repeated = table.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"dimension keys repeat after loading {out['table']}")
    quality.table_profile({key: table}).write.mode("errorifexists").parquet(out["profile"])
    return out


def run_append(ledger: DataFrame, batch: DataFrame, order_cols: list[str], out_path: str) -> str:
    """Write the next ledger version: stored rows plus the batch rows whose natural key is new."""
    appended = ingest.append_rows(ledger, batch, order_cols)
    write_ledger(ledger.select(*LEDGER_COLUMNS).unionByName(appended.select(*LEDGER_COLUMNS)), out_path)
    return out_path
