"""Data quality: key checks, table profiles and dimension maintenance.

Plain Parquet tables enforce no keys, so the primary, unique and foreign
keys of the stored tables are checked as queries. Repeated keys are found
with an aggregate joined back to the rows (skew-safe: a key repeated many
times is combined map-side), and foreign keys with anti-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeated_rows(df: DataFrame, keys: list[str], require_all: bool = False) -> DataFrame:
    """Every row whose key occurs more than once (rows with a NULL key part skipped if ``require_all``)."""
    rows = df
    if require_all:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return rows.join(repeated, keys, "left_semi") if not require_all else rows.join(repeated, keys)


def missing_reference(df: DataFrame, col: str, target: DataFrame, target_col: str) -> DataFrame:
    """Rows whose non-NULL ``col`` has no match in ``target``.

    Both tables are sorted and merged: a large ``target`` has few bytes per key on
    disk, so Spark might send all its keys to every task.
    """
    keys = target.select(F.col(target_col).alias(col)).where(F.col(col).isNotNull())
    return df.where(F.col(col).isNotNull()).join(keys.hint("merge"), col, "left_anti")


def _violations(rows: DataFrame, check: str, table: str, key_col: str) -> DataFrame:
    return rows.select(
        F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.col(key_col).cast("string").alias("row_key")
    )


def integrity_report(
    ledger: DataFrame,
    budgets: DataFrame,
    vendor_map: DataFrame,
    goals: DataFrame,
    goal_items: DataFrame,
    flags: DataFrame,
    categories: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """One row per row breaking a key: check name, table and the row's first column as text."""
    natural = ["household_id", "card", "txn_date", "description", "amount"]
    parts = [
        _violations(repeated_rows(ledger, ["id"]), "ledger_pk", "ledger", "id"),
        _violations(repeated_rows(ledger, natural, require_all=True), "ledger_unique", "ledger", "id"),
        _violations(repeated_rows(categories, ["category"]), "categories_pk", "categories", "category"),
        _violations(repeated_rows(rules, ["keyword"]), "rules_pk", "rules", "priority"),
        _violations(missing_reference(budgets, "category", categories, "category"), "budgets_fk", "budgets", "id"),
        _violations(repeated_rows(vendor_map, ["household_id", "vendor"]), "vendor_unique", "vendor_map", "id"),
        _violations(missing_reference(vendor_map, "category", categories, "category"), "vendor_fk", "vendor_map", "id"),
        _violations(repeated_rows(goals, ["description"]), "goals_unique", "goals", "id"),
        _violations(missing_reference(goal_items, "goal_id", goals, "id"), "items_fk", "goal_items", "id"),
        _violations(
            repeated_rows(goal_items, ["goal_id", "category", "date"], require_all=True), "items_unique", "goal_items", "id"
        ),
        _violations(missing_reference(flags, "transaction_id", ledger, "id"), "flags_fk", "flags", "transaction_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(tables: dict[str, DataFrame], sample_rows: int = 5) -> DataFrame:
    """Row count and up to ``sample_rows`` rows (as JSON text) of each table.

    The count is an aggregate and the sample a limit, so no table is
    gathered in one place.
    """
    out = None
    for name, df in tables.items():
        count = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        rendered = df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("r")).limit(sample_rows)
        sample = rendered.agg(F.collect_list("r").alias("sample")).withColumn("table_name", F.lit(name))
        row = count.join(sample, "table_name").select("table_name", "row_count", "sample")
        out = row if out is None else out.unionByName(row)
    return out


def list_dimensions(categories: DataFrame, rules: DataFrame) -> DataFrame:
    """The category list by name and the keyword rules by priority, with their positions.

    Both dimensions are small and fixed, so numbering them in one ordered
    window is cheap.
    """
    cats = categories.select(
        F.lit("category").alias("kind"), F.col("category").alias("name"), F.col("category_group").alias("value"),
        F.row_number().over(Window.orderBy(F.col("category").cast("binary"))).cast("int").alias("position"),
    )
    rls = rules.select(
        F.lit("rule").alias("kind"), F.col("keyword").alias("name"), F.col("category").alias("value"),
        F.row_number().over(Window.orderBy("priority", "keyword")).cast("int").alias("position"),
    )
    return cats.unionByName(rls)


def load_dimension(existing: DataFrame, batch: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Load a batch into a keyed dimension, rejecting rows whose key exists or repeats an earlier batch row.

    Returns every batch row with ``status`` ('added' or 'rejected') and
    ``stored``: the value kept in the table after the load (the existing
    one for a rejected row). Existing rows are never updated.
    """
    firsts = batch.groupBy(key).agg(F.min(order).alias("_first"))
    held = existing.groupBy(key).agg(F.first(value).alias("_existing"), F.lit(True).alias("_held"))
    df = batch.join(firsts, key).join(held, key, "left")
    added = F.col("_held").isNull() & (F.col(order) == F.col("_first"))
    batch_first = batch.join(firsts, key).where(F.col(order) == F.col("_first")).select(
        key, F.col(value).alias("_batch_value")
    )
    df = df.join(batch_first, key, "left")
    stored = F.when(F.col("_held"), F.col("_existing")).otherwise(F.col("_batch_value"))
    return df.select(
        *batch.columns,
        F.when(added, F.lit("added")).otherwise(F.lit("rejected")).alias("status"),
        stored.alias("stored"),
    ).drop("_first", "_existing", "_batch_value")


def loaded_dimension(existing: DataFrame, outcome: DataFrame, key: str, value: str) -> DataFrame:
    """The dimension after a load: existing rows plus the added ones."""
    added = outcome.where(F.col("status") == "added").select(key, F.col(value))
    return existing.select(key, value).unionByName(added)
