import pytest

from ledgerlake.operators import quality
from ledgerlake.plans import quality as plans
from ledgerlake.sqlref import reference_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_integrity_report_matches_reference_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(plans.integrity_report(spark, folder), reference_sql("integrity_report"), folder)


def test_table_profile_counts_and_samples(spark, odd):
    prof = {r.table_name: r for r in plans.table_profile(spark, odd).collect()}
    assert len(prof) == 12
    assert prof["categories"].row_count == spark.read.parquet(f"{odd}/categories.parquet").count()
    assert all(len(r.sample) == min(5, r.row_count) for r in prof.values())


def test_list_dimensions_positions(spark, sf001):
    rows = plans.list_dimensions(spark, sf001).collect()
    cats = sorted((r.position, r.name) for r in rows if r.kind == "category")
    assert [n for _, n in cats] == sorted(n for _, n in cats)
    assert [p for p, _ in cats] == list(range(1, len(cats) + 1))


def test_load_dimension_rejects_existing_and_repeated_keys(spark):
    existing = spark.createDataFrame([("Home", "Non-discretionary")], "category string, category_group string")
    batch = spark.createDataFrame(
        [(1, "Home", "Misc"), (2, "Pets", "Misc"), (3, "Pets", "Other")], "pos int, category string, category_group string"
    )
    out = {r.pos: r for r in quality.load_dimension(existing, batch, "category", "category_group", "pos").collect()}
    assert (out[1].status, out[1].stored) == ("rejected", "Non-discretionary")
    assert (out[2].status, out[2].stored) == ("added", "Misc")
    assert (out[3].status, out[3].stored) == ("rejected", "Misc")
