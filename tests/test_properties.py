"""Properties that hold for any input, checked on small generated frames."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.operators import edits
from tests.test_edits import LEDGER, _req

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(cents=st.integers(-10**7, 10**7).filter(lambda c: c != 0), months=st.integers(1, 24),
       day=st.integers(1, 31))
def test_amortization_total_within_half_cents(spark, cents, months, day):
    start = dt.date(2024, 1, 1) + dt.timedelta(days=day - 1)
    amount = Decimal(cents) / 100
    ledger = spark.createDataFrame([(9, 1, "C", start, "X", "Home", "Sale", amount, None)], LEDGER)
    req = _req(spark, [dict(request_id=1, action="amortize", transaction_id=9, months=months)])
    rows = edits.amortize_transactions(ledger, req).collect()
    assert len(rows) == months
    total = sum(r.amount for r in rows)
    assert abs(total - amount) <= Decimal(months) * Decimal("0.005")
    assert all(r.txn_date.day <= start.day for r in rows)


def test_actual_spending_adds_up_to_net_income(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerlake.operators import reports
    from ledgerlake.sources.tables import Tables

    ledger = Tables(spark, sf001).ledger
    net = {r.household_id: r.net_income for r in reports.net_income(ledger).where("month = DATE'2024-12-01'").collect()}
    spent = reports.actual_spending(ledger, "2024-12").where(F.col("category").isNotNull()).groupBy("household_id").agg(
        F.sum("actual_amount").alias("s"))
    got = {r.household_id: r.s for r in spent.collect()}
    assert got and all(net[h] == s for h, s in got.items())
    assert all(v == 0 for h, v in net.items() if h not in got)
