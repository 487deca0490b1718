"""Debit checks on a stream: the same decisions as over the whole log. All transfers are made up."""

import datetime as dt
import random
from tallystream.operators.ledger import opening_balances
from tallystream.session import run_folder
from tallystream.sources.tables import SCHEMAS
from tallystream.streaming import debits

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_a_debit_that_arrives_late_is_checked_once(spark, scratch):
    def debit(offset, amount):
        at = START + dt.timedelta(seconds=offset)
        return (f"t{offset}", "a", "x", amount, at, "CREATED", 0, 0, offset, at)

    opening = opening_balances(spark.createDataFrame([("a", START, 10.0, "x")], SCHEMAS["accounts"]))
    work, log = run_folder(spark, "t-debits"), f"{scratch}/transfers.parquet"
    for part in ([debit(0, 4.0), debit(2, 3.0)], [debit(1, 2.0)], [debit(1, 2.0), debit(2, 3.0), debit(3, 2.0)]):
        spark.createDataFrame(part, SCHEMAS["transfers"]).coalesce(1).write.mode("append").parquet(log)
        debits.run_debit_checks(spark, scratch, work, opening)
    found = {r.offset: (r.accepted, float(r.balance_after)) for r in debits.read_debit_checks(spark, work).collect()}
    assert found == {0: (True, 6.0), 2: (True, 3.0), 1: (True, 1.0), 3: (False, 1.0)}
