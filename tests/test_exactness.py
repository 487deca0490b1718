"""Edge cases where a value is easily rounded, cut or read in the wrong zone."""

import datetime as dt
import json

from tallystream.operators import ledger

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def test_overpaid_keeps_all_digits_of_the_amount(spark):
    rows = [("x", 0.1234567, T0, 0, n) for n in (1, 2)]
    sent = spark.createDataFrame(rows, "tx_id string, amount double, ts timestamp, partition int, offset long")
    assert ledger.duplicate_requests(sent, "tx_id", ["amount"], "amount").first().overpaid == 0.1234567
