"""Payload decoders against Python's own decoders, record by record."""

import datetime as dt
import decimal
import json
import math
import re
import struct

import pytest

FOLDERS = ["sf0.01", "odd"]


def test_every_bit_pattern_class_decodes(spark):
    # made-up payloads covering signs, zeros, subnormals, infinities, NaN and text
    vals = [0.0, -0.0, 1.5, -2.25, 5e-324, -5e-324, 2.2250738585072014e-308, 1.7976931348623157e308,
            float("inf"), float("-inf"), 123456.789, 1e-300]
    payloads = [struct.pack(">d", v) for v in vals] + [b"abcdefgh", b"\x7f\xf8\x00\x00\x00\x00\x00\x01"]
    df = spark.createDataFrame([(bytearray(p),) for p in payloads], "value binary")
    from tallystream.functions.columns import be_double
    got = [r[0] for r in df.select(be_double("value")).collect()]
    for p, g in zip(payloads, got):
        x = struct.unpack(">d", p)[0]
        assert (math.isnan(x) and math.isnan(g)) or (x == g and math.copysign(1, x) == math.copysign(1, g)), (p, x, g)


def test_invalid_utf8_sequences_are_replaced_per_maximal_part(spark):
    # made-up invalid byte strings: surrogates, overlongs, truncated sequences
    samples = [b"\xed\xa0\x80x", b"\xf0\x80\x80y", b"\xc0\xafz", b"\xf4\x90\x80\x80w", b"\xe0\x80", b"ok\xe2\x82", b""]
    df = spark.createDataFrame([(bytearray(s),) for s in samples], "value binary")
    from tallystream.functions.columns import utf8_text
    got = [r[0] for r in df.select(utf8_text("value")).collect()]
    assert got == [s.decode("utf-8", "replace") for s in samples]


NUMBER = re.compile(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$")


def python_intake(value: bytes | None, record_ts):
    """The transfer-record rules, written directly with Python's json module."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"), parse_float=decimal.Decimal)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    if not all(isinstance(obj.get(f), str) for f in ("txId", "fromAccount", "toAccount")):
        return None
    amount = obj.get("amount")
    if amount is None:
        amt = None
    elif isinstance(amount, bool):
        return None
    elif isinstance(amount, (int, decimal.Decimal)):
        amt = float(amount)
    elif isinstance(amount, str) and NUMBER.match(amount):
        amt = float(amount)
    else:
        return None
    inst = obj.get("instant")
    if inst is None:
        instant = record_ts
    elif isinstance(inst, bool):
        return None
    elif isinstance(inst, (int, decimal.Decimal)):
        micros = int((decimal.Decimal(inst) * 1_000_000).to_integral_value(rounding=decimal.ROUND_FLOOR))
        instant = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    elif isinstance(inst, str):
        try:
            instant = dt.datetime.fromisoformat(inst.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            return None
    else:
        return None
    status = obj.get("status", "CREATED")
    if status is None:
        status = "CREATED"
    if not isinstance(status, str):
        return None
    rt = obj.get("retriedTimes", 0)
    if rt is None:
        rt = 0
    if isinstance(rt, bool) or not isinstance(rt, int):
        return None
    return (obj["txId"], obj["fromAccount"], obj["toAccount"], amt, instant, status, rt)
