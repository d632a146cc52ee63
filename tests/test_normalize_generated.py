"""Normalisers against plain-Python versions of the same rules, over generated text (odd values included)."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal, InvalidOperation, getcontext

import pytest

from martforge.functions import normalize as N

getcontext().prec = 80

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
PLAIN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")
ISO = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?")


def py_int(value):
    s = (value or "").strip()
    if PLAIN.fullmatch(s):
        v = int(Decimal(s))
    elif NUMBER.fullmatch(s):
        try:
            d = Decimal(s)
        except InvalidOperation:
            return 0
        if d.adjusted() >= 20:
            return 0
        v = int(d)
    else:
        return 0
    return v if -2 ** 63 <= v < 2 ** 63 else 0


def py_decimal(value):
    s = (value or "").strip()
    if not NUMBER.fullmatch(s):
        return None
    d = Decimal(s).quantize(Decimal("0.0001"), ROUND_HALF_UP) if Decimal(s).adjusted() < 20 else None
    return d if d is not None and abs(d) < Decimal("1e14") else None


def py_bool(value):
    s = (value or "").strip().lower()
    return True if s in {"1", "t", "true", "yes", "y"} else False if s in {"0", "f", "false", "no", "n"} else None


def py_timestamp(value):
    s = (value or "").strip()
    if re.fullmatch(r"\d{8}", s):
        try:
            return datetime(int(s[:4]), int(s[4:6]), int(s[6:]))
        except ValueError:
            pass
    if re.fullmatch(r"-?\d+(\.\d+)?", s):
        d = Decimal(s)
        if abs(d) > 100000:
            return None
        seconds = (d * 86400).quantize(Decimal("0.000001"), ROUND_HALF_UP).to_integral_value(ROUND_FLOOR)
        return datetime(1899, 12, 30) + timedelta(seconds=int(seconds))
    m = ISO.fullmatch(s)
    if m:
        try:
            day = datetime.strptime(m.group(1), "%Y-%m-%d")
            if m.group(2):
                hh, mm = map(int, m.group(2).split(":"))
                ss = int(m.group(3)[1:]) if m.group(3) else 0
                return day.replace(hour=hh, minute=mm, second=ss)
            return day
        except ValueError:
            return None
    m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4})", s)
    if m:
        try:
            return datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    return None


def numbers(rnd: random.Random, n: int) -> list:
    pads = ["", " ", "\t", "  "]
    out = []
    for _ in range(n):
        sign = rnd.choice(["", "", "-", "+"])
        whole = "".join(rnd.choice("0123456789") for _ in range(rnd.choice([0, 1, 2, 5, 12, 19, 21])))
        frac = "".join(rnd.choice("0123456789") for _ in range(rnd.choice([0, 1, 4, 5, 19])))
        text = sign + whole + (("." + frac) if rnd.random() < 0.6 else "")
        if rnd.random() < 0.2:
            text += rnd.choice(["e", "E"]) + rnd.choice(["", "-", "+"]) + str(rnd.randint(0, 25))
        if rnd.random() < 0.1:
            text = rnd.choice(["abc", "1,5", "NaN", "inf", "\\N", "", "ID-7", "1e", ".", "-", "12.7.1"])
        out.append(rnd.choice(pads) + text + rnd.choice(pads))
    return out + [None]


def times(rnd: random.Random, n: int) -> list:
    out = []
    for _ in range(n):
        y, mo, d = rnd.randint(1900, 2100), rnd.randint(0, 13), rnd.randint(0, 32)
        hh, mi, ss = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        kind = rnd.randint(0, 6)
        if kind == 0:
            text = f"{y:04d}{mo:02d}{d:02d}"
        elif kind == 1:
            text = f"{rnd.uniform(-120000, 120000):.{rnd.randint(0, 6)}f}"
        elif kind == 2:
            text = f"{y:04d}-{mo:02d}-{d:02d}"
        elif kind == 3:
            text = (f"{y:04d}-{mo:02d}-{d:02d}{rnd.choice([' ', 'T'])}{hh:02d}:{mi:02d}"
                    f"{'' if rnd.random() < 0.2 else f':{ss:02d}'}"
                    f"{'' if rnd.random() < 0.5 else '.' + str(rnd.randint(0, 999999))}"
                    f"{rnd.choice(['', 'Z', '+02:00', '-05:00', '+0530'])}")
        elif kind == 4:
            text = f"{mo:02d}/{d:02d}/{y:04d}"
        elif kind == 5:
            text = str(rnd.randint(0, 99999999))
        else:
            text = rnd.choice(["junk", "", "\\N", "2023-13-45", "12/31/99", "2024-02-30 10:00:00"])
        out.append(rnd.choice(["", " "]) + text + rnd.choice(["", " ", "\t"]))
    return out + [None]


def spark_results(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return dict((r[0], r[1]) for r in df.select("v", expr("v")).collect())


@pytest.mark.parametrize("rule,python,generate", [
    (N.normalize_int, py_int, numbers),
    (N.normalize_decimal, py_decimal, numbers),
    (N.normalize_bool, py_bool, lambda rnd, n: [rnd.choice(["", " ", "\t"]) + w + rnd.choice(["", " "]) for w in
                                                rnd.choices(["1", "0", "T", "f", "TRUE", "False", "yes", "NO", "y",
                                                             "n", "2", "0.5", "1.0", "on", "", "\\N", "tru"], k=n)]
     + [None]),
    (N.normalize_timestamp, py_timestamp, times),
])
def test_rule_matches_plain_python(spark, rule, python, generate):
    values = generate(random.Random(11), 3000)
    got = spark_results(spark, values, rule)
    wrong = [(v, got[v], python(v)) for v in set(values) if got[v] != python(v)]
    assert not wrong, wrong[:10]
