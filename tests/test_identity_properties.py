"""Native PESEL, Luhn and network rules against plain-Python statements of the
same rules, on random strings."""

from __future__ import annotations

import random

from ridgeline.functions.identifiers import card_network, luhn_is_valid, pesel_is_valid

WEIGHTS = [1, 3, 7, 9, 1, 3, 7, 9, 1, 3, 1]


def pesel_rule(s):
    if s is None or len(s) != 11 or not all("0" <= ch <= "9" for ch in s):
        return False
    return sum(w * int(ch) for w, ch in zip(WEIGHTS, s)) % 10 == 0


def luhn_rule(s):
    if s is None:
        return False
    d = s.replace(" ", "").replace("-", "")
    if not 13 <= len(d) <= 19 or not all("0" <= ch <= "9" for ch in d):
        return False
    total = 0
    for i, ch in enumerate(reversed(d)):
        v = int(ch)
        if i % 2 == 1:
            v *= 2
            if v > 9:
                v -= 9
        total += v
    return total % 10 == 0


def network_rule(s):
    if s is None:
        return None
    d = s.replace(" ", "").replace("-", "")

    def starts(lo, hi, width):
        head = d[:width]
        return len(head) == width and head.isdigit() and lo <= int(head) <= hi

    if d.startswith("4"):
        return "Visa"
    if starts(51, 55, 2) or starts(2221, 2720, 4):
        return "MasterCard"
    if d.startswith(("34", "37")):
        return "American Express"
    if d.startswith(("6011", "65")) or starts(644, 649, 3):
        return "Discover"
    return "Other"


def _random_strings(rnd, n):
    alphabet = "0123456789" * 5 + " -O\n"
    out = []
    for _ in range(n):
        length = rnd.choice([0, 1, 10, 11, 11, 11, 12, 13, 15, 16, 16, 19, 20, 22])
        s = "".join(rnd.choice(alphabet) for _ in range(length))
        if rnd.random() < 0.3:
            s = "".join(ch for ch in s if ch.isdigit())
        out.append(s)
    out.append(None)
    return out


def test_rules_agree_with_plain_python(spark):
    rnd = random.Random(11)
    values = _random_strings(rnd, 3000)
    # make sure valid values are well represented: fix the last digit of some
    for i in range(0, 600, 2):
        head = "".join(rnd.choice("0123456789") for _ in range(10))
        for last in "0123456789":
            if pesel_rule(head + last):
                values.append(head + last)
                break
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v",
        pesel_is_valid("v").alias("p"),
        luhn_is_valid("v").alias("l"),
        card_network("v").alias("n"),
    )
    rows = df.collect()
    assert sum(r.p for r in rows) > 200
    for r in rows:
        assert r.p == pesel_rule(r.v), r.v
        assert r.l == luhn_rule(r.v), r.v
        assert r.n == network_rule(r.v), r.v
