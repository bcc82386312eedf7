"""Similar city names against a comparison of all pairs."""

from collections import Counter

import pytest

from conftest import data_dir
from feira import load_tables
from feira.operators.spelling import misspelled_cities
from tables import bundle


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(t):
    rows = Counter()
    for table, prefix in (("geolocation", "geolocation"), ("customers", "customer"), ("sellers", "seller")):
        rows.update((r[0], r[1].lower()) for r in t[table].select(f"{prefix}_state", f"{prefix}_city").collect() if None not in tuple(r))
    found = set()
    for (state, a), n in rows.items():
        for (other_state, b), m in rows.items():
            if state == other_state and a != b and abs(len(a) - len(b)) <= 2 and (n, b) < (m, a) and edits(a, b) <= 2:
                found.add((state, a, b, edits(a, b), n, m))
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_names(spark, folder):
    t = load_tables(spark, data_dir(folder))
    result = misspelled_cities(t).collect()
    assert {tuple(r) for r in result} == plain(t)
    assert len(result) == len(set(result)) > 0


def test_short_long_and_accented_names(spark):
    """Made-up names around the length at which the way of meeting changes, with edits at either end and in the middle."""
    names = ["", "a", "ab", "xyz", "São José", "Sao Jose", "SÃO JOSÉ", None]
    for length in (26, 29, 30, 31, 32, 33, 60, 300):
        base = "".join(chr(97 + (i * i + length) % 26) for i in range(length))
        half = length // 2
        names += [base, base[1:], base[2:], base[:-2], "é" + base, base + "zz", base[:half] + base[half + 2 :], base[:half] + "--" + base[half:]]
        names += ["-" + base[1:-1] + "-", base[1:] + "-", base[:half] + "-" + base[half:-1], base[:3] + "-" + base[4:half] + "-" + base[half + 1 :], "--" + base]
    t = bundle(spark, customers=[(str(i), "p", 1, name, "SP" if i % 9 else "RJ") for i, name in enumerate(names * 2)], sellers=[("s", 1, "ab", None), ("r", 1, "AB", "SP")])
    assert {tuple(r) for r in misspelled_cities(t).collect()} == plain(t)
    assert misspelled_cities(bundle(spark)).count() == 0
