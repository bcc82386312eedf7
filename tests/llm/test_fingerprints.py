"""Span comparisons against plain ones, and what likeness promises, on texts made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feira.llm.fingerprints import common_extension, fingerprint, fingerprint_likeness, likeness, text_fingerprint


def prose(seed, n=600):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("aeioustnrl"), random.integers(1, 9))) for _ in range(n))


def test_common_extensions():
    random = np.random.default_rng(5)
    text = "".join(random.choice(list("abé日\U0001f600"), 300, p=(0.6, 0.3, 0.04, 0.03, 0.03)))
    other = text[100:] + text[:120]
    for i, k in [(100, 0), (0, 200), (0, 0), (300, 5), *random.integers(0, 300, (60, 2)).tolist()]:
        plain = next((n for n in range(len(text) - i + 1) if i + n == len(text) or k + n == len(other) or text[i + n] != other[k + n]))
        assert common_extension(text, i, other, k) == plain


def test_likeness():
    a, b = prose(1), prose(2)
    near = lambda x, y: fingerprint_likeness(text_fingerprint(x), text_fingerprint(y))
    third = len(a) // 3
    assert near(a, a) == 1 and near(a, b) == 0 == near(a, "") and near("", "") == 1
    for one, other, share in [
        (a, a[: 2 * third] + b[:third], 2 / 3),
        (a, "Another beginning. " + a, 1),
        (a, a[third:] + a[:third], 1),
        (a, b[:third] + a[third:-third] + b[-third:], 1 / 3),
        (a, a[:third], 1 / 3),
        (a + b, b, 1 / 2),
    ]:
        assert near(one, other) == near(other, one)
        assert share - 0.16 < near(one, other) <= share + 0.01
    assert near("abcdefghi", "abcdefxyz") == pytest.approx(6 / 9)
    assert 0 <= near("a" * 90_000, "a" * 60_000 + "b" * 30_000) <= 1
    assert near("The " * 3000 + a[:600], "The " * 2000 + b[:4600]) == pytest.approx(8000 / 12600, abs=0.09)
    assert len(text_fingerprint(prose(3, 30_000))) < 950


def test_columns(spark):
    rows = [(1, None), (2, ""), (3, prose(1)), (3, prose(1)), (4, "é\U0001f600")]
    found = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", fingerprint("text"))
    assert [r[0] for r in found.select("fingerprint").collect()] == [text_fingerprint(t or "") for _, t in rows]
    assert [r[0] for r in found.select(likeness("fingerprint", "fingerprint")).collect()] == [1.0] * 5
    assert [r[0] for r in found.select(likeness("fingerprint", F.lit(None).cast("string"))).collect()] == [None] * 5
    assert found.limit(0).select(likeness("fingerprint", "fingerprint")).count() == 0
