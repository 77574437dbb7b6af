"""Property tests: the text parsers agree with Python's own parsing."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.functions.parsing import text_to_float, text_to_int, text_to_zone_id

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
spaces = st.sampled_from(["", " ", "  ", "\t"])


def _parse(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", fn(F.col("t")).alias("v")).orderBy("i").collect()
    return [r["v"] for r in rows]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(finite, spaces, spaces, st.booleans()), min_size=1, max_size=40))
def test_float_text_rounds_like_float32(spark, values):
    texts = [f"{a}{(repr(x) if sci else format(x, 'f'))}{b}" for x, a, b, sci in values]
    got = _parse(spark, texts, text_to_float)
    for text, v in zip(texts, got):
        # Doubles beyond the float range round to infinity, as a 32-bit cast does.
        with np.errstate(over="ignore"):
            want = float(np.float32(float(text.strip())))
        if math.isinf(want):
            assert v is not None and math.isinf(v), text
        else:
            assert v == want, text


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=6), st.sampled_from(["abc", "n/a", "1.5f", "0x10", "--1", "1e", "."])), min_size=1, max_size=40))
def test_non_numbers_are_null(spark, texts):
    def is_number(t: str) -> bool:
        s = t.strip()
        if not s or any(c not in "0123456789+-.eE" for c in s.replace("NaN", "").replace("nan", "")):
            return s.lower() in ("nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")
        try:
            float(s)
            return not s.lower().startswith(("0x",)) and "_" not in s
        except ValueError:
            return False

    got = _parse(spark, texts, text_to_float)
    for text, v in zip(texts, got):
        if v is not None:
            assert is_number(text), repr(text)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**31), 2**31 - 1), spaces, spaces, st.sampled_from(["", ".0", ".75", "."])), min_size=1, max_size=40))
def test_zone_ids(spark, values):
    texts = [f"{a}{n}{frac}{b}" for n, a, b, frac in values]
    strict = _parse(spark, texts, text_to_int)
    loose = _parse(spark, texts, text_to_zone_id)
    for (n, _, _, frac), s, z in zip(values, strict, loose):
        assert z == n
        assert s == (n if frac == "" else None)
