"""The schedule expressions agree with a plain-Python model of the rules on arbitrary texts."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bizhours.functions import schedule as S

_TIME = re.compile(r"[0-9]{1,2}:[0-9]{1,2}:*")


def model_time(text):
    if text is None or not _TIME.fullmatch(text):
        return None
    hh, mm = text.split(":")[:2]
    return f"{int(hh):02d}:{int(mm):02d}"


def model(entry, at):
    """(opening, closing, two_parts, open) of an entry, following the written rules."""
    if entry is None:
        return None, None, None, False
    pieces = entry.rstrip("-").split("-")
    opening = model_time(pieces[0])
    closing = model_time(pieces[1]) if len(pieces) > 1 else None
    two = len(pieces) == 2
    t = model_time(at)
    is_open = bool(two and opening and closing and t and opening <= t and (closing > t or closing < opening))
    return opening, closing, two, is_open


# Texts built from the characters that matter, plus a few that must never count as digits.
entries = st.one_of(
    st.none(),
    st.text(alphabet="0123456789:- \n\ta٣", max_size=14),
    st.builds(
        lambda a, b, c, d, tail: f"{a}:{b}-{c}:{d}{tail}",
        st.integers(0, 120), st.integers(0, 120), st.integers(0, 120), st.integers(0, 120),
        st.sampled_from(["", "-", "--", ":", "-1:0", " ", "\n"]),
    ),
)
times = st.one_of(st.sampled_from(["21:00", "00:00", "07:30", "23:59", "9:5", "25:99", "noon", ""]),
                  st.builds(lambda h, m: f"{h}:{m}", st.integers(0, 30), st.integers(0, 99)))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(entries, times), min_size=1, max_size=60))
def test_expressions_follow_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "e string, t string")
    got = df.select(
        "e", "t",
        S.format_time_key(S.opening_key("e")).alias("o"),
        S.format_time_key(S.closing_key("e")).alias("c"),
        S.has_two_parts("e").alias("two"),
        S.open_at(F.col("e"), S.time_key("t")).alias("open"),
        S.is_usable("e").alias("usable"),
        S.normalize_time("e").alias("n"),
    ).collect()
    for r in got:
        assert (r["o"], r["c"], r["two"], r["open"]) == model(r["e"], r["t"]), (r["e"], r["t"])
        assert r["n"] == model_time(r["e"]), r["e"]
        opening, closing, two, _ = model(r["e"], r["t"])
        assert r["usable"] == (None if r["e"] is None else bool(two and opening and closing)), r["e"]
