"""Parsing and word splitting compared with plain-Python versions on generated inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from feedforge.functions import text
from feedforge.operators import records

_BYTES = st.lists(st.sampled_from([b"a", b"b", b",", b" ", b'"', b"\t", b"\xff", b"\xc3\xa9", b"Z"]), max_size=30)


def _java_split(t: str) -> list[str]:
    # String.split(" "): trailing empty strings removed; "" gives [""].
    if t == "":
        return [""]
    parts = t.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=12, deadline=None)
@given(st.lists(_BYTES, min_size=1, max_size=12))
def test_parse_matches_python_split(spark, lines):
    raw = [b"".join(x) for x in lines]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "offset long, value binary")
    got = records.parse_records(df, 4, keep=["offset"]).orderBy("offset").collect()
    for r, v in zip(got, raw):
        parts = v.decode("utf-8", "replace").split(",")
        assert r.field_count == len(parts)
        assert [r.f0, r.f1, r.f2, r.f3] == (parts + [None] * 4)[:4]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.text(alphabet="ab \t,", max_size=12), min_size=1, max_size=12))
def test_word_splitters_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", text.split_words("t").alias("w"), text.split_words_nonempty("t").alias("n")).orderBy("i").collect()
    for r, t in zip(rows, texts):
        assert r.w == _java_split(t)
        assert r.n == [p for p in t.split(" ") if p]
