"""Edge cases of the column functions and operators, on rows the tests build."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedforge.functions import binary, text
from feedforge.operators import counts, joins, records, routing
from feedforge.sources import registry


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _schemas(spark, fields_by_id):
    return spark.createDataFrame(list(fields_by_id.items()), "schema_id int, fields array<string>")


def test_parse_records_edges(spark):
    # Made-up lines, including a deliberately invalid UTF-8 byte and a null payload.
    df = spark.createDataFrame(
        [(1, b"a,,"), (2, b"a,b"), (3, b"a,b,c,d"), (4, b'"x,y",z'), (5, b"a\xffb,c,d"), (6, None)],
        "offset long, value binary",
    )
    out = records.parse_records(df, ["f0", "f1", "f2"], keep=["offset"]).orderBy("offset")
    assert _rows(out) == [
        (1, 3, "a", "", ""),
        (2, 2, "a", "b", None),
        (3, 4, "a", "b", "c"),
        (4, 3, '"x', 'y"', "z"),
        (5, 3, "a�b", "c", "d"),
        (6, None, None, None, None),
    ]


def test_fields_array_pads_and_truncates(spark):
    df = records.split_payload(spark.createDataFrame([(b"a,b",), (b"a,b,c,d",)], "value binary"))
    got = [r[0] for r in df.select(records.fields_array(3)).collect()]
    assert sorted(got, key=str) == sorted([["a", "b", None], ["a", "b", "c"]], key=str)


def test_strip_prefix_and_keys(spark):
    df = spark.createDataFrame([("ZZ123",), ("ZZ",), ("P",), (None,), ("ZZ1 2",), ("ZZ1\t2",)], "i string")
    got = _rows(df.select(text.strip_prefix("i"), text.customer_key("i")))
    assert got == [("123", "123"), ("", ""), ("P", "P"), (None, None), ("1 2", "12"), ("1\t2", "1\t2")]


def test_remove_spaces_keeps_tabs(spark):
    df = spark.createDataFrame([(" 1 2 ",), ("\t",)], "i string")
    assert [r[0] for r in df.select(text.remove_spaces("i")).collect()] == ["12", "\t"]


def test_rekey_changes_only_the_key(spark):
    df = spark.createDataFrame([("1 2",)], "customer_id string")
    assert _rows(routing.rekey(df, "customer_id")) == [("1 2", "12")]


def test_route_first_branch_and_drop(spark):
    df = spark.createDataFrame([("ZZP",), ("C",), ("ZZp",)], "raw string")
    ids = df.select(text.strip_prefix("raw").alias("id"))
    out = routing.route(ids, routing.equals_branches("id", ["P", "C"]))
    assert sorted(_rows(out)) == [("C", "C"), ("P", "P")]
    both = spark.createDataFrame([(1,)], "x int")
    two = routing.route(both, [("first", F.col("x") == 1), ("second", F.col("x") > 0)])
    assert _rows(two) == [(1, "first")]


def test_filter_equals_is_exact(spark):
    df = spark.createDataFrame([("P",), ("p",), (" P",), ("P ",)], "t string")
    assert _rows(routing.filter_equals(df, "t", "P")) == [("P",)]


def test_split_words_like_java_split(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("a\tb",), ("x",)], "t string")
    got = [r[0] for r in df.select(text.split_words("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb"], ["x"]]
    nonempty = [r[0] for r in df.select(text.split_words_nonempty("t")).collect()]
    assert nonempty == [["a", "b"], [], [], ["a\tb"], ["x"]]


def test_keyword_filter_whole_words(spark):
    # Sentences made up for the test.
    df = spark.createDataFrame(
        [("see DataHub now",), ("datahub, later",), ("x\tquillpost",), (None,), ("nothing",)], "t string"
    )
    out = routing.keyword_filter(df, "t", ["datahub", "quillpost"])
    assert sorted(r[0] for r in out.collect()) == ["see DataHub now", "x\tquillpost"]


def test_first_per_key_keeps_first_in_order(spark):
    df = spark.createDataFrame([("k", 2, "y"), ("k", 1, "x"), ("k", 1, "x"), ("j", 5, "z")], "k string, o int, v string")
    out = counts.first_per_key(df, "k", ["o"], ["v"])
    assert sorted(_rows(out)) == [("j", 5, "z"), ("k", 1, "x")]


def test_running_count_per_token(spark):
    df = spark.createDataFrame([(0, "a"), (1, "b"), (2, "a")], "pos int, word string")
    out = counts.running_count(df, "word", ["pos"]).orderBy("pos")
    assert _rows(out) == [(0, "a", 1), (1, "b", 1), (2, "a", 2)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.sampled_from(["a", "b", "c", ""])), min_size=1, max_size=60))
def test_blocked_running_count_equals_plain(spark, items):
    rows = [(i, t, w) for i, (t, w) in enumerate(items)]
    df = spark.createDataFrame(rows, "pos int, t int, word string")
    plain = counts.running_count(df, "word", ["t", "pos"])
    blocked = counts.running_count(df, "word", ["t", "pos"], block=F.floor(F.col("t") / 7))
    assert sorted(_rows(plain)) == sorted(_rows(blocked))
    expected, seen = [], {}
    for i, t, w in sorted(rows, key=lambda r: (r[1], r[0])):
        seen[w] = seen.get(w, 0) + 1
        expected.append((i, t, w, seen[w]))
    assert sorted(_rows(plain)) == sorted(expected)


def test_lookup_sum_repeats_and_unknown(spark):
    totals = spark.createDataFrame([("a", 2)], "word string, count long")
    requests = spark.createDataFrame([(1, "a a z"), (2, "z"), (3, None)], "request_id long, args string")
    found = joins.state_lookup(requests, totals)
    out = counts.lookup_sum(found, requests)
    assert sorted(_rows(out)) == [(1, 4), (2, 0), (3, 0)]


def test_arrival_join_never_revises(spark):
    t = [dt.datetime(2026, 3, 1, 0, 0, s) for s in range(5)]
    cust = spark.createDataFrame([("k", 1, t[1]), ("k", 4, t[4])], "k string, id int, ts timestamp")
    upd = spark.createDataFrame([("k", t[2], "x"), ("k", t[3], "y")], "k string, uts timestamp, v string")
    first = counts.first_per_key(upd, "k", ["uts"], ["v"])
    out = joins.arrival_join(cust, first, "k", "ts", "uts").select("id", "v").orderBy("id")
    assert _rows(out) == [(1, None), (4, "x")]


def test_merge_by_name_rules(spark):
    df = spark.createDataFrame([("", "r"), (None, "r"), (None, None)], "l string, r string")
    cols = joins.merge_by_name(["f", "g"], {"f": F.col("l")}, {"f": F.col("r")})
    assert _rows(df.select(*cols)) == [("", ""), ("r", ""), ("", "")]


def test_encode_body_bytes(spark):
    df = spark.createDataFrame([("ABC", "", "åæ", "x" * 64)], "a string, b string, c string, d string")
    row = df.select(binary.encode_body(["a", "b", "c"]).alias("v"), binary.encode_string("d").alias("d")).first()
    assert bytes(row.v).hex() == "064142430008c3a5c3a6"
    assert bytes(row.d)[:2].hex() == "8001"
    assert binary.frame_header(258).hex() == "0000000102"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.text(max_size=80), min_size=3, max_size=3), min_size=1, max_size=8))
def test_framed_round_trip(spark, recs):
    df = spark.createDataFrame(recs, "a string, b string, c string")
    framed = records.encode_framed(df, ["a", "b", "c"], 7, keep=["a", "b", "c"])
    dec = records.decode_framed(framed, _schemas(spark, {7: ["a", "b", "c"]}))
    for r in dec.select("schema_id", "status", "fields", "a", "b", "c").collect():
        assert (r.schema_id, r.status) == (7, "ok")
        assert r.fields == [r.a, r.b, r.c]
    for rec in recs:
        expected = b"\x00\x00\x00\x00\x07" + binary.constant_body(rec)
        got = df.filter((F.col("a") == rec[0]) & (F.col("b") == rec[1]) & (F.col("c") == rec[2]))
        got = records.encode_framed(got, ["a", "b", "c"], 7).first()
        assert bytes(got.value) == expected


def test_decode_statuses(spark):
    # Made-up frames, deliberately broken in each way a decoder must reject.
    good = b"\x00\x00\x00\x00\x01" + binary.constant_body(["ab", "c"])
    cases = [
        (0, None),
        (1, b"\x00\x00\x00"),
        (2, b"\x01\x00\x00\x00\x01\x00\x00"),
        (3, b"\x00\x00\x00\x00\x09\x00\x00"),
        (4, good[:-1]),
        (5, good + b"\x00"),
        (6, b"\x00\x00\x00\x00\x01\x02\xff\x00"),
        (7, b"\x00\x00\x00\x00\x01\x03\x00"),
        (8, good),
    ]
    df = spark.createDataFrame(cases, "offset int, value binary")
    out = records.decode_framed(df, _schemas(spark, {1: ["x", "y"]})).orderBy("offset").select("status", "fields", "schema_id")
    got = [(r.status, r.fields, r.schema_id) for r in out.collect()]
    assert got == [
        ("null", None, None),
        ("bad_header", None, None),
        ("bad_header", None, 1),
        ("unknown_schema", None, 9),
        ("malformed", None, 1),
        ("malformed", None, 1),
        ("malformed", None, 1),
        ("malformed", None, 1),
        ("ok", ["ab", "c"], 1),
    ]


def test_conform_by_name_and_constants(spark):
    df = spark.createDataFrame([(3, ["1", "n"]), (6, ["n2", "1b", "s"])], "schema_id int, fields array<string>")
    schemas = _schemas(spark, {3: ["id", "name"], 6: ["name", "id", "src"]})
    out = records.conform(df, ["workflow_code", "name", "src", "other"], schemas, {"workflow_code": "ABC"})
    assert [r.record for r in out.collect()] == [["ABC", "n", "", ""], ["ABC", "n2", "s", ""]]
    plain = records.conform(df, ["workflow_code", "name"], None, {"workflow_code": "ABC"}, by_name=False)
    assert [r.record for r in plain.collect()] == [["ABC", ""], ["ABC", ""]]


def test_filter_hook_projection_and_null_drop(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), (None, 3)], "k string, n int")
    assert routing.filter_records(df).count() == 3
    assert _rows(routing.filter_records(df, F.col("n") > 1)) == [(None, 3)]
    assert _rows(routing.drop_null_rows(df, ["n"]).orderBy("n")) == [("a", 1), (None, 3)]
    assert routing.project(df, ["n"]).columns == ["n"]


def test_conform_columns_constants_mapping_default(spark):
    df = spark.createDataFrame([("x", None)], "a string, b string")
    cols = routing.conform_columns(["workflow_code", "f1", "f2", "f3"], {"f1": "a", "f2": "b"}, {"workflow_code": "ABC"})
    assert _rows(df.select(*cols)) == [("ABC", "x", "", "")]


def test_varint_bytes(spark):
    df = spark.createDataFrame([(0,), (63,), (64,), (8191,), (8192,), (1 << 20,)], "n long")
    got = [bytes(r[0]).hex() for r in df.select(binary.zigzag_varint("n")).collect()]
    expected = []
    for n in [0, 63, 64, 8191, 8192, 1 << 20]:
        z, out = 2 * n, bytearray()
        while z >= 128:
            out.append((z & 127) | 128)
            z >>= 7
        out.append(z)
        expected.append(out.hex())
    assert got == expected


def test_registry_of_200_000_schemas(spark):
    """A made-up registry: every schema has two or three fields, and messages name a few of them."""
    field = lambda name: f'{{"name":"{name}","type":"string"}}'
    fields = F.concat_ws(",", F.lit(field("id")), F.lit(field("name")), F.when(F.col("id") % 2 == 1, field("src")))
    registered = spark.range(200_000).select(
        F.col("id").cast("int").alias("schema_id"), F.lit("s").alias("subject"), F.col("id").cast("int").alias("version"),
        F.concat(F.lit('{"type":"record","name":"r","fields":['), fields, F.lit("]}")).alias("definition"))
    frame = lambda i, record: (i, b"\x00" + i.to_bytes(4, "big") + binary.constant_body(record))
    messages = [frame(0, ["a", "b"]), frame(199_999, ["c", "d", "e"]), frame(200_000, ["x", "y"]), frame(7, ["too", "short"])]
    schemas = registry.schemas_by_id(registered)
    decoded = records.decode_framed(spark.createDataFrame(messages, "n int, value binary"), schemas)
    conformed = records.conform(decoded, ["src", "id"], schemas).orderBy("n").collect()
    assert [(r.status, r.record) for r in conformed] == [
        ("ok", ["", "a"]), ("malformed", ["", ""]), ("ok", ["e", "c"]), ("unknown_schema", ["", ""])]
    assert registry.latest_fields(registered, "s") == (199_999, ["id", "name", "src"])
