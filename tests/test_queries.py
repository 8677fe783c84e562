"""Every library query compared with the DuckDB statement of its result, on two table sets."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import data_dir, duck
from feedforge.functions import binary
from feedforge.functions.binary import constant_body
from feedforge.plans import audit, enrichment, reshape, words

SETS = ["sf0.01", "odd"]
_CONS = {}


def _con(sf):
    if sf not in _CONS:
        _CONS[sf] = duck(data_dir(sf))
    return _CONS[sf]


# A decoder written independently of the Spark expressions, one message at a time.


def _varint(b, i):
    shift, z = 0, 0
    for k in range(5):
        if i + k >= len(b):
            return None, i
        c = b[i + k]
        z |= (c & 127) << shift
        shift += 7
        if c < 128:
            return (z >> 1) ^ -(z & 1), i + k + 1
    return None, i


def _decode(value, schemas):
    if value is None:
        return None, "null", None
    sid = int.from_bytes(value[1:5], "big", signed=True) if len(value) >= 5 else None
    if len(value) < 5 or value[0] != 0:
        return sid, "bad_header", None
    if sid not in schemas:
        return sid, "unknown_schema", None
    i, out = 5, []
    for _ in schemas[sid]:
        n, i = _varint(value, i)
        if n is None or n < 0 or i + n > len(value):
            return sid, "malformed", None
        try:
            out.append(value[i : i + n].decode("utf-8"))
        except UnicodeDecodeError:
            return sid, "malformed", None
        i += n
    if i != len(value):
        return sid, "malformed", None
    return sid, "ok", out


def test_damaged_bodies_decode_as_one_by_one():
    # Frames made up for the test, most of them with bytes changed, cut off or added.
    pick = random.Random(5)
    schemas = {n: range(n) for n in range(4)}
    values = [None, b"", b"\0\0\0\0\0", b"\0\0\0\0\1" + b"\xff" * 9]
    for _ in range(20_000):
        n = pick.randrange(4)
        fields = ["".join(pick.choice("ab é€") for _ in range(pick.choice([0, 1, 3, 70]))) for _ in range(n)]
        value = bytearray(n.to_bytes(5, "big") + (constant_body(fields) if fields else b""))
        if pick.random() < 0.3 and n:
            value[pick.randrange(5, len(value))] = pick.choice([0, 1, 2, 4, 127, 128, 255])
        if pick.random() < 0.1:
            value = value[: pick.randrange(5, len(value) + 1)] + b"\0" * pick.randrange(2)
        values.append(bytes(value))
    counts = [v[4] if v else None for v in values]
    for low, high in ((0, len(values)), (3, 900), (7, 7)):
        found = binary.decode_bodies(pa.array(values)[low:high], pa.array(counts, pa.int32())[low:high])
        assert found.to_pylist() == [_decode(v, schemas)[2] for v in values[low:high]]


def _brute(sf):
    folder = data_dir(sf)
    reg = pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()
    schemas = {r["schema_id"]: [f["name"] for f in json.loads(r["definition"])["fields"]] for r in reg}
    latest = {}
    for r in reg:
        if r["subject"] not in latest or r["version"] > latest[r["subject"]]["version"]:
            latest[r["subject"]] = r
    targets = {s: [f["name"] for f in json.loads(r["definition"])["fields"]] for s, r in latest.items()}
    seen = {}
    for r in pq.read_table(f"{folder}/routed_feed.parquet").to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r["value"]
    decoded = {k: _decode(v, schemas) for k, v in seen.items()}
    return schemas, targets, decoded


@pytest.mark.parametrize("sf", SETS)
def test_decode_framed_against_brute_force(spark, sf):
    _, _, decoded = _brute(sf)
    got = {
        (r.topic, r.partition, r.offset): (r.schema_id, r.status, r.fields)
        for r in reshape.decode_framed_records(spark, data_dir(sf)).collect()
    }
    assert got == {k: (sid, st, f) for k, (sid, st, f) in decoded.items()}


@pytest.mark.parametrize("sf", SETS)
def test_conform_and_reshape_against_brute_force(spark, sf):
    schemas, targets, decoded = _brute(sf)
    target_p = targets["target-p"]
    expected = {}
    for (topic, p, o), (sid, st, f) in decoded.items():
        if topic == "routed.p" and st == "ok":
            src = dict(zip(schemas[sid], f))
            expected[(p, o)] = ["ABC" if t == "workflow_code" else src.get(t, "") for t in target_p]
    got = {(r.partition, r.offset): r.fields for r in reshape.conform_records(spark, data_dir(sf)).collect()}
    assert got == expected
    for subject, topic, job in [
        ("target-p", "routed.p", reshape.reshape_to_target_p),
        ("target-c", "routed.c", reshape.reshape_to_target_c),
    ]:
        body = constant_body(["ABC"] + [""] * (len(targets[subject]) - 1))
        want = sorted((p, o) for (t, p, o), (_, st, _) in decoded.items() if t == topic and st == "ok")
        rows = job(spark, data_dir(sf)).collect()
        assert sorted((r.partition, r.offset) for r in rows) == want
        assert all(bytes(r.value) == body for r in rows)


def test_enrich_route_and_reshape_chain(spark):
    folder = data_dir("sf0.01")
    routed = enrichment.enrich_and_route_customers(spark, folder).filter("route = 'P'")
    want = sorted((r.partition, r.offset) for r in routed.select("partition", "offset").collect())
    rows = reshape.enrich_route_and_reshape(spark, folder).collect()
    body = bytes.fromhex("06414243") + b"\x00" * 128
    assert sorted((r.partition, r.offset) for r in rows) == want
    assert all(bytes(r.value) == body for r in rows)
