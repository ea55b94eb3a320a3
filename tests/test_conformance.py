"""Payloads against the registry of their versions. The payloads of the second test are made up."""

import json

from tablesmith.plans import intake
from tablesmith.session import table
from tablesmith.sources.conformance import violations

NAMES = {str: "string", int: "number", float: "number", dict: "object", type(None): "null"}


def plain(payload, rules):
    if not rules:
        return {(None, "unknown_version")}
    try:
        value = json.loads(payload)
    except (TypeError, ValueError):
        return {(None, "bad_json")}
    if not isinstance(value, dict):
        return {(None, "bad_json")}
    flat = dict(value)
    opened = [k for k, v in value.items() if isinstance(v, dict) and rules.get(k, {}).get("type") == "object"]
    for k in opened:
        flat |= {f"{k}.{inner}": v for inner, v in value[k].items()}
    out = {(p, "unregistered") for p in flat if p not in rules}
    for path, r in rules.items():
        if "." in path and path.split(".")[0] not in opened:
            continue
        if path not in flat:
            out |= {(path, "missing")} if r["required"] else set()
        elif flat[path] is None:
            out |= set() if r["nullable"] else {(path, "null_value")}
        elif NAMES.get(type(flat[path])) != r["type"]:
            out.add((path, "wrong_type"))
    return out


def test_violations_are_those_of_a_plain_check(spark, odd):
    rules = {}
    for r in table(spark, odd, "payload_schemas").collect():
        rules.setdefault(r.schema_version, {})[r.path] = r.asDict()
    got = {}
    for r in intake.schema_conformance(spark, odd).collect():
        got.setdefault((r.topic_partition, r.offset), []).append((r.path, r.violation))
    upserts = [r for r in table(spark, odd, "intake_events").collect() if r.op.strip().lower() == "upsert"]
    want = {(r.topic_partition, r.offset): plain(r.payload, rules.get(r.schema_version)) for r in upserts}
    assert {k: sorted(v, key=str) for k, v in got.items()} == {k: sorted(v, key=str) for k, v in want.items() if v}


def test_odd_payloads(spark):
    rules = [(7, "a", "number", True, False), (7, "o", "object", False, True), (7, "o.x", "string", True, False), (7, "s", "string", False, False)]
    texts = {
        '{"a": 1, "a": "1"}': {("a", "wrong_type")}, '{"a": 1} {}': {(None, "bad_json")}, "[1]": {(None, "bad_json")}, '{"a": NaN}': {(None, "bad_json")},
        '{"a": 1, "o": null}': set(), '{"a": 1, "o": {"y": 0}}': {("o.x", "missing"), ("o.y", "unregistered")},
        '{"a": true, "o.x": "k", "s": {"z": 1}}': {("a", "wrong_type"), ("o.x", "unregistered"), ("s", "wrong_type")}, '{"\\u0061": null}': {("a", "null_value")},
    }
    rows = spark.createDataFrame([(7, t) for t in texts] + [(8, "{}"), (7, None)], "schema_version int, payload string")
    out = violations(rows, spark.createDataFrame(rules, "schema_version int, path string, type string, required boolean, nullable boolean"))
    got = {t: set() for t in [*texts, "{}", None]}
    for r in out.collect():
        got[r.payload].add((r.path, r.violation))
    assert got == texts | {"{}": {(None, "unknown_version")}, None: {(None, "bad_json")}}
