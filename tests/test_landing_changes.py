"""How landing keys and their types change, how bronze follows, and what deliveries lack.

All lines, files and sizes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import time

from pyspark.sql import types as T

from ledgerlake.operators.deliveries import delivery_report
from ledgerlake.plans import bronze
from ledgerlake.sources.landing import evolve_schema, parse_lines, schema_changes

T0 = dt.datetime(2025, 1, 1)
LINES = "file_path string, file_modified_at timestamp_ntz, line_no int, payload string"


def merged(values: list) -> str | None:
    """The narrowest type of some JSON values, as text."""
    values = [v for v in values if v is not None]
    kinds = {"number" if type(v) in (int, float) else type(v).__name__ for v in values}
    if not kinds:
        return None
    if len(kinds) > 1 or kinds == {"str"}:
        return "string"
    if kinds == {"bool"}:
        return "boolean"
    if kinds == {"number"}:
        return "double" if any(type(v) is float for v in values) else "bigint"
    if kinds == {"list"}:
        return f"array<{merged([x for v in values for x in v])}>"
    inner = {k: merged([v.get(k) for v in values]) for k in sorted({k for v in values for k in v})}
    return f"struct<{','.join(f'{k}:{t}' for k, t in inner.items() if t)}>"


def test_schema_changes_equal_a_replay_of_the_files(spark):
    draw = random.Random(8)
    choices = {
        "a": [None, 1, 2, 2.5, 1e300], "b": [None, True, False], "c": [1, "x", None], "A": [3], "late": [None],
        "d": [{"x": 1}, {"x": None, "y": "t"}, {"x": 1.5}, {"y": 7}, {}], "e": [[1], [1, 2.5], ["x"]], "f": [{"x": 1}, 5],
    }
    files = [(f"f{i % 7}-{i}", T0 + dt.timedelta(hours=i // 3)) for i in range(24)]
    rows, seen, types, expected = [], {}, {}, set()
    for path, at in sorted(files, key=lambda f: (f[1], f[0])):
        for n in range(draw.randrange(1, 4)):
            line = {k: draw.choice(v) for k, v in choices.items() if draw.random() < 0.25}
            rows.append((path, at, n, json.dumps(line)))
            for k, v in line.items():
                seen.setdefault(k, []).append(v)
        for k, values in seen.items():
            if (new := merged(values)) != types.get(k):
                expected.add((k, path, at, types.get(k), new))
                types[k] = new
    rows += [("f0-0", T0, 9, "{'a': 'broken'}"), ("f0-0", T0, 10, '[{"g": 1}]'), ("f0-0", T0, 11, "")]
    draw.shuffle(rows)
    found = {tuple(r) for r in schema_changes(spark.createDataFrame(rows, LINES)).collect()}
    assert found == expected
    assert len(found) > len(types)


def test_schemas_only_widen():
    stored = T.StructType().add("n", "long").add("d", T.StructType().add("x", "long")).add("gone", "boolean")
    found = T.StructType().add("d", T.StructType().add("a", "string").add("x", "double")).add("n", "double").add("new", "string")
    assert evolve_schema(stored, found).simpleString() == "struct<n:double,d:struct<a:string,x:double>,gone:boolean,new:string>"
    assert evolve_schema(evolve_schema(stored, found), stored) == evolve_schema(stored, found)


def test_numbers_do_not_pass_as_text(spark):
    lines = ['{"id": 5}', '{"id": "5"}', '{"id": null}', '{"id": {"x": 1}}', '{"id": true}']
    out = {r["payload"]: r for r in parse_lines(spark.createDataFrame([(x,) for x in lines], "payload string")).collect()}
    assert [out[x]["_corrupt_record"] is None for x in lines] == [False, True, True, False, False]


def _deliver(folder: str, name: str, lines: list[dict], modified: float | None = None) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.writelines(json.dumps(x) + "\n" for x in lines)
    if modified:
        os.utime(path, (modified, modified))


def test_bronze_follows_a_key_that_widens_and_a_late_file(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    declared = T.StructType().add("id", "string").add("event_time", "string").add("amount", "double")
    event = {"event_time": "t", "amount": 1.0}
    runs = [
        ("b.json", [{"id": "1", "fee": 1, **event}], None),
        ("c.json", [{"id": "2", "fee": 1.5, **event}, {"id": "3", **event}], None),
        ("a.json", [{"id": "4", "old_key": "x", **event}], time.time() - 60 * 86400),  # two months older than the others
        ("d.json", [{"id": "5", "fee": "free", **event}], None),
    ]
    read = []
    for name, lines, modified in runs:
        _deliver(landing, f"events/{name}", lines, modified)
        bronze.bronze_flow(spark, landing, out, schema=declared).await_all()
        good, bad = bronze.read_bronze(spark, out)
        assert bad.count() == 0
        read.append({r["id"]: r["fee"] for r in good.collect()})
    assert read == [{"1": 1}, {"1": 1.0, "2": 1.5, "3": None}, {"1": 1.0, "2": 1.5, "3": None, "4": None}, {"1": "1", "2": "1.5", "3": None, "4": None, "5": "free"}]
    assert {r["id"]: r["old_key"] for r in good.collect()}["4"] == "x"


def test_missing_short_unlisted_and_doubly_listed_files(spark):
    lines = [("a", T0, 1, "xx"), ("a", T0, 2, "é"), ("b", T0, 1, ""), ("lost", T0, 1, "12345")]
    hour = T0 + dt.timedelta(hours=1)
    lists = [
        (1, "a", 6, T0, T0 + dt.timedelta(seconds=2)), (1, "a", 6, T0, T0 + dt.timedelta(seconds=2)),  # an exact repeat
        (1, "b", 9, T0, None), (1, "never", 7, None, None),
        (2, "b", None, hour, hour), (3, "never", None, None, None),
    ]
    report = delivery_report(
        spark.createDataFrame(lists, "delivery_id long, file_path string, file_bytes long, load_started_at timestamp_ntz, load_finished_at timestamp_ntz"),
        spark.createDataFrame(lines, LINES),
    )
    assert {tuple(r) for r in report.collect()} == {
        (1, 3, 1, 1, 3, 7, 2.0, 1.5, 3.5), (2, 1, 0, 0, 1, 1, 0.0, None, None), (3, 1, 1, 0, 0, 0, None, None, None), (None, 1, 0, 0, 1, 6, None, None, None)
    }


def test_replay_repairs_form_only_and_adds_no_line_twice(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    lines = {  # line: whether a replay repairs it
        '{"id": "a", "event_time": "t", "amount": "12.50", "customer_id": "007"}': True,
        "{'id': 'b', 'event_time': 't', 'amount': '3', 'customer_id': null}": True,
        '{"id": "c", "event_time": "t", "amount": "12,50"}': False,
        '{"id": "d", "event_time": "t", "amount": "-1.5"}': False,
        '{"id": "e", "event_time": "t", "amount": 1, "customer_id": "C-12"}': False,
        '{"id": "", "event_time": "t", "amount": 1}': False,
        "{broken": False,
        "": False,
    }
    os.makedirs(f"{landing}/events")
    with open(f"{landing}/events/a.json", "w", encoding="utf-8") as file:
        file.write("\n".join([*lines, '{"id": "a", "event_time": "t", "amount": 1.0}']) + "\n")
    bronze.bronze_flow(spark, landing, out).await_all()
    report = {r["line_no"]: r for r in bronze.replay_quarantine(spark, out).collect()}
    assert [report[n]["repaired"] for n in range(1, 9)] == list(lines.values()) and 9 not in report
    assert (report[1]["amount"], report[1]["customer_id"], report[2]["amount"], report[2]["new_reason"]) == (12.5, 7, 3.0, None)
    assert (report[4]["old_reason"], report[4]["new_reason"], report[4]["amount"]) == ("id,event_time,amount,corrupt", "amount", -1.5)
    assert (report[6]["old_reason"], report[6]["new_reason"]) == ("id", "id") and report[7]["id"] is None
    for _ in range(2):
        good, bad = bronze.read_bronze(spark, out)
        assert sorted(r["id"] for r in good.collect()) == ["a", "a", "b"] and bad.count() == 6
        assert not any(r["repaired"] for r in bronze.replay_quarantine(spark, out).collect())


def test_a_filter_on_fields_does_not_parse_lines_again(spark):
    lines = spark.createDataFrame([("a.json", T0, 1, '{"id": "1", "event_time": "t", "amount": 1.0}'), ("a.json", T0, 2, '{"id": 2}')], LINES)
    valid = bronze.bronze_frame(lines).where("not _quarantined")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2  # the declared fields, and all keys
    assert [r["id"] for r in valid.collect()] == ["1"]
