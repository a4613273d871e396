"""Archives, neighbour search and chat formatting, on small tables that the tests make up."""

import json
import math
import uuid

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import neighbours, tool_calls, warc
from ledgerline.session import work_dir


def test_archives_come_back_and_ignore_records_inside_payloads(spark, monkeypatch):
    fake = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(i, "http://a/\n" if i % 2 else None, fake * 3 + str(i % 7)) for i in range(40)] + [(40, "u", None), (41, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    folder = warc.write_archives(pages, work_dir(spark, "test", uuid.uuid4().hex))
    for size in (warc.RANGE, 700):  # ranges smaller than a record too
        monkeypatch.setattr(warc, "RANGE", size)
        got = {r.page_id: r for r in warc.archived_pages(warc.read_archives(spark, folder)).collect()}
        assert len(got) == 42
        assert all(got[i].refers_to == (i % 7 if i > 6 else None) for i in range(40))
        assert got[41].record_type == "revisit" and got[41].refers_to == 40 and got[40].payload_bytes == 0
        assert got[40].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_cut_off_archives_give_their_whole_records(spark, tmp_path):
    record = lambda i, body: f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:{i}>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"
    two = record(1, "a\r\n\r\nb") + record(2, "c\r\n\r\nd")
    for name, rest in {"body": record(3, "e" * 50)[:-30], "header": "WARC/1.1\r\nWARC-Ty", "length": "WARC/1.1\r\nWARC-Type: response\r\n\r\nxx\r\n\r\n", "whole": ""}.items():
        (tmp_path / name).write_bytes((two + rest).encode())
    got = warc.archived_pages(warc.read_archives(spark, str(tmp_path))).collect()
    assert sorted(r.page_id for r in got) == [1] * 4 + [2] * 4


def test_neighbours_are_found_and_odd_vectors_left_out(spark):
    rng = np.random.default_rng(3)
    points = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 8)) + 6 * rng.integers(0, 3, (1500, 1)))]
    odd = [(2000, None), (2100, [0.0] * 8), (2200, [math.nan] * 8), (2300, [None] + [1.0] * 7)] + [(i, points[0][1]) for i in range(3000, 3300)]
    vectors = spark.createDataFrame(points + odd, "vec_id long, vector array<double>")
    got = neighbours.search(vectors, F.col("vec_id") % 100 == 0).collect()
    used = points + odd[4:]
    ids, all_ = np.array([i for i, _ in used]), np.array([v for _, v in used])
    hits = total = 0
    for q in ids[ids % 100 == 0]:
        near, _ = neighbours.nearest(ids, all_, q, all_[ids == q][0], 10)
        found = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])]
        hits, total = hits + len({*near} & {*found}), total + len(near)
    assert hits >= 0.9 * total and {r.query_id for r in got} == {int(i) for i in ids if i % 100 == 0}
    assert [r.vec_id for r in sorted((r for r in got if r.query_id == 0), key=lambda r: r["rank"])] == list(range(3000, 3010))
    assert neighbours.search(vectors.where("false"), F.lit(True)).count() == 0


def test_a_query_alone_in_its_leaf_finds_enough_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "fit_tree", lambda vectors: [(np.array([[0.5], [10.0], [20.0]]), [-1, -2, -3])])
    points = [(0, [0.5])] + [(i, [10.0 if i < 300 else 20.0]) for i in range(1, 600)]
    got = neighbours.search(spark.createDataFrame(points, "vec_id long, vector array<double>"), F.col("vec_id") == 0)
    assert [r.vec_id for r in got.orderBy("rank").collect()] == list(range(1, 11))


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    """The turns are made up for the test."""
    tools = {"add": {"a": ("integer", True), "b": ("number", False)}}
    good = '{"b": 1.5,  "a": 2}'
    calls = [("c1", 1, "x", "add", good, "y"), ("c1", 1, "y", "add", good, None), ("c1", 1, "y", "add", good, None),
             ("c1", 2, "o", "add", good, "p"), ("c1", 2, "p", "add", good, "o"), ("c1", 3, "m", "add", good, "gone"),
             ("c1", 3, "t", "add", '{"a": "2"}', None), ("c1", 3, "e", "add", '{"a": 1, "z": 1}', None), ("c1", 3, "n", "add", "{", None)]
    chain = [("c2", k, f"k{k}", "add", good, f"k{k - 1}" if k else None) for k in range(40)]
    calls = spark.createDataFrame([(1 if c == "c1" else 2, *r) for c, *r in calls + chain], "conv_id long, turn long, call_id string, name string, arguments string, needs string")
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None)], "conv_id long, turn long, role string, text string")
    results = calls.select("conv_id", "call_id", F.lit("done").alias("content"))
    rows = tool_calls.format_conversations(messages, calls, results, tools).orderBy("conv_id", "turn", "level", "call_id", "part").collect()
    first = [r for r in rows if r.conv_id == 1]
    assert [r.call_id for r in first if r.part == 1 and r.json] == ["y", "x"]
    assert {r.call_id for r in first if r.problem} == {"o", "p", "m", "t", "e", "n"}
    assert '"arguments":{"a":2,"b":1.5}' in next(r.json for r in first if r.call_id == "x")
    assert json.loads(first[0].json) == {"content": "hi", "role": "user"}
    assert [r.level for r in rows if r.conv_id == 2 and r.part == 2] == list(range(40))


def test_calls_with_several_needs_come_in_topological_order(spark):
    """Levels and ready turns against a plain walk over a sorted graph, with circles and missing calls."""
    rng = np.random.default_rng(3)
    needs = {}
    for conv in range(12):
        for k in range(25):
            needs[conv, k] = sorted({int(x) for x in rng.integers(0, k, rng.integers(0, 4))}) if k else []
    needs[3, 4] = [9]
    needs[3, 9] = [4, 1]
    needs[5, 6] = [6]
    needs[7, 2] = [0, 99]
    turn = {key: int(rng.integers(0, 9)) for key in needs}
    rows = [(c, turn[c, k], str(k), [str(n) for n in after] + [None] * (k % 2)) for (c, k), after in needs.items()]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, needs array<string>")
    got = {(r.conv_id, int(r.call_id)): (r.ready_turn, r.level) for r in tool_calls.ordered_calls(calls).collect()}

    def plain(conv, call, above=()):
        if call in above or (conv, call) not in needs:
            return None, None
        before = [plain(conv, n, (*above, call)) for n in needs[conv, call]]
        if (None, None) in before:
            return None, None
        return max([turn[conv, call], *(t for t, _ in before)]), max([0, *(n + 1 for _, n in before)])

    assert got == {key: plain(*key) for key in needs}
    assert sum(level is None for _, level in got.values()) > 3 and max(level or 0 for _, level in got.values()) > 4
    assert tool_calls.ordered_calls(calls.where("false")).count() == 0


def test_nested_arguments_and_allowed_values_are_checked(spark):
    place = {"properties": {"city": ("string", True), "floor": ("integer", False)}}
    tools = {"visit": {"places": ({"items": place}, True), "pace": ({"enum": ["slow", 2]}, False)}, "stop": {}}
    wanted = {
        '{"places": [{"city": "Bonn"}, {"city": "Köln", "floor": 3}], "pace": "slow"}': None,
        '{"places": [], "pace": 2}': None,
        '{"places": null}': "missing parameter: places",
        '{"places": {"city": "Bonn"}}': "wrong type: places",
        '{"places": ["Bonn"]}': "wrong type: places[]",
        '{"places": [{"city": "Bonn"}, {"floor": 3}]}': "missing parameter: places[].city",
        '{"places": [{"city": "Bonn", "floor": "3"}]}': "wrong type: places[].floor",
        '{"places": [{"city": "Bonn", "b": 1, "a": 1}]}': "unknown parameter: places[].a, places[].b",
        '{"places": [], "pace": "2"}': "value not allowed: pace",
        '[1]': "not a JSON object",
    }
    calls = spark.createDataFrame([("visit", x) for x in wanted] + [("stop", "{}"), ("stop", '{"a": 1}'), ("go", "{}")], "name string, arguments string")
    got = calls.select("arguments", tool_calls.argument_problem(F.col("name"), F.col("arguments"), tools)).collect()
    assert [r[1] for r in got] == [*wanted.values(), None, "unknown parameter: a", "unknown tool"]


def test_calls_that_need_a_wrong_call_are_left_out_too(spark):
    """The calls are made up for the test."""
    tools = {"add": {"a": ("integer", True)}}
    rows = [(1, 1, "a", "add", '{"a": "x"}', None), (1, 2, "b", "add", '{"a": 1}', ["a"]), (1, 3, "c", "add", '{"a": 1}', ["d", "b"]),
            (1, 3, "d", "add", '{"a": 1}', []), (1, 4, "e", "add", '{"a": 1}', ["d"]), (1, 5, "f", "add", '{"a": 1}', None)]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = calls.where("call_id <> 'f'").select("conv_id", "call_id", F.lit("done").alias("content"))
    got = tool_calls.format_conversations(messages, calls, results, tools).where("part = 1").collect()
    assert {r.call_id for r in got if r.json} == {"d", "e"}
    assert {r.call_id: r.problem for r in got if r.problem and "need" not in r.problem} == {"a": "wrong type: a", "f": "no result"}
    assert tool_calls.format_conversations(messages, calls.where("false"), results, tools).count() == 0
