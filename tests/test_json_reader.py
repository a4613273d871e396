"""Spark's multi-line JSON reader over a made-up landing folder: declared schemas, one object
per file, files one folder down included, and an error on bad input unless asked otherwise."""

import os
import tempfile

import pytest

from ledgerline.plans.landing import scan_inferred_schema
from ledgerline.sources.inferred import read_events

GOOD_CARD = '{\n  "id": "crd_1",\n  "op": "c",\n  "ts": 1000,\n  "data": {"card_id": "CD1", "credit_used": 0}\n}'
GOOD_UPDATE = '{"id": "crd_1", "op": "u", "ts": 2000, "set": {"credit_used": 150}}'
TRUNCATED = '{"id": "crd_1", "op": "u", "ts": 3000, "set": {"credit_'


def _landing(files):
    root = tempfile.mkdtemp(prefix="landing-")
    for rel, body in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(body)
    for folder in ("accounts", "cards", "savings_accounts"):
        os.makedirs(os.path.join(root, folder), exist_ok=True)
    return root


@pytest.fixture(scope="module")
def many_files():
    return _landing({f"cards/{n}.json": GOOD_UPDATE for n in range(1500)} | {"cards/none.json": "", "cards/a/b/far.json": GOOD_CARD})


def test_schema_scan_inspects_each_file_once(spark, many_files):
    found = scan_inferred_schema(spark, many_files)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {(r.field, r.spark_type) for r in found.collect()} >= {("ts", "bigint"), ("set.credit_used", "bigint"), ("data", "struct")}
