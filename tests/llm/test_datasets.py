"""Sharding, the filter audit and the manifest: operators that look at a dataset as a whole."""

import collections
import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import filter_audit, manifest, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, shard string"


@pytest.fixture(scope="module")
def documents(spark):
    """Made up for the test: copies, nulls, blanks, marks and repeated ids; n and shard are clashing extras."""
    text = lambda i: " ".join(f"{'W' if i % 4 == 1 else 'w'}{k % (40 + 9 * i)}{'#' if i % 7 == 2 and k == 5 else ''}" for k in range(40 * (i % 9)))
    rows = [(i, text(i % 50), ["en", "de", None, ""][i % 4 if i % 5 else 0], f"s{i % 3}") for i in range(150)]
    rows += [(150, None, "en", None), (151, "", "en", "s1"), (152, " \v\f ", None, "s1"), (153, "ÀÉ ß\tÀÉ\r\n漢字 #", "fr", "s1"), (154, "ONE", "fr", "s2")]
    rows += [rows[9], (9, "another text", "en", "s0"), (None, "no id", "en", "s0")]
    return spark.createDataFrame([(*r, i, i, "x") for i, r in enumerate(rows)], SCHEMA).repartition(5).checkpoint()


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _beside(levels, i):
    for level in levels[:-1]:
        first = i // 8 * 8
        yield level[first:i], level[i + 1:first + 8]
        i //= 8


def test_proofs_match_a_plain_tree(documents):
    now = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    got = collections.Counter(map(tuple, manifest.verified_documents(documents, now).collect()))

    write = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaf = lambda r, text: _hash(*map(write, (r.doc_id, r.source, r.lang, r.n_chars, text)))
    today = lambda r: r.text.upper() if r.text and r.doc_id is not None and r.doc_id % 3 == 0 else r.text
    rows = collections.defaultdict(list)
    for r in documents.collect():
        rows[r.lang].append((r.doc_id is not None, r.doc_id, leaf(r, r.text), leaf(r, today(r))))
    langs = sorted(rows, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: _levels([r[2] for r in sorted(rows[x])]) for x in langs}
    above = _levels([trees[x][-1][0] for x in langs])
    want = collections.Counter()
    for k, lang in enumerate(langs):
        for i, (_, doc_id, own, folded) in enumerate(sorted(rows[lang])):
            sides = [*_beside(trees[lang], i), *_beside(above, k)]
            for left, right in sides:
                folded = _hash(*left, folded, *right)
            proof = _hash(*[x for left, right in sides for x in left + right])
            want[doc_id, own, trees[lang][-1][0], above[-1][0], proof, folded, folded == above[-1][0]] += 1
    assert got == want and {x[-1] for x in got} == {True, False}


def test_a_single_document_is_its_own_root(documents):
    row = manifest.verified_documents(documents.where("doc_id = 154"), F.col("text")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == _hash()


def test_the_transducer_counts_like_plain_expressions(monkeypatch):
    texts = ["", " ", "a", "Ab  aB\tAb\n", "ÀÉ ß\v漢字 #|\f", "x" * 50 + " y", "one two one " * 9]
    for size in (filter_audit.PIECE, 7):  # texts in several parts too
        monkeypatch.setattr(filter_audit, "PIECE", size)
        for text in texts:
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            want = len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))
            assert filter_audit.measure(text.encode()) == want


def test_the_audit_matches_running_the_filters(spark, documents):
    documents = documents.where("doc_id is not null")
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 150, 3)] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.filter_interactions(documents, labels).collect()}
    rows, rated = documents.collect(), {r.doc_id: r for r in labels.collect()}
    first = {}
    for r in rows:
        first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)

    def fails(r):
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), first[text] < r.doc_id]
        return {x for x, failed in zip("ABCDE", found) if failed}

    judged = [(r.lang or "", fails(r), rated.get(r.doc_id)) for r in rows]
    for part in {p for p, _, _ in judged}:
        inside, removed_by = [(f, x) for p, f, x in judged if p == part], collections.Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = inside
            for step, name in enumerate(order, 1):
                out = [(f, x) for f, x in left if name in f]
                left = [(f, x) for f, x in left if name not in f]
                removed_by[name] += len(out)
                row = got[part, order, step]
                assert (row.kept, row.removed, row.redundant) == (len(left), len(out), sum(name in f for f, _ in inside) - len(out))
                assert row.unique_fails == sum(f == {name} for f, _ in inside)
                assert (row.good_lost, row.toxic_lost) == (sum(bool(x and x.quality) for _, x in out), sum(bool(x and x.toxic) for _, x in out))
        assert all(r.shapley == removed_by[r.filter_order[r.step - 1]] for r in got.values() if r.part == part)
    assert len(got) == 600 * len({p for p, _, _ in judged})


def _shards(rows):
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    return {s: len(slots) for s, slots in shards.items()}


def test_shards_are_even_and_keep_groups_together(spark, documents):
    linked = F.when(F.col("doc_id") % 50 % 5 < 3, F.xxhash64("text"))  # the others have no key
    rows = sharding.balanced_shards(documents.withColumn("key", linked), 7).collect()
    sizes = _shards(rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((str(r.doc_id), r.n) for r in rows) == sorted((str(r.doc_id), r.n) for r in documents.collect())
    where = collections.defaultdict(set)
    for r in rows:
        where[r.key].add(r.shard)
    assert all(len(s) == 1 for key, s in where.items() if key is not None) and len(where) > 20


def test_shards_full_of_pairs_cut_hardly_any(spark):
    rows = sharding.balanced_shards(spark.range(2000).selectExpr("id", "id div 2 as key"), 8).collect()
    assert set(_shards(rows).values()) == {250}
    assert len({(r.key, r.shard) for r in rows}) <= 1000 + 8


def test_a_group_larger_than_a_shard_takes_as_few_as_it_can(spark):
    keys = [1] * 1000 + [2 + i // 4 for i in range(800)] + [None] * 50 + list(range(1000, 2150))
    rows = sharding.balanced_shards(spark.createDataFrame(list(enumerate(keys)), "doc_id long, key long"), 10).collect()
    assert set(_shards(rows).values()) == {300}
    where = collections.defaultdict(set)
    for r in rows:
        where[r.key].add(r.shard)
    assert len(where[1]) == 4 and all(len(where[k]) == 1 for k in range(2, 202))


def test_quotas_never_overfill_a_shard():
    asked = {(0, 1): 5, (1, 0): 3, (1, 2): 4, (2, 0): 2}
    moved = sharding.quotas(asked, [0, 1, 0])
    change = [sum(n for (_, j), n in moved.items() if j == s) - sum(n for (i, _), n in moved.items() if i == s) for s in range(3)]
    assert change[0] <= 0 and change[1] <= 1 and change[2] <= 0 and all(moved[x] <= asked[x] for x in asked) and moved[0, 1] >= 4


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert manifest.verified_documents(none, F.col("text")).count() == 0
    assert filter_audit.filter_interactions(none, labels).count() == 0
    assert sharding.balanced_shards(none.withColumn("key", F.xxhash64("text")), 4).count() == 0
