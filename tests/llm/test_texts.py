"""Operators over texts, on small tables that the tests make up, odd rows included."""

import collections
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import classifier, language, licenses, mixing, packing, quality_rules, similar_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, size long"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards quietly boil magic tea in old copper pots"


@pytest.fixture(scope="module")
def documents(spark):
    """Made up for the test: copies, repeats, nulls, blanks and a long text; n and size are clashing extras."""
    rng = np.random.default_rng(5)
    words = ["w%d" % i for i in range(400)]
    rows = [(i, " ".join(rng.choice(words, rng.integers(3, 300))), "en", f"s{i % 3}") for i in range(60)]
    base = rows[7][1].split() * 2
    for i in range(60, 90):
        copy = list(base)
        for at in rng.integers(0, len(copy), 4):
            copy[at] = "changed"
        rows.append((i, " ".join(copy), "en", None))
    rows += [(90, None, "en", "s0"), (91, "", None, "s1"), (92, " \n\t ", "en", "s1"), (93, "one two", "en", None),
             (94, "ONE  two", "en", "s1"), (95, PROSE + "\n" + PROSE, None, "s2"), (96, "x " * 30_000, "en", "s2"), (96, "x " * 30_000, "en", "s2")]
    return spark.createDataFrame([(*r, None, 1, 2) for r in rows], SCHEMA).repartition(3).checkpoint()


def test_repeated_windows_and_counts_match_a_plain_count(documents):
    got = {r.doc_id: r for r in quality_rules.judge_documents(documents).collect()}
    for row in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        found = got[row.doc_id]
        assert (found.n_words, found.word_chars, found.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert found.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_boilerplate_lines_reject_what_holds_little_else(spark):
    banner = "accept all cookies to read this page now"
    own = lambda i: " ".join(f"t{i}x{k}" for k in range(40))
    rows = [(i, f"{banner}\n{own(i)}", "a") for i in range(30)] + [(30, f"{banner}\n" * 3 + PROSE, "a"), (31, banner + "\n" + PROSE, "b")]
    got = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0].kept and len(got[0].common_lines) == 1 and not got[30].kept and got[31].kept and got[31].common_lines is None
    cut = spark.createDataFrame([(rows[0][1], got[0].common_lines)], "t string, k array<long>").select(quality_rules.without_lines(F.col("t"), F.col("k")))
    assert cut.first()[0] == own(0)


def test_a_family_of_copies_is_no_boilerplate(spark):
    """Exact copies, and near copies with a changed word in some lines, beside a banner on unrelated texts."""
    rng = np.random.default_rng(2)
    line = lambda: " ".join(f"w{k}" for k in rng.integers(0, 5000, 12))
    text = [line() for _ in range(20)]
    near = lambda i: "\n".join(x + f" c{i}" if rng.random() < 0.1 else x for x in text)
    rows = [(i, PROSE + "\n" + "\n".join(text[:5]), "a") for i in range(300)] + [(i, near(i), "b") for i in range(300, 900)]
    rows += [(i, "home news contact\n" + "\n".join(line() for _ in range(4)), "b") for i in range(900, 940)]
    rows += [(i, line() + "\n" + line(), "b") for i in range(940, 1500)]
    got = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.kept for r in got)
    assert {r.doc_id for r in got if r.common_lines} == set(range(900, 940))


def test_program_code_keeps_its_lines(spark):
    """Forty small programs with lines in common, and as many pages under one banner with a footer."""
    program = lambda i: f"import os\n\ndef f{i}(items):\n    total = {i}\n    for item in items:\n        total += item\n    return total\n\nif __name__ == '__main__':\n    print(f{i}(os.environ))  # " + " ".join(f"n{i}x{k}" for k in range(20))
    own = lambda i: "\n".join(" ".join(f"t{i}x{k}y{n}" for k in range(9)) for n in range(4))
    page = lambda i: f"we use cookies\n\naccept all\n{own(i)}\nwe use cookies\n{own(i + 100)}\nall rights reserved\n"
    rows = [(i, program(i), "en", "a") for i in range(40)] + [(i, page(i), "en", "a") for i in range(40, 80)]
    table = spark.createDataFrame([(*r, 0, 0, 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, of long, common_lines long")
    got = {r.doc_id: r.text for r in corpus_pipeline.apply_quality_rules(spark, table, "").collect()}
    assert got == {i: program(i) if i < 40 else f"{own(i)}\nwe use cookies\n{own(i + 100)}" for i in range(80)}


def test_the_limit_for_boilerplate_does_not_grow_with_the_host(spark):
    own = lambda i: " ".join(f"t{i}x{k}" for k in range(30))
    rows = [(i, ("subscribe to our letter\n" if i < 30 else "") + own(i), "a") for i in range(1000)]
    got = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in got.where("common_lines is not null").collect()} == set(range(30))


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    banner = " ".join(f"menu{k}" for k in range(24))
    own = lambda i: " ".join(f"t{i}x{k}" for k in range(40))
    rows = [(i, f"{banner}\n{own(i)}", "a") for i in range(30)]
    rows += [rows[0], rows[0], (1, banner + "\nshort", "a")]
    table = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, source string, lang string")
    got = quality_rules.judge_documents(table).collect()
    assert len(got) == 33 and sum(r.kept for r in got) == 32 and len({r.removed_share for r in got if r.doc_id == 0}) == 1
    left = corpus_pipeline.apply_quality_rules(spark, table, "").collect()
    assert sorted(r.text for r in left) == sorted([own(i) for i in range(30)] + [own(0)] * 2)


def _components(rows):
    sets = {r.doc_id: set(similar_texts.shingles(r.text).tolist()) for r in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_all_pairs(documents):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(documents).collect()}
    assert got == _components(documents.collect())
    assert got[94] == (1, 93) and got[91] == (0, 91)


def test_mix_meets_targets_and_repeats(documents):
    rows = mixing.mix_documents(documents.where("doc_id <> 96")).collect()
    assert sorted(rows) == sorted(mixing.mix_documents(documents.where("doc_id <> 96").repartition(5)).collect())
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 256 for s, t in target.items())


def test_mixed_texts_are_cut_as_they_stand(spark):
    """Every text of the mix is found in its document, with the blanks between its words."""
    rng = np.random.default_rng(4)
    text = lambda i: "".join(f"w{i}x{k}" + ("\n", " ", "\t ", "\r\n")[rng.integers(4)] for k in range(rng.integers(1, 1500)))
    rows = [(i, text(i), "en", f"s{i % 3}", 0, 1, 2, 3) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id long, n long, parts long")
    mixed = mixing.mixed_documents(documents).collect()
    taken = {r.doc_id: r.taken for r in mixing.mix_documents(documents).collect()}
    found = collections.Counter()
    for r in mixed:
        assert r.text in rows[r.doc_id][1] and r.n_chars == len(r.text)
        found[r.doc_id] += len(r.text.split())
    assert found == {i: n for i, n in taken.items() if n} and any(r.text != rows[r.doc_id][1] for r in mixed)


def test_the_slots_of_the_mix_are_dealt_to_several_tasks(spark):
    sized = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(1000).cast("long").alias("size"))
    mixed, _ = mixing.mix_blocks(sized, (1,), 1.5, 2.0, block_words=100)
    assert mixed.select(F.sum("length")).first()[0] == pytest.approx(60_000_000, rel=0.01)
    assert "REPARTITION_BY_NUM" in mixed._jdf.queryExecution().toString()


def test_targets_stop_at_the_limit_and_share_the_rest():
    assert mixing.target_sizes([10, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([20, 196.667, 98.333], abs=0.01)
    assert mixing.target_sizes([], [], 1.5, 2) == [] and mixing.target_sizes([0, 0], [1, 1], 1.5, 2) == [0, 0]


def test_permutation_is_one():
    for size in (1, 2, 5, 64, 1000):
        index = np.arange(size)
        assert sorted(mixing.permuted(index, np.full(size, size), np.full(size, 9))) == list(index)


def test_packing_holds_every_token_once_without_padding(documents):
    rows = packing.pack_documents(documents).collect()
    sequences, texts = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0
    encoder = packing.load_encoder(__import__("os").environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    for row in documents.where("doc_id <> 96").collect():
        ids = np.frombuffer(b"".join(x for _, x, _ in sorted(texts[row.doc_id])), "<u4").tolist()
        assert ids == encoder.encode_ordinary(row.text or "") + [0]


def test_added_tokens_inside_a_text_keep_their_ids(spark):
    rows = packing.pack_documents(spark.createDataFrame([(1, "a <|endoftext|> b")], "doc_id long, text string")).collect()
    assert np.frombuffer(b"".join(r.ids for r in sorted(rows, key=lambda r: r.start)), "<u4").tolist() == [64, 220, 50256, 275, 0]


@pytest.mark.parametrize("run", [" " * 2_000_000, "\n" * 2_000_000, " \u00a0\t" * 10_000, "a" * 200_000])
def test_long_runs_are_encoded_like_the_tokenizers_library_does(run):
    from tokenizers import Tokenizer

    path = __import__("os").environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    encoder, library = packing.load_encoder(path), Tokenizer.from_file(path)
    for text in (run, f"one{run}two", f"{run}<|endoftext|> {run}."):
        assert packing.token_ids(encoder, text) == library.encode(text, add_special_tokens=False).ids


def test_the_pipeline_takes_raw_documents_to_sequences(spark, tmp_path):
    """Clean texts, copies, junk and odd rows, all made up for the test."""
    rng = np.random.default_rng(8)
    clean = lambda: " ".join(f"word{k}" for k in rng.integers(0, 3000, 120))
    rows = [(i, clean()) for i in range(300)] + [(i, "| # $ " * 60) for i in range(300, 400)]
    rows += [(400 + i, rows[i][1]) for i in range(20)] + [(500, None), (501, ""), (502, rows[3][1].replace(" ", " " * 30_000, 1))]
    table = spark.createDataFrame([(*r, "en", f"s{r[0] % 2}", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(0, 400, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert len(ids & set(range(300))) > 280 and not ids - set(range(300))
    places = collections.defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
    assert all(sum(n for _, n in x) == max(o + n for o, n in x) <= 1024 for x in places.values())


def test_language_spans_follow_the_text(spark):
    english, german = "the house and the water of this other thing ", "der garten und die strasse von einem schoenen haus "
    known = spark.createDataFrame([(1, english * 20, "en"), (2, german * 20, "de"), (3, None, "en")], "doc_id long, text string, lang string")
    model = language.learn_languages(known)
    mixed = spark.createDataFrame([(1, english * 3 + german * 2), (2, None), (3, "12 %%"), (4, german)], "doc_id long, text string")
    got = {r.doc_id: r for r in language.label_languages(mixed, model).collect()}
    assert [s.lang for s in got[1].spans] == ["en", "de"] and got[1].spans[1].word == 27
    assert got[2].lang_pred == got[3].lang_pred == "und" and got[4].lang_pred == "de" and got[4].score == 1
    assert language.label_languages(mixed, language.learn_languages(known.where("false"))).where("lang_pred <> 'und'").count() == 0


def test_long_texts_are_labelled_in_pieces_as_in_one(spark, monkeypatch):
    """Made-up texts that change language every few hundred words, blanks and very long words included."""
    english, german = "the house and the water of this other thing ", "der garten und die strasse von einem schoenen haus "
    known = spark.createDataFrame([(1, english * 20, "en"), (2, german * 20, "de")], "doc_id long, text string, lang string")
    model = language.learn_languages(known)
    text = "".join(part * n for part, n in zip([english, german] * 6, [30, 41, 12, 7, 55, 23, 90, 31, 8, 64, 17, 5]))
    texts = [text, text.replace(" ", " \u00b2 12 "), english, "\n" * 9_000 + text, "h" * 7_000, None]
    class Shared:
        value = model
    import pyarrow as pa
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts)})
    whole = [r for b in language._label(Shared, language.SWITCH_PENALTY)([batch]) for r in b.to_pylist()]
    monkeypatch.setattr(language, "PIECE", 700)
    monkeypatch.setattr(language, "OVERLAP", 300)
    monkeypatch.setattr(language, "PART_BYTES", 3_000)
    cut = [r for b in language._label(Shared, language.SWITCH_PENALTY)([batch]) for r in b.to_pylist()]
    assert cut[:4] == whole[:4] and cut[5] == whole[5] and len(whole[0]["spans"]) == 12
    assert cut[4]["lang_pred"] == whole[4]["lang_pred"] and sum(s["words"] for s in cut[4]["spans"]) >= 1


def test_grades_tell_marked_texts_apart(spark):
    """The insult is made up for the test."""
    rng = np.random.default_rng(1)
    text = lambda extra: " ".join(rng.permutation([f"w{k}" for k in rng.integers(0, 300, 50)] + extra))
    rows = [(i, text(["dunderhead"] if i % 3 == 0 else ["|"] * 30 if i % 3 == 1 else [])) for i in range(900)]
    documents = spark.createDataFrame(rows + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 0)) for i in range(800)], "doc_id long, quality int, toxic int")
    model = classifier.learn_grades(documents, labels)
    got = {r.doc_id: r.kept for r in classifier.grade_documents(documents, model).collect()}
    assert np.mean([got[i] == (i % 3 == 2) for i in range(800, 900)]) > 0.9 and not got[900]
    assert classifier.good_documents(documents, model).count() == sum(got.values())


def test_licence_rules_need_their_sentences_in_order(spark):
    part = licenses.SENTENCES
    bsd = "\n\n".join(part[k].replace(" ", "\n", 2) for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"))
    wrong = "\n\n".join(part[k] for k in ("bsd-source", "bsd-grant", "bsd-binary"))
    rows = [(1, bsd), (2, wrong), (3, "no stop\nReleased under the MIT License.\nmore"), (4, None), (5, "")]
    got = dict(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {1: ["BSD-3-Clause"], 2: [], 3: ["MIT"], 4: [], 5: []}
    assert all(re.search(licenses.ANCHORS, s) or k in ("gpl2-version", "cc-by-nc-name", "cc-by-name", "gpl3-notice") for k, s in part.items())


def test_licences_are_found_in_comments_collapsed_texts_and_notices(spark):
    """The headers are made up for the test from public licence texts."""
    part = licenses.SENTENCES
    header = lambda mark, *parts: "\n".join(f"{mark} {x}".rstrip() for p in parts for x in (*re.findall(r".{1,70}(?: |$)", p), ""))
    mit = ["Copyright (c) 2020 A. Body", part["mit-grant"], part["mit-notice"]]
    bsd = ["Copyright 2020 A. Body", part["bsd-grant"], "1. " + part["bsd-source"], "2. " + part["bsd-binary"]]
    gnu = "you can redistribute it and/or modify it under the terms of the GNU %s General Public License as published by the Free Software Foundation; either version %s of the License, or (at your option) any later version."
    wanted = {
        header(" *", *mit): ["MIT"], " ".join(mit): ["MIT"], header("#", *bsd): ["BSD-2-Clause"], " ".join(bsd): ["BSD-2-Clause"],
        header("//", *bsd, "3. Neither the name of A. Body nor the names of others " + part["bsd-endorse"]): ["BSD-3-Clause"],
        "Licensed under the MIT License.": ["MIT"], "It is not licensed under the MIT License.": [],
        header("#", gnu % ("Lesser", "2.1")): ["LGPL-2.1-or-later"], gnu % ("Affero", "3"): ["AGPL-3.0-or-later"], gnu % ("", "2"): ["GPL-2.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": ["MPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Released under CC0 1.0.": ["CC0-1.0"], "Released under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "// SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"], "# SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0-only"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file': ["Apache-2.0"],
    }
    got = dict(licenses.find_licenses(spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")).collect())
    assert [got[i] for i in range(len(wanted))] == list(wanted.values())


def test_full_licence_texts_are_known_by_their_opening(spark):
    """Openings of public licence texts; what stands around them is made up for the test."""
    part = licenses.SENTENCES
    gnu = ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nPreamble\n\n" + part["gpl3-aim"] + "\n\nHow to Apply These Terms to Your New Programs\n\n"
           "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n")
    wanted = {
        gnu: ["GPL-3.0-only"], gnu + "\nThe icons are released under the MIT License.": ["MIT", "GPL-3.0-only"],
        "Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS": ["Apache-2.0"],
        "Boost Software License - Version 1.0 - August 17th, 2003\n\n" + part["boost-grant"]: ["BSL-1.0"],
        "This software is provided 'as-is', without any express or implied warranty.\n\n" + part["zlib-grant"]: ["Zlib"],
        "Eclipse Public License - v 2.0\n\n    " + part["epl-terms"].upper(): ["EPL-2.0"], "Eclipse Public License - v 2.0": [],
        "By exercising the Licensed Rights (defined below), You accept and agree to be\nbound by the terms and conditions of this Creative Commons "
        "Attribution-ShareAlike 4.0 International Public\nLicense": ["CC-BY-SA-4.0"],
        "Creative Commons Legal Code\n\nAttribution 3.0 Unported\n\nTHE WORK (AS DEFINED BELOW) IS PROVIDED UNDER THE TERMS OF THIS CREATIVE COMMONS PUBLIC LICENSE "
        '("CCPL" OR "LICENSE").': ["CC-BY-3.0"],
        "Copyright 2020 A. Body. All rights reserved.\n" + " ".join(part[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")): ["BSD-2-Clause"],
        "Copyright 2020 A. Body. All rights reserved.": ["all-rights-reserved"],
        "It is available under the terms of our partners, " + "of their partners, " * 60 + "and the MIT License.": ["MIT"],
        "It is available under our own terms. People and MIT like it.": [],
        "a. " * 300_000 + "license": [],
    }
    got = dict(licenses.find_licenses(spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")).collect())
    assert [got[i] for i in range(len(wanted))] == list(wanted.values())


@pytest.mark.parametrize("operator", [
    quality_rules.judge_documents, similar_texts.similar_texts, mixing.mix_documents, packing.pack_documents, licenses.find_licenses,
])
def test_empty_tables_give_empty_results(documents, operator):
    assert operator(documents.where("false")).count() == 0
