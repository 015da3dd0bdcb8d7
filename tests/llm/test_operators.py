"""Every corpus operator against a plain-Python version, on rows made up for the tests.

The rows hold missing, empty and blank texts, equal and nearly equal ones, a long text,
missing and repeated ids, and columns whose names the operators use themselves.
"""

import hashlib
import random

import brute
import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import (components, decontamination, exact_dedup, language_model, licences, line_dedup, mixing,
                           near_dedup, passages, quality, toxicity)
from panelcast.llm.words import chunks, split_lines, split_words

SCHEMA = "doc_id long, text string, source string, spans int, copy int, score double, lines int, size int"


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeo") for _ in range(rng.randint(1, 7)))
    story = [word() for _ in range(90)]
    lines = [" ".join(word() for _ in range(9)) for _ in range(4)]
    texts = [None, "", "  \n\t ", "one", "One", " ".join(story), " ".join(story), " ".join(story[:44] + ["NEW"] + story[45:])]
    texts += ["\n".join(lines), "\n".join([lines[0], lines[1].replace(" ", " extra ", 1), "\n", lines[3]]), "end\n", "\n"]
    texts += [" ".join([word() for _ in range(20)] + story[30:50] + [word() for _ in range(300)]), "é Ünï " * 20]
    texts += [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(20)]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 5}", 1, 2, 0.5, 3, 4) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def test_words_and_lines(texts):
    column = pa.array(list(texts.values()))
    for row, part in chunks(column):
        words, (by_line, first) = split_words(part), split_lines(part)
        for i, text in enumerate(part.to_pylist()):
            assert words.counts[i] == len(text.split())
            assert by_line.counts[first[i]:first[i + 1]].tolist() == [len(x.split()) for x in text.split("\n")]


def test_exact_dedup_knows_its_index_and_groups_the_rest(docs, texts, nothing):
    whole = exact_dedup.exact_dedup(docs, exact_dedup.build_digest_index(docs, 3), 3).collect()
    part = exact_dedup.exact_dedup(docs, exact_dedup.build_digest_index(docs.filter("doc_id = 5"), 3), 3).collect()
    for r in whole:
        same = [i for i, t in texts.items() if (t or "") == (texts[r.doc_id] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert bytes(r.digest) == hashlib.sha256((texts[r.doc_id] or "").encode()).digest()
    assert {r.doc_id for r in part if r.known} == {5, 6} and {r.keep_id for r in part if r.known} == {5}
    assert {r.doc_id for r in part if r.kept} == {r.doc_id for r in whole if r.kept} - {6} | {5}
    assert exact_dedup.exact_dedup(nothing, exact_dedup.build_digest_index(nothing, 1), 1).count() == 0


def test_exact_dedup_keeps_one_of_identical_rows(docs):
    twice = docs.filter("doc_id = 3").union(docs.filter("doc_id = 3"))
    found = exact_dedup.exact_dedup(twice, exact_dedup.build_digest_index(twice, 1), 1).collect()
    assert sorted(r.kept for r in found) == [False, True]


def test_perfect_hash_gives_every_digest_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 1 << 62, (5000, 4)).astype(np.uint64)
    sizes, bits, slots = exact_dedup.perfect_hash(digests)
    assert sorted(slots) == list(range(5000)) and bits.sum() == 5000
    assert (exact_dedup.find_slots(digests, sizes, bits) == slots).all()


def test_lines(docs, texts, nothing):
    out = line_dedup.remove_repeated_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == brute.without_repeated_lines(texts)
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_passages(docs, texts, nothing):
    found = {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in passages.remove_passages(docs).collect()}
    assert found == brute.repeated_passages(texts)
    assert passages.remove_passages(nothing).count() == 0


def test_a_copy_does_not_hide_another_text_of_its_id(spark):
    copied, own = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    table = spark.createDataFrame([(1, copied), (5, copied), (5, own), (7, own + " end")], "doc_id long, text string")
    kept = sorted((r.doc_id, r.kept) for r in passages.remove_passages(table).collect())
    assert kept == [(1, copied), (5, ""), (5, own), (7, "end")]
    assert {r.doc_id: r.class_id for r in near_dedup.duplicate_classes(table).collect()} == {1: 1, 5: 1, 7: 1}


def test_contamination(spark, docs, texts, nothing):
    items = {1: " ".join(texts[5].split()[10:40]), 2: "One", 3: None, 4: "", 5: " ".join(texts[12].split()[100:107])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, len(r["items"]), hashlib.sha256(",".join(r["items"]).encode()).hexdigest(), r.contaminated)
             for r in decontamination.contamination(docs, benchmark).collect()}
    assert found == brute.contamination(texts, items)
    assert decontamination.contamination(nothing, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.filter("false")).filter("contaminated").count() == 0


def test_near_duplicates(docs, nothing):
    classes = {r.doc_id: r.class_id for r in near_dedup.duplicate_classes(docs).collect()}
    assert {i: c for i, c in classes.items() if i != c} == {1: 0, 4: 3, 6: 5, 7: 5}
    assert near_dedup.duplicate_classes(nothing).count() == 0


def test_near_duplicates_in_a_group_of_variants(spark):
    """Copies of one made-up text with up to 20 changed words each: many alike, only some similar enough."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    texts = {}
    for i in range(150):
        words = list(base)
        for _ in range(rng.randint(1, 20)):
            words[rng.randrange(200)] = rng.choice("abc")
        texts[i] = " ".join(words)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_dedup.duplicate_classes(table).collect()}
    assert classes == brute.near_classes(texts)
    assert 5 < len(set(classes.values())) < 145


def test_dart_signatures_estimate_weighted_similarity():
    a, b = np.arange(300, dtype=np.uint64) ** 5, np.arange(100, 400, dtype=np.uint64) ** 5
    signs = near_dedup.dart_signatures(np.concatenate([a, b]), np.repeat([0, 1], 300), 2, 2000)
    assert (signs[0] == signs[1]).mean() == pytest.approx(0.5, abs=0.05)


def test_chains_form_one_class(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(30, 31)], "a long, b long")
    assert {r.id: r.class_id for r in components.linked_classes(links).collect()} == {i: 1 for i in range(1, 21)} | {30: 30, 31: 30}


def test_mix_comes_near_its_targets(spark, docs, nothing):
    rng = random.Random(5)
    many = spark.createDataFrame([(i, "w " * rng.randint(1, 80), "abc"[i % 3]) for i in range(6000)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(many).collect()
    total = sum(r.size for r in rows)
    for source, weight in zip("abc", (5, 2, 1)):
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(total * weight / 8)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=5)
    assert all(r.taken <= 3 * r.size for r in mixing.mix_sources(docs).collect())
    assert mixing.mix_sources(nothing).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 90)], "source string, size long")
    assert {r.source: r.target for r in mixing.source_targets(sizes).collect()} == {"a": 30.0, "b": 800.0, None: 270.0}


def test_licences(spark, nothing):
    rows = [(1, "Intro.\nReleased under the MIT License."), (2, None), (3, "You might like the MIT licence."),
            (4, "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License."
                " You may obtain a copy of the License at\n example")]
    found = {r.doc_id: r.licences for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: [], 3: [], 4: ["Apache-2.0"]}
    assert licences.scan_licences(nothing).count() == 0


MIT = """MIT License

Copyright (c) 2020 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = """Copyright (c) 2020, Some Body
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
GPL3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_licences_in_wrapped_notices(spark):
    notices = {"MIT": MIT, "BSD-2-Clause": BSD, "BSD-3-Clause": BSD + BSD_NAMES, "GPL-2.0-or-later": GPL2, "GPL-3.0-or-later": GPL3}
    forms = [lambda t: t, lambda t: t.replace("\n", "\r\n"), lambda t: "# " + t.replace("\n", "\n# ") + "\nimport os\n",
             lambda t: "/*\n * " + t.replace("\n", "\n * ") + "\n */\nint x;", lambda t: "dnl " + t.replace("\n", "\ndnl "),
             lambda t: "A heading\n" + t.replace("\n\n", "\t").replace("\n", " ").replace("\t", "\n\n")]
    rows = [(name, form(text)) for name, text in notices.items() for form in forms]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(rows)}


def test_classifiers_learn_from_made_up_labels(spark, nothing):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeiounrst") for _ in range(6))
    rows = []
    for i in range(400):
        words = [word() for _ in range(40)]
        toxic, good = i % 4 == 0, i % 3 > 0
        words[7:7] = ["bl0rgface"] * toxic
        rows.append((i, " ".join(w if good else w.upper() + "!!" for w in words), int(good), int(toxic)))
    table = spark.createDataFrame(rows + [(400, None, 1, 0), (401, "", 1, 0)], "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic").filter("doc_id < 300")
    test = {r[0]: r for r in rows if r[0] >= 300}
    good = quality.add_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert all((r.score >= quality.CUT) == bool(test[r.doc_id][2]) for r in good if r.doc_id in test)
    toxic = toxicity.add_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert all((r.score >= 0.5) == bool(test[r.doc_id][3]) for r in toxic if r.doc_id in test)
    assert all(0 <= r.score <= 1 for r in good + toxic) and len(toxic) == 402
    assert quality.fit_quality(nothing, labels).score(pa.array(["x"]))[0] == pytest.approx(quality.CUT)
    assert toxicity.fit_toxicity(nothing, labels).score(pa.array(["x"]))[0] < 0.5


def test_quality_learns_from_every_pair(spark):
    """The fitted weights minimise the loss over all pairs of good and bad documents, which are counted one by one here."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["calm", "word", "LOUD", "x!!"][:2 + 2 * (rng.random() < 0.3 + 0.4 * (i % 3 == 0))]) for _ in range(20)), int(i % 3 > 0))
            for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    weights = quality.fit_quality(table, table).weights
    x, good = quality.text_features(pa.array([r[1] for r in rows])), np.array([r[2] == 1 for r in rows])
    diff = (x[good][:, None] - x[~good][None]).reshape(-1, x.shape[1])
    slope = diff.T @ (1 / (1 + np.exp(-diff @ weights)) - 1) / len(diff) + 1e-3 * weights
    assert np.abs(slope).max() < 1e-3


def test_language_model_baseline_is_exact(docs, texts, nothing):
    rows = language_model.score_texts(docs, *language_model.fit_language_model(docs)).collect()
    counts = {}
    tokens = {i: [*(t or "").translate(brute.LOWER).split(), None] for i, t in texts.items()}
    for w in (w for t in tokens.values() for w in t):
        counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in rows:
        want = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]),) * 2 + (total,)
        assert r.base_score == pytest.approx(want) and r.score < 0
    assert language_model.score_texts(docs, *language_model.fit_language_model(nothing)).count() == len(texts)


def test_language_model_scores_do_not_depend_on_slices(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=2000)) + f" only{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).cache()
    score = lambda: {r.doc_id: r for r in language_model.score_texts(docs, *language_model.fit_language_model(docs.filter("doc_id > 9"))).collect()}
    whole = score()
    monkeypatch.setattr(language_model, "FILTER_BYTES", 1 << 18)
    monkeypatch.setattr(language_model, "FREQUENT", 1000)
    sliced = score()
    assert len(sliced) == len(rows)
    for i, r in whole.items():
        assert (sliced[i].n_tokens, sliced[i].n_known) == (r.n_tokens, r.n_known) == (2002, 2001 + (i > 9))
        assert (sliced[i].score, sliced[i].base_score) == pytest.approx((r.score, r.base_score))


def test_language_model_reads_the_texts_once(docs, monkeypatch):
    """Scoring writes the same tables whether the filter has one slice or many."""
    names, write = [], language_model.written
    monkeypatch.setattr(language_model, "written", lambda df, name: names.append(name) or write(df, name))
    model = language_model.fit_language_model(docs)
    names.clear()
    language_model.score_texts(docs, *model)
    whole = names.copy()
    names.clear()
    monkeypatch.setattr(language_model, "FILTER_BYTES", 1)
    model[0].sizes = model[0].sizes.repeat(5)
    language_model.score_texts(docs, *model)
    assert names == whole and len(names) == 1


APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""


def test_reserved_rights_beside_a_licence(spark):
    """The notices name made-up owners."""
    texts = {"apache": ("# Copyright 2019 Example. All rights reserved.\n#\n# " + APACHE_HEADER.replace("\n", "\n# "), ["Apache-2.0"]),
             "mit": ("MIT License\n\nCopyright (c) 2019 Example. All rights reserved.\n\nReleased under the MIT License.", ["MIT"]),
             "line": ("All rights reserved.\n" + APACHE_HEADER, ["Apache-2.0"]), "alone": ("A story.\nAll rights reserved.", ["Proprietary"]),
             "footer": ("News of the day.\n© 2019 Example Media. All rights reserved.", []),
             "readme": ("## License\n\nLicensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
             "spdx": ("// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;", ["LGPL-2.1-or-later"]),
             "gpl": ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", ["GPL-3.0-only"]),
             "agpl": ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as\n"
                      "published by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version.", ["AGPL-3.0-or-later"]),
             "mpl": ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not", ["MPL-2.0"]),
             "isc": ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
                     "copyright notice and this permission notice appear in all copies.\n", ["ISC"])}
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts.values())], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert {name: found[i] for i, name in enumerate(texts)} == {name: want for name, (_, want) in texts.items()}


@pytest.mark.parametrize("large", [1, 3])
def test_mix_with_single_large_documents(spark, large):
    """Few long documents among many short ones: each source still comes near its target."""
    rows = [(i, "a " * (50_000 if i < large else 200), "x") for i in range(300 + large)] + [(1000 + i, "b " * (i % 700), "y") for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = mixing.mix_sources(table).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    for r in found:
        assert abs(r["sum(taken)"] - r["max(target)"]) <= 200


def test_mix_of_a_whole_corpus(spark, sf_mid):
    for r in mixing.source_mix(spark, sf_mid).groupBy("source").agg({"taken": "sum", "target": "max"}).collect():
        assert r["sum(taken)"] == pytest.approx(r["max(target)"], rel=1e-3, abs=5)
