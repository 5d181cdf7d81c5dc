"""Repetition, toxicity, near-duplicates, benchmark overlap and licences against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import decontamination, licenses, near_duplicates, repetition, toxicity


def _repeats(text, k=5):
    words = repetition.FIND_WORDS(text)
    grams = lambda n: [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    often = {gram for gram, n in Counter(grams(k)).items() if n > 1}
    covered = {i + j for i, gram in enumerate(grams(k)) if gram in often for j in range(k)}
    longest = max((n for n in range(k, len(words)) if max(Counter(grams(n)).values()) > 1), default=0)
    return len(covered), longest


def test_repetition_equals_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab" if k % 2 else "abcdef", k=rng.randint(0, 60))) for k in range(200)] + ["", "a " * 60]
    found = repetition.measure_texts(texts)
    assert list(zip(found["n_repeat_words"], found["longest_repeat"], strict=True)) == [_repeats(text) for text in texts]
    prose = " ".join(f"w{k}" for k in range(50))
    rows = [(1, prose, "x"), (2, "same five words in here " * 9, "x"), (None, None, None), (4, prose + " ### $$$ %%% &&&" * 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repetition string")
    assert [tuple(r) for r in repetition.keep_good_texts(docs).collect()] == [rows[0]]


def test_one_long_repeat_rejects_a_long_text(spark):
    words = lambda first, n: [f"w{k}" for k in range(first, first + n)]
    text = lambda size: " ".join([*words(0, 400), *words(100, size), *words(1000, 400)])
    docs = spark.createDataFrame([(size, text(size)) for size in (0, 30, 31, 60)], "doc_id long, text string")
    found = repetition.add_repetition(docs).select("doc_id", repetition.base_failed(F.col("repetition")).alias("base"), repetition.is_kept(F.col("repetition")).alias("kept"))
    # The base rule allows a fifth of repeated words, which even 60 of 860 words said twice stay under.
    assert {r.doc_id: (r.base, r.kept) for r in found.collect()} == {0: (False, True), 30: (False, True), 31: (False, False), 60: (False, False)}


def test_word_counts_symbols_and_repeated_lines(spark):
    # Made-up text with wide characters, markup symbols, blank lines and separators inside words.
    text = "Ein Wörtchen\n\n  \n#*$ ein\nEin Wörtchen\n \x1ca\x0bb|\n漢字 <x>\nEin Wörtchen"
    found = repetition.add_repetition(spark.createDataFrame([(text,)], "text string")).first().repetition
    words = [word for word in re.split("[ \t-\r]+", text) if word]
    assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
    assert (found.n_symbols, found.n_dup_lines) == (6, 2)


def _sentences(rng, n, insult):
    syllables = ["ka", "lo", "mi", "ter", "sun", "bel", "or", "ne"]
    text = lambda: ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(30)]
    return [" ".join(text() + ([insult(rng)] if insult else [])) for _ in range(n)]


def test_toxicity_tolerates_gaps(spark):
    rng = random.Random(2)
    # Made-up labelled texts; the insults are mild.
    toxic, clean = _sentences(rng, 60, lambda r: r.choice(["idiot", "idiots", "moron"])), _sentences(rng, 120, None)
    rows = [(k, text, int(k < 60)) for k, text in enumerate(toxic + clean)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on_labels(labelled.drop("toxic"), labelled.drop("text").unionByName(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int")))
    new = [*_sentences(rng, 30, None), "", None, *_sentences(rng, 30, lambda r: r.choice(["i*d*i*o*t", "IDIOT!!", "m.o.r.o.n", "i d i o t"]))]
    docs = spark.createDataFrame([(k, text, "own") for k, text in enumerate(new)], "doc_id long, text string, score string").coalesce(1)
    kept = {r.doc_id for r in toxicity.drop_toxic_texts(docs, model).collect()}
    assert len(kept & set(range(30))) >= 28 and {30, 31} <= kept and len(kept - set(range(32))) <= 3
    untrained = toxicity.train_on_labels(labelled.drop("toxic"), labelled.drop("text").limit(0))
    assert toxicity.drop_toxic_texts(docs, untrained).count() == len(new)


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, words, percent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 500)
    rng = random.Random(words)
    texts = ["", None, "one", "One", "two words"]
    for _ in range(25):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(3, 120))]
        texts += [" ".join(w if rng.random() > rate else "new" for w in base) for rate in (0, 0, 0.01, 0.02, 0.03, 0.05)]
    rows = [(k, text) for k, text in enumerate(texts)] + [(7, texts[7]), (None, texts[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets, group = [shingles(text) for text in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    signed, found = near_duplicates.near_duplicates(docs, words, percent)
    component = {r.doc_id: r.component_id for r in signed.join(found.select("text_key", "component_id"), "text_key").collect() if r.doc_id is not None}
    assert component == {k: g for k, g in enumerate(group) if sets[k]}
    kept = near_duplicates.keep_one_of_each(docs, words, percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for k, g in enumerate(group)})
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_leftover_texts_link_across_parts(spark):
    text = lambda start: " ".join(f"w{k}" for k in range(start, start + 40))
    # Texts 0 to 3 form a chain in which only neighbours are alike; 9 is apart.
    texts = spark.createDataFrame([(k, text(3 * k)) for k in (0, 1, 2, 3, 9)], "node long, text string")
    members = spark.createDataFrame([(5, k, k, k > 0, parts) for parts in (1, 3) for k in (0, 1, 2, 3, 9)], "bucket long, node long, component long, outside boolean, parts long")
    for parts in (1, 3):
        links = near_duplicates._links_outside(members.where(f"parts = {parts}"), texts, 3, 80).collect()
        assert {tuple(sorted(link)) for link in links} == {(0, 1), (1, 2), (2, 3)}


def test_benchmark_overlap(spark):
    item = "The quick brown fox, jumps over one lazy dog near Été banks today"
    items = spark.createDataFrame([("i2", item), ("i1", "short item"), (None, "nobody knows"), ("i3", None), ("i4", "..."), ("i2", item)], "item_id string, text string")
    texts = [f"Before. {item.upper().replace('ÉTÉ', 'Été')}! after", "quick brown fox jumps over one lazy dog near", "a SHORT--item", None, "", "?short item", "nobody knows", item[4:]]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate([*texts, texts[0]])], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.document_overlap(docs, items).collect()}
    assert found == {
        0: (15, 13, ["i2"]), 1: (9, 0, []), 2: (3, 2, ["i1"]), 3: (0, 0, []), 4: (0, 0, []), 5: (2, 2, ["i1"]), 6: (2, 2, []), 7: (12, 12, ["i2"]), 8: (15, 13, ["i2"])
    }
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {1, 3, 4}


def test_benchmark_overlap_equals_brute_force(spark):
    rng, window, near = random.Random(8), 6, 2
    words = lambda n: [f"w{int(rng.paretovariate(0.7))}" for _ in range(n)]
    items = [words(rng.choice([1, 4, 6, 12, 25])) for _ in range(40)]

    def edited(passage):
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randrange(len(passage) + 1)
            passage = passage[:at] + rng.choice([["added"], [], ["other"]]) + passage[at + rng.randint(0, 1) :]
        return passage

    texts = [words(rng.randint(0, 30)) + edited(rng.choice(items)) + words(rng.randint(0, 30)) for _ in range(150)] + [[], words(3000)]
    counts = Counter(word for text in texts for word in text)
    expected = []
    for text in texts:
        hit, whole, roughly = set(), set(), set()
        for number, item in enumerate(items):
            width = min(window, len(item))
            for k in range(len(item) - width + 1):
                part = item[k : k + width]
                rarest = sorted(range(width), key=lambda j: (counts[part[j]], j))[:2]
                for start in range(-width, len(text) + 1):
                    at = lambda j: text[j] if 0 <= j < len(text) else None
                    equal = [at(start + j) == part[j] for j in range(width)]
                    close = [any(at(start + j + off) == part[j] for off in range(-near, near + 1)) for j in range(width)]
                    if all(equal):
                        hit.update(range(start, start + width))
                        whole.add(f"i{number}")
                    elif equal[rarest[0]] and all(close[j] for j in rarest) and sum(close) >= width - near:
                        roughly.add(f"i{number}")
        expected.append((len(text), len(hit), sorted(whole), sorted(roughly - whole)))
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(f"i{k}", " ".join(item)) for k, item in enumerate(items)], "item_id string, text string")
    found = decontamination.document_overlap(docs, benchmark, window, near).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.item_ids, r.near_ids) for r in found] == expected
    assert sum(bool(near_ids) for *_, near_ids in expected) > 10
    kept = decontamination.drop_contaminated(docs.withColumn("text_key", docs.doc_id), benchmark, window)
    assert sorted(r.doc_id for r in kept.collect()) == [k for k, row in enumerate(expected) if not row[1]]
    for empty in (docs.limit(0), benchmark.limit(0)):
        left = docs if empty.columns != docs.columns else empty
        found = decontamination.document_overlap(left, benchmark if left is empty else empty, window, near)
        assert found.where("n_hit > 0").count() == 0 and found.count() == left.count()


@pytest.mark.parametrize(("syllables", "insult"), [("ка ло ми тер сун бел ор не", "дурак"), ("κα λο μι τερ σουν βελ ορ νε", "βλακας")])
def test_toxicity_reads_other_alphabets(syllables, insult):
    rng = random.Random(3)
    # Made-up words; the insults are mild.
    text = lambda *more: " ".join([*("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(30)), *more])
    folded = lambda text: {toxicity.fold(word) for word in toxicity.words_of(text)} - {""}
    model = toxicity.train([folded(text(insult)) for _ in range(60)], [folded(text()) for _ in range(120)])
    toxic = lambda text: model.score(max(model.margins(sorted(folded(text))))) >= 0.5
    assert sum(toxic(text(".".join(insult))) for _ in range(30)) >= 27
    assert sum(toxic(text()) for _ in range(30)) <= 3


def test_license_families(spark):
    text = "Prose.\nReleased under the MIT License.\nThis document is licensed under the Apache License, Version 2.0.\nAll permission lies with the town council of the harbour."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = licenses.license_notices(docs, licenses.train_license_model(spark)).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in found) == [(1, 2, "MIT"), (1, 3, "Apache-2.0"), (1, 4, "unknown")]


def test_licences_in_other_words(spark):
    # Made-up sentences; none of them is among the known notices.
    families = {
        "Licensed under the GNU Affero General Public License, version 3.": "AGPL",
        "You may share this program under the terms of the GNU Affero General Public License.": "AGPL",
        "Licensed under the GNU General Public License, version 2.": "GPL",
        "This library is licensed under the GNU Lesser General Public License.": "LGPL",
        "The files here are licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This code is released under the terms of the MIT License.": "MIT",
        "The text is licensed under a Creative Commons Attribution-ShareAlike 4.0 License.": "CC-BY-SA",
        "Licensed under the rules of the harbour council.": "unknown",
    }
    docs = spark.createDataFrame(list(enumerate(families)), "doc_id long, text string")
    found = licenses.license_notices(docs, licenses.train_license_model(spark)).collect()
    assert {r.paragraph: r.family for r in found} == families


def test_every_statement_of_rights_gives_a_row(spark):
    # Made-up statements, one a line.
    families = {
        "All rights reserved.": "proprietary",
        "Copyright 2020 Example Corp. All rights reserved.": "proprietary",
        "Tous droits réservés.": "proprietary",
        "This document is proprietary and confidential.": "proprietary",
        "CC BY 4.0": "CC-BY",
        "CC BY-SA 4.0": "CC-BY-SA",
        "CC BY-NC-ND 4.0": "CC-BY-NC-ND",
        "Creative Commons Attribution 4.0": "CC-BY",
        "CC0 1.0 Universal": "public domain",
        "SPDX-License-Identifier: MIT": "MIT",
        "(c) 2021 Example Corp": "unknown",
        "© 2021 Example Corp": "unknown",
        "Some rights reserved.": "unknown",
    }
    docs = spark.createDataFrame([*enumerate(families), (99, "The harbour lies in the fog.")], "doc_id long, text string")
    found = licenses.license_notices(docs, licenses.train_license_model(spark)).collect()
    assert {r.paragraph: r.family for r in found} == families


def test_a_wrapped_notice_is_one_paragraph(spark):
    # Made-up texts: wrapped notices, two of them in source comments, and a list of licences.
    wrapped = [
        ("Fog.\nThis work is licensed under a Creative Commons Attribution-\nShareAlike 4.0 International License.\nMore fog.", [(2, "CC-BY-SA")]),
        ("# Licensed under the Apache\n# License, Version 2.0 (the \"License\"); you may not use this file except\n# in compliance with the License.\n#\n# Fog", [(1, "Apache-2.0")]),
        (" * This Source Code Form is subject to the terms of the Mozilla\n * Public License, v.\n * 2.0.", [(1, "MPL-2.0")]),
        ("Fog.\n\nAll rights\nreserved.", [(3, "proprietary")]),
        ("CC BY 4.0\nCC BY-SA 4.0\nReleased under the MIT License", [(1, "CC-BY"), (2, "CC-BY-SA"), (3, "MIT")]),
    ]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(wrapped)], "doc_id long, text string")
    found = licenses.license_notices(docs, licenses.train_license_model(spark)).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in found) == [(k, *row) for k, (_, rows) in enumerate(wrapped) for row in rows]
