"""Corpus operators on small invented rows, against brute force, exact round trips and held-out texts."""

import itertools
import math
import random
import re
import timeit
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinedex.llm import (
    backoff_scores, decontamination, jaccard_join, language_id, license_scan, main_text, mixing, quality_rules, sharding,
    toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "two words"), (904, "x" * 50_000), (905, "12 34 ***")]


def _text(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Base texts with copies, near copies and a shared passage, and odd rows; `lang` and `extra` clash with outputs."""
    rng, rows, shared = random.Random(5), [*ODD], _text("passage", 30)
    for i in range(12):
        words = _text(i).split()
        rows.append((i, " ".join(words)))
        for copy in range(5):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(len(words))] = "new"
            rows.append((100 + i * 10 + copy, " ".join(changed)))
    rows += [(300 + i, f"{_text(500 + i, 20)}\n{shared}") for i in range(10)]
    rows += [rows[10], rows[10]]  # repeated rows
    return [(i, t, "en", i % 3 or None) for i, t in rows]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(3)


def _sets(text, n):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80)])
def test_similar_groups_equal_brute_force(spark, corpus, n, percent):
    sets = {i: _sets(t, n) for i, t, *_ in corpus}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = [tuple(r) for r in jaccard_join.similar_groups(_frame(spark, corpus), n, percent).collect()]
    assert sorted(found) == sorted((i, len(sets[i]), group[i]) for i, *_ in corpus)


def test_slices_of_a_block_find_the_same_groups(spark, corpus, monkeypatch):
    whole = jaccard_join.similar_groups(_frame(spark, corpus)).collect()
    monkeypatch.setattr(jaccard_join, "SLICE_DOCUMENTS", 2)
    monkeypatch.setattr(jaccard_join, "BROADCAST_IDS", 0)
    assert sorted(jaccard_join.similar_groups(_frame(spark, corpus)).collect()) == sorted(whole)


def test_backoff_scores_equal_brute_force(spark, corpus):
    texts = [re.findall(r"[a-z0-9]+", (t or "").lower()) for _, t, *_ in corpus]
    grams = [Counter(tuple(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)) for w in texts]
    counts, total = sum(grams, Counter()), sum(map(len, texts))

    def score(words, own, i, n):
        """Score of word i after the n - 1 words before it, by what the other documents hold."""
        gram = tuple(words[i - n + 1:i + 1])
        among = counts[gram[:-1]] - own[gram[:-1]] if n > 1 else total - len(words)
        if counts[gram] > own[gram]:
            return (counts[gram] - own[gram]) / among
        return 0.4 * score(words, own, i, n - 1) if n > 1 else 0.4 / among

    expected = sorted((i, len(w), round(sum(math.log(score(w, own, k, min(3, k + 1))) for k in range(len(w))), 5))
                      for (i, *_), w, own in zip(corpus, texts, grams))
    found = backoff_scores.backoff_scores(_frame(spark, corpus)).collect()
    assert sorted((r["doc_id"], r["n_words"], round(r["log_score"], 5)) for r in found) == expected
    assert all((r["mean_log_score"] is None) == (r["n_words"] == 0) for r in found)


def test_text_statistics_equal_brute_force(spark, corpus):
    lines = "one line here\n\none line here\nother | words & more words & more words & more x"
    rows = [*corpus, (910, lines, "en", 1), (911, "a b c d e f a b c d e a b c d e", None, 1)]
    for r in quality_rules.text_statistics(_frame(spark, rows)).collect():
        text = r["text"] or ""
        words, kept = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(kept) - len(set(kept)), len(inside))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100), (3, 200), (40, 1000)]
    found = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.binomial_tail("k", "n", 0.05)).collect()
    for k, n, tail in found:
        assert tail == pytest.approx(sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)), rel=1e-6)


def test_rules_reject_marked_junk_and_spare_good_texts(spark):
    rows = [(i, _text(i, 30) if i % 4 else _text(i, 30).replace(" ", "*** "), "en", 1) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(800)], "doc_id long, quality int")
    verdicts = quality_rules.judge(quality_rules.text_statistics(_frame(spark, rows)).drop("text"), labels).collect()
    assert sum(r["kept"] for r in verdicts if r["doc_id"] % 4) > 590 and not any(r["kept"] for r in verdicts if r["doc_id"] % 4 == 0)
    few = labels.limit(20)  # too little evidence for any rule
    assert all(r["kept"] for r in quality_rules.judge(quality_rules.text_statistics(_frame(spark, rows)).drop("text"), few).collect())


def test_benchmark_items_are_found_whole_and_changed(spark, corpus):
    item = _text("item", 50)
    changed = item.upper().replace(" ", ", ").split()
    changed[25] = "other"
    rows = [*corpus, (1, f"{_text(70)} {item} {_text(71)}", "en", 1), (2, " ".join(changed), "en", 1),
            (3, " ".join(item.split()[:25]), "en", 1)]
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.benchmark_matches(_frame(spark, rows), items).collect()
    assert [(r["doc_id"], r["item_id"], r["start"]) for r in sorted(found)] == [(1, 7, 60), (2, 7, 0)]
    assert {r["doc_id"]: round(r["similarity"], 3) for r in found} == {1: 1.0, 2: round(41 / 51, 3)}


def test_benchmark_matches_equal_brute_force(spark):
    """All items share their first ten words, and one is a changed copy of another."""
    opening = _text("opening", 10)
    items = {i: f"{opening} {_text(800 + i, 20 + i)}" for i in range(12)}
    items[12] = items[11].rsplit(" ", 1)[0] + " other"
    rows = []
    for i, item in items.items():
        words = item.split()
        rows += [(10 * i, f"{_text(i, 40)} {item} {_text(i + 50, 30)}"), (10 * i + 1, " ".join(words[:-3])),
                 (10 * i + 2, " ".join(words[:15] + ["new"] + words[15:])), (10 * i + 3, f"{opening} {_text(i + 90, 30)}")]

    def shingles(text):
        words = text.split()
        return [tuple(words[k:k + 5]) for k in range(len(words) - 4)]

    def best(text, item):
        held, wanted = shingles(text), shingles(item)
        shared = [((Counter(window) & Counter(wanted)).total(), len(window)) for window in (
            held[k:k + len(wanted)] for k in range(len(held)))]
        return max(both / (size + len(wanted) - both) for both, size in shared)

    expected = {(d, i): round(best(t, item), 6) for d, t in rows for i, item in items.items() if best(t, item) >= 0.8}
    found = decontamination.benchmark_matches(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*items.items()], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 6) for r in found.collect()} == expected


def test_licenses_are_found_with_their_place(spark, corpus):
    rows = [*corpus, (1, f"{_text(1)}\nReleased under the MIT License.\n{_text(2)}", "en", 1),
            (2, "This work is licensed under the GNU General Public License, version 3.", "en", 1)]
    found = license_scan.scan(_frame(spark, rows)).collect()
    assert [tuple(r) for r in sorted(found)] == [(1, "MIT", 1.0, 60, 5), (2, "GPL-3.0", 1.0, 3, 9)]


def test_file_headers_and_versions_are_told_apart(spark):
    header = """{0}/* This {1} is free software; you can redistribute it and/or
     * modify it under the terms of the GNU {2}General Public License
     * as published by the Free Software Foundation; either version {3} of the License, or (at your option) any later version. */"""
    cases = [(header.format("", "program", "", 2), {"GPL-2.0"}), (header.format("x ", "program", "", 3), {"GPL-3.0"}),
             (header.format("", "library", "Lesser ", 2.1), {"LGPL-2.1"}), (header.format("", "library", "Lesser ", 3), {"LGPL-3.0"}),
             (header.format("", "program", "Affero ", 3), {"AGPL-3.0"}),
             ("Licensed under the GNU Lesser General Public License, version 2.1.", {"LGPL-2.1"}),
             ("Licensed under the GNU General Public License, version 9.", {"GPL"}),
             ("Licensed under the GNU General Public License.", {"GPL"}),
             ("Licensed under the Apache License, Version 2.0 (the \"License\")", {"Apache-2.0"}),
             ("Released under CC BY-NC-SA 3.0", {"CC-BY-NC-SA-3.0"}),
             ("# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy", {"MPL-2.0"}),
             ("// SPDX-License-Identifier: MIT\nint main", {"MIT"}),
             ("SPDX-License-Identifier: (gpl-2.0-or-later WITH Classpath-exception-2.0) OR Zlib", {"GPL-2.0", "Zlib"})]
    rows = [(i, text, None, 1) for i, (text, _) in enumerate(cases)]
    found = license_scan.scan(_frame(spark, rows)).collect()
    assert [{r["license"] for r in found if r["doc_id"] == i} for i in range(len(cases))] == [names for _, names in cases]
    assert [(r["first_word"], r["n_words"]) for r in found if r["license"] == "MIT"] == [(0, 4)]


def test_license_texts_are_told_apart(spark):
    opening = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
               "following conditions are met:\n")
    two = opening + ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                     "disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                     "and the following disclaimer in the documentation and/or other materials provided with the distribution.\n")
    three = two + ("3. Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or promote products "
                   "derived from this software without specific prior written permission.\n")
    cases = [(two, {"BSD-2-Clause"}), (three, {"BSD-3-Clause"}), (opening, {"BSD"}), (f"{three}{_text(3, 80)}\n{two}", {"BSD-3-Clause"}),
             ("Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/\n\nTERMS AND CONDITIONS", {"Apache-2.0"}),
             ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n Copyright", {"GPL-3.0"}),
             ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999\n Copyright", {"LGPL-2.1"}),
             ("Mozilla Public License Version 2.0\n====\n1. Definitions\n", {"MPL-2.0"})]
    found = license_scan.scan(_frame(spark, [(i, text, None, 1) for i, (text, _) in enumerate(cases)])).collect()
    assert [{r["license"] for r in found if r["doc_id"] == i} for i in range(len(cases))] == [names for _, names in cases]
    assert [(r["first_word"], r["n_words"]) for r in found if r["doc_id"] == 1] == [(0, len(re.findall(r"\w+", three)))]


def test_no_slice_of_a_source_is_hot(spark):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(1).alias("size"),
                                       F.element_at(F.array(*map(F.lit, (0.001, 0.1, 1.0))), (F.col("id") % 3 + 1).cast("int")).alias("quality"))
    waits = docs.select("quality", mixing.waiting_slice("doc_id").alias("slice"))
    assert waits.groupBy("quality", "slice").count().agg(F.max("count")).first()[0] < 200_000 / 3 * 0.004


def test_main_text_keeps_the_article():
    page = """<html><head><title>T</title><script>if (a < b) { "</p>" }</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies on this site to make it better for everybody who visits.</div>
    <article><h1>A &amp; B</h1><p>First <b>bold</b>\n text.<p>Second.<div class=ad>Buy now</div><p>Third</article>
    <section class="comments"><p>I liked this article very much, thank you for writing it down.</p></section>
    <footer>&copy; Example</footer>"""
    assert main_text.main_text(page) == "A & B\nFirst bold text.\nSecond.\nThird"
    soup = "<div><a href=1>One</a></div>" * 5 + "<div>Short start</div><div>" + "long text " * 20 + "</div>" + "<div><a href=1>More</a></div>" * 5
    assert main_text.main_text(soup) == "Short start\n" + ("long text " * 20).strip()
    assert [main_text.main_text(p) for p in (None, "", "<p></p>", "<b")] == ["", "", "", ""]


def test_main_text_finds_an_enclosed_article():
    text = "The article has a few words."
    assert main_text.main_text(f"<html><head><title>T</title><meta charset=utf-8><body><p>{text}</p></body></html>") == text
    assert main_text.main_text(f"<head><title>T</title><p>{text}") == text
    for inner in (f"<main><p>{text}</p></main>", f"<article><p>{text}</p></article>",
                  f"<main><div class=has-sidebar><div class=sidebar-wrap><article><p>{text}</article></div></div></main>"):
        for outer in ('<div class="content-sidebar-wrap">', "<form action=/>"):
            page = f"<body><div class=menu>Menu</div>{outer}{inner}<div class=sidebar><p>Some more</p></div>"
            assert main_text.main_text(page) == text
    # Comments and teasers in article elements of their own are not the article.
    other = "<article><p>Another text that is quite a bit longer than the article is.</p></article>"
    assert main_text.main_text(f"<main><article>{text}</article><div class=comments>{other}</div></main>") == text
    assert main_text.main_text(f"<main>{text}</main><div class=sidebar>{other}</div>") == text
    assert main_text.main_text(f"<div>{text * 9}</div><div class=sidebar>{other}</div>") == text * 9


def test_main_text_drops_no_part_of_the_article():
    text = "Plain text of an article that goes on for a good while, well over eighty characters in a single line."
    page = (f'<article><h2 id="related-work">Related work</h2><p class=search-tips>{text}</p><section id="search-algorithms"><p>{text}</p>'
            f'</section><section id=search><p>Find it.</p></section><div class="related-posts">More</div><div id=comments>Me too</div></article>')
    assert main_text.main_text(page) == f"Related work\n{text}\n{text}\nFind it."
    assert main_text.main_text(f"<p title=Don't>{text}</p><p>Two</p><p id='x'>Three</p>") == f"{text}\nTwo\nThree"
    links = "<ul>" + "<li><a href=/>Link</a></li>" * 5 + "</ul>"
    page = f"<body><div><p>{text}</p>{links}<p>The end.</p></div><div>{links}<p>Imprint</p></div>"
    assert main_text.main_text(page) == "\n".join([text, *["Link"] * 5, "The end."])
    assert main_text.main_text(f'<p title="open>{text}</p><p>Two') == f"{text}\nTwo"


def test_main_text_takes_linear_time():
    for part in ("<b>", '<a b="x', "<a b='", "</i><b>", "<!--", "<", "<div>x</p>", "<a ", "<head><body>"):
        short, long = (min(timeit.repeat(lambda: main_text.main_text(part * size), number=1, repeat=3)) for size in (20_000, 80_000))
        assert long < 10 * short + 0.2, part


def test_main_text_keeps_links_of_the_article():
    links = "".join(f"<li><a href=/{i}>Source {i}</a>" for i in range(5))
    page = f"""<div><a href=/>Home</a></div><article><h1><a href=/a>Title</a></h1><p>Text.</p><ul>{links}</ul><p>More text.</p>
    <p><a href=/b>Closing link</a></p></article><div><a href=/c>Next</a></div>"""
    sources = "\n".join(f"Source {i}" for i in range(5))
    expected = f"Title\nText.\n{sources}\nMore text.\nClosing link"
    assert main_text.main_text(page) == expected
    assert main_text.main_text(f"<main><div><a href=/>Home</a></div>{page}</main>") == expected


def test_language_models_are_distributions_and_tell_languages_apart(spark):
    rng = random.Random(3)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, make("abcde" if i % 2 else "cdefg"), "x" if i % 2 else "y", 1) for i in range(120)]
    models = language_id.train(_frame(spark, rows[:80]))
    first = [language_id.cross_entropies(models, [c])[0][0] for c in "abcdefg"]
    assert np.isfinite(first).all()
    scored = language_id.identify(_frame(spark, [*rows[80:], *((i, t, None, 1) for i, t in ODD)]), models)
    found = {r["doc_id"]: r for r in language_id.accept(scored).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _ in rows[80:])
    assert [found[i]["lang_pred"] == "und" for i, _ in ODD] == [True, True, True, False, False, True]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_texts_in_no_learned_language_are_rejected(spark):
    rng = random.Random(4)
    make = lambda letters, words: " ".join("".join(rng.choices(letters, k=5)) for _ in range(words))
    clean = [(i, make("abcde" if i % 2 else "cdefg", 10 + i % 60), "x" if i % 2 else "y", 1) for i in range(600)]
    models = language_id.train(_frame(spark, clean[:200]))
    # Made-up garbage: letters of no learned language, some of it labelled as one, some longer than all labelled texts.
    strange = [(1000 + i, make("pqrstuvwz", 20 + i), "x" if i % 2 else None, 1) for i in range(40)]
    strange += [(2000, make("pqrstuvwz", 3000), None, 1)]
    mixed = [(3000, f"{make('abcde', 55)} {make('pqrst', 2)}", None, 1), (3001, make("abcde", 3000), None, 1)]
    scored = language_id.identify(_frame(spark, clean + strange + mixed), models)
    accepted = {r["doc_id"] for r in language_id.accept(scored).where("accepted").collect()}
    assert accepted == {i for i, *_ in clean + mixed}


def test_toxicity_generalises_to_misspellings():
    clean = [_text(i, 40) for i in range(300)]
    insults = ["zorgnak", "zorgnaks", "plurvix"]  # made-up insults
    toxic = [f"{_text(1000 + i, 20)} {insults[i % 3]} {_text(2000 + i, 20)}" for i in range(300)]
    model = toxicity.fit(clean + toxic, np.array([0] * 300 + [1] * 300))
    scores = toxicity.scores(model, [_text(5000, 40), f"{_text(5001, 20)} zorgnaak {_text(5002, 20)}", None, "", "12"])
    assert scores[0] < 0.5 < scores[1] and (scores[2:] <= scores[0]).all()


def test_slots_balance_and_move_little(spark, corpus):
    sizes = {slot: (slot * 7919) % 1000 for slot in range(512)}
    mapping = sharding.new_map(sizes, 8)
    loads = Counter()
    for slot, shard in mapping.items():
        loads[shard] += sizes[slot]
    assert max(loads.values()) - min(loads.values()) <= 0.01 * sum(sizes.values()) / 8
    grown = sharding.rebalanced(mapping, sizes, 9)
    moved = sum(sizes[s] for s in sizes if grown[s] != mapping[s])
    assert moved <= 1.1 * sum(sizes.values()) / 9 and set(grown.values()) == set(range(9))
    from cinedex.session import new_workspace
    docs = _frame(spark, corpus)
    slot_map = sharding.save_map(spark, sharding.new_map(sharding.slot_bytes(docs, "doc_id", sharding.text_size()), 4), 1,
                                 new_workspace(spark, "test-slots"))
    rows = sharding.shard_positions(sharding.assign_shards(docs, slot_map, "doc_id"), ["doc_id"]).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(i for i, *_ in corpus)
    for shard in {r["shard"] for r in rows}:
        own = sorted(r["position"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 1000), ("c", 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # By weight, a would get 616 and b 246; a stops at 30, c at 0, and b at 300; the last source takes the rest.
    assert found == {"a": 30.0, "b": 300.0, "c": 0.0, None: 780.0}


def test_empty_texts_have_the_smallest_quality(spark):
    texts = spark.createDataFrame([("",), (None,), ("word",), ("1234",)], "text string")
    assert [r["q"] for r in texts.select(mixing.text_quality().alias("q")).collect()] == [0.1, 0.1, 1.0, 0.1]


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, 50 + i % 90, 1.0 if i % 2 else 0.5) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    found = mixing.mix(docs).collect()
    taken = Counter()
    for r in found:
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    assert all(abs(taken[r["source"]] - r["target"]) <= 140 for r in found)
    assert sorted(map(str, mixing.mix(docs.repartition(5)).collect())) == sorted(map(str, found))
    for source in ("a", "b"):  # complete epochs come first
        assert len({r["copies"] for r in found if r["source"] == source}) <= 2


def test_empty_tables_give_empty_results(spark):
    empty = _frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert jaccard_join.similar_groups(empty).count() == 0
    assert backoff_scores.backoff_scores(empty).count() == 0
    assert decontamination.benchmark_matches(empty, items).count() == 0
    assert license_scan.scan(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judge(quality_rules.text_statistics(empty), labels).count() == 0
    mixed = mixing.mix(empty.select("doc_id", F.lit("s").alias("source"), F.lit(1).alias("size"), F.lit(1.0).alias("quality")))
    assert mixed.count() == 0


def test_missing_labels_give_a_result_for_every_text(spark):
    docs = _frame(spark, [(i, t, None, 1) for i, t in [(1, _text(1)), (2, "one two"), *ODD]])
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, toxic int")
    for rows in ([], [(1, 0), (2, 0)], [(1, 1)], [(1, 1), (2, 0)], [(7, None)]):
        found = toxicity.score(docs, toxicity.train(docs, labels(rows))).collect()
        assert len(found) == 2 + len(ODD) and all(0 <= r["score"] <= 1 for r in found)
    for part in (docs, docs.limit(0)):
        found = language_id.identify(docs, language_id.train(part)).collect()
        assert len(found) == 2 + len(ODD) and {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)}
    models = language_id.train(docs)
    assert language_id.accept(language_id.identify(docs, models)).where("accepted").isEmpty()


def test_toxicity_tells_words_of_harmless_parts_apart():
    rng = random.Random(9)
    parts = ["bra", "dol", "fen", "gim", "kur", "lat", "mos", "nip"]
    words = ["".join(p) for p in itertools.permutations(parts, 3)]
    rng.shuffle(words)
    bad, good = words[:4], words[4:]
    texts = [(rng.choices(good, k=30), 0) for _ in range(600)] + [(rng.choices(good, k=29) + [rng.choice(bad)], 1) for _ in range(300)]
    model = toxicity.fit([" ".join(t) for t, _ in texts[::2]], np.array([y for _, y in texts[::2]]))
    scores = toxicity.scores(model, [" ".join(t) for t, _ in texts[1::2]])
    toxic = np.array([y for _, y in texts[1::2]]) == 1
    assert (scores[toxic] >= 0.7).mean() > 0.9 and (scores[~toxic] < 0.7).mean() > 0.98
