"""Corpus operators against brute force on small texts, with null, empty, repeated and long rows.

All texts, personal data and credentials here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplytics.llm import decontamination, jaccard_join, licenses, line_dedup, packing, pseudonyms
from shoplytics.llm import quality_model, quality_rules, sharding, token_counts
from shoplytics.llm.license_texts import BSD_3_CLAUSE, GPL_3_NOTICE, MIT, MPL_2_NOTICE, TEMPLATES

SCHEMA = "doc_id long, text string, source string, key string, id int, hash string, component string"


def prose(seed: int, words: int, lines: int = 1) -> str:
    draw = random.Random(seed)
    made = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(words)]
    cuts = sorted(draw.sample(range(1, words), lines - 1)) if lines > 1 else []
    return "\n".join(" ".join(made[a:b]) for a, b in zip([0, *cuts], [*cuts, words]))


BASE = prose(1, 200, 6)
TEXTS = [
    BASE,
    BASE,
    BASE.replace(" ", "  ", 3) + " more",
    " ".join(BASE.split()[:185]),
    prose(2, 90) + "\n" + BASE.split("\n")[2],
    prose(3, 60, 3) + "\n" + prose(4, 70, 4) + "\nend here",
    prose(4, 70, 4) + "\nend here",
    "one line again\n" * 60,
    prose(5, 30_000, 40),
    "two words",
    "Two  WORDS",
    "",
    " \n\t ",
    None,
]
ROWS = [(i, t, "host", "k", 1, "h", "c") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[4], (None, prose(6, 40), None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for doc_id, text, *_ in ROWS:
        w = words(text)
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # enough rounds for any chain
        for a, b in itertools.permutations((i for i in sets if i is not None and sets[i]), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = min(group[a], group[b])
    got = [tuple(r) for r in jaccard_join.near_duplicate_groups(docs).collect()]
    assert Counter(got) == Counter((i, len(sets[i]), group[i]) for i, *_ in ROWS)


def test_prefix_tree_links_connect_what_all_pairs_connect():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 60, n)) for n in draw.integers(1, 50, 60)]
    sets += [np.unique(np.delete(s, draw.integers(0, len(s)))) for s in sets if len(s) > 8]
    sizes = np.array([len(s) for s in sets])

    def groups(pairs):
        root = list(range(len(sets)))
        for _ in sets:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    alike = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    every = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if alike(sets[i], sets[j])]
    firsts = sizes - (sizes * 80 + 99) // 100 + 1
    assert every and groups(jaccard_join._links(sets, sizes, firsts, 80)) == groups(every)


def test_near_duplicates_in_slices_and_blocks(spark, monkeypatch):
    """Many texts from common sentences, some of them near copies, in very small pieces of work."""
    monkeypatch.setattr(jaccard_join, "BLOCK_GRAMS", 400)
    monkeypatch.setattr(jaccard_join, "_GATHERED", 150)
    draw = random.Random(7)
    sentences = [prose(i, 25) for i in range(30)]
    texts = [" ".join(draw.sample(sentences, 4)) for _ in range(60)]
    texts += [t + " and" * k for t in texts[:20] for k in (1, 2)] + [texts[0].replace(" ", f" {i} ", 1) for i in range(12)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(words, texts)]
    group = list(range(len(texts)))
    for _ in range(4):
        for a, b in itertools.combinations(range(len(texts)), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_groups(rows).collect()}
    assert got == dict(enumerate(group)) and len(set(group)) < 62


def test_benchmark_passages_match_a_plain_search(spark, docs):
    items = [(1, " ".join(BASE.split()[20:45]).upper()), (2, "TWO, words!"), (3, None), (4, "..."), (1, "absent words here")]
    find = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    wanted = []
    for doc_id, text, *_ in ROWS:
        w, hit, found = words(text, find), set(), set()
        for item, passage in items:
            p = words(passage, find)
            n = min(10, len(p))
            for i, j in itertools.product(range(len(p) - n + 1 if p else 0), range(len(w) - n + 1)):
                if p[i : i + n] == w[j : j + n]:
                    hit.update(range(j, j + n))
                    found.add(item)
        wanted.append((doc_id, len(w), len(hit), tuple(sorted(found))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in got) == Counter(wanted)


def test_proximity_stays_within_a_document(spark):
    docs = spark.createDataFrame([(1, "red a b green"), (2, "red"), (3, "green"), (4, "green a b c d red")], "doc_id long, text string")
    phrase = decontamination.phrases_of(spark.createDataFrame([(7, "red green")], "item long, text string"), "item", "text", 5)
    found = decontamination.find_phrases(decontamination.build_index(docs.coalesce(1)), phrase, within=3).collect()
    assert {r.id for r in found if r["items"]} == {1}


def test_repeated_runs_match_all_windows(docs):
    first, cut = {}, {}
    known = sorted(set(r[:2] for r in ROWS), key=lambda r: (r[0] is not None, r[0]))
    for doc_id, text in known:
        lines = [(k, line, len(line.split())) for k, line in enumerate((text or "").split("\n")) if line.split()]
        cut[doc_id] = set()
        for a in range(len(lines)):
            for b in range(a, min(len(lines), a + 20)):
                if sum(x[2] for x in lines[a : b + 1]) >= 50:
                    at = first.setdefault(tuple(x[1] for x in lines[a : b + 1]), (doc_id, lines[b][0]))
                    if at[0] != doc_id or lines[a][0] > at[1]:
                        cut[doc_id].update(range(lines[a][0], lines[b][0] + 1))
    wanted = [
        (i, t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in cut[i]), len(cut[i]))
        for i, t, *_ in ROWS
    ]
    got = line_dedup.remove_repeated_runs(docs)
    assert got.columns == [*docs.columns, "removed_lines"]
    assert Counter((r.doc_id, r.text, r.removed_lines) for r in got.collect()) == Counter(wanted)


def test_quality_rules_reject_boilerplate_but_not_copies(spark):
    footer = "subscribe to our daily letter and read all the news first"
    rows = [(i, prose(i, 15) + "\n" + prose(i + 500, 15), "a") for i in range(40)]
    rows += [(100 + i, f"{prose(i + 900, 4)}\n{footer}", "a") for i in range(20)]
    rows += [(200 + i, BASE, "a") for i in range(30)] + [(300, None, None), (301, "", "a")]
    got = {r.doc_id: r for r in quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].kept for i in (*range(40), *range(200, 230)))
    assert not any(got[i].kept or footer in got[i].text for i in range(100, 120))
    assert not got[300].kept and got[300].n_words == 0 and got[300].text is None


def test_boilerplate_of_several_lines_is_found_among_copies(spark):
    block = ["all rights reserved", "read our terms", "visitors today: "]
    rows = [(i, "\n".join(block) + str(i), "a") for i in range(15)] + [(100 + i, BASE, "a") for i in range(800)]
    found = quality_rules.frequent_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 15 and all(r.lost == r.total and len(r.hashes) == 3 for r in found)


def test_jump_shards_move_only_to_the_new_shard(spark):
    keys = spark.range(4000).select("id", *(sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (7, 8)))
    rows = keys.collect()
    assert all(r.s7 == r.s8 or r.s8 == 7 for r in rows)
    assert max(Counter(r.s8 for r in rows).values()) < 600 and {r.s8 for r in rows} == set(range(8))
    placed = sharding.assign_shards(spark.createDataFrame([(None, "x"), (1, "x"), (1, "x")], "doc_id long, slots string"), "doc_id", 3)
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_bucket_boundaries_have_the_least_padding():
    draw = random.Random(2)
    for _ in range(40):
        lengths = {draw.randint(0, 60): draw.randint(1, 9) for _ in range(draw.randint(1, 9))}
        cost = lambda bounds: sum(n * min(b for b in bounds if b >= at) for at, n in lengths.items())
        for buckets in (1, 2, 3, 4):
            choices = [c for k in range(1, buckets + 1) for c in itertools.combinations(lengths, k) if max(c) == max(lengths)]
            found = packing.best_boundaries(list(lengths.items()), buckets)
            assert len(found) <= buckets and cost(found) == min(map(cost, choices))


def test_batches_fit_the_budget(docs):
    packed = packing.pack(docs.withColumn("n", F.char_length("text")), "n", buckets=4, budget=500).collect()
    assert len(packed) == len(ROWS) and all((r.n or 0) <= r.padded_length for r in packed)
    sizes = Counter((r.bucket, r.batch, r.padded_length) for r in packed)
    assert all(n == 1 or n * length <= 500 for (_, _, length), n in sizes.items())


def test_token_counts_equal_the_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    draw = random.Random(8)
    odd = "ab '’stllre  \t\n\r\x1c\x85\xa0 12½٣é漢字🙂<|endoftext|>_-"
    texts = ["".join(draw.choices(odd, k=draw.randint(0, 60))) for _ in range(300)] + ["a <|endoftext|>  b", None, *TEXTS[:3]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_str(vocabulary)
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(rows, vocabulary, table_texts=5).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_licenses_are_found_when_altered(spark):
    altered = MIT.replace("free of charge", "without any charge").replace("substantial ", "")
    rows = [(1, prose(1, 30) + " " + altered + " " + prose(2, 30)), (2, "Licensed under CC BY-NC 4.0."), (3, prose(3, 99)), (4, None)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), TEMPLATES).collect()
    got = {r.doc_id: [(x.license, x.from_word, x.to_word) for x in r.licenses] for r in found}
    assert got[1][0][:2] == ("MIT", 30) and len(got[1]) == 1 and got[3] == got[4] == []
    assert got[2] == [("CC-BY-NC-4.0", 0, 6)]


def test_related_licenses_are_told_apart(spark):
    older = GPL_3_NOTICE.replace("version 3", "version 2")
    wordings = {
        "GPL-3.0": GPL_3_NOTICE,
        "GPL-2.0": older,
        "LGPL-2.1": older.replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1"),
        "LGPL-3.0": GPL_3_NOTICE.replace("GNU General", "GNU Lesser General"),
        "CC-BY-4.0": "Licensed under CC BY 4.0.",
        "CC-BY-3.0": "Licensed under CC BY 3.0.",
        "CC-BY-ND-4.0": "licensed under cc by-nd 4.0",
        "Apache-1.0": "Licensed under the Apache License, Version 1.0.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "BSD-3-Clause": BSD_3_CLAUSE,
        "MPL-2.0": MPL_2_NOTICE,
    }
    rows = [(name, f"{prose(i, 12)}\n{text}\n{prose(i + 50, 12)}") for i, (name, text) in enumerate(wordings.items())]
    rows += [("", "Licensed under the Apache License, Version 7."), ("", prose(77, 30_000))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string"), TEMPLATES).collect()
    assert [(r.doc_id, [x.license for x in r.licenses]) for r in found] == [(name, [name] if name else []) for name, _ in rows]


def test_pseudonym_key_comes_from_the_session(spark):
    assert pseudonyms.session_key(spark) != pseudonyms.session_key(spark)
    spark.conf.set("spark.shoplytics.pseudonymKey", "made up for this test")
    assert pseudonyms.session_key(spark) == "made up for this test"
    spark.conf.unset("spark.shoplytics.pseudonymKey")


def test_pseudonyms_keep_formats_and_links(spark):
    card, ip, date, phone = "4944339490429605", "15.174.185.166", "2024-02-29", "+1 (755) 555-9729"
    rows = [(1, f"pay {card}, from {ip} on {date} call {phone}."), (2, f"{card} x {ip}"), (3, "4944339490429606 999.1.1.1 2023-02-30"), (4, None), (5, "")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = re.fullmatch(r"pay (4\d{15}), from ([\d.]+) on (\d{4}-\d\d-\d\d) call (\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4})\.", got[1].text)
    assert new and not {card, ip, date, phone} & set(new.groups()) and got[1].n_pseudonyms == 4
    assert got[2].text == f"{new[1]} x {new[2]}"
    digits = [int(c) for c in reversed(new[1])]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert got[3].text == rows[2][1] and got[4].text is None and got[5].text == ""
    values = spark.range(12 * 10).select(pseudonyms.feistel(F.col("id"), 12, 10, F.col("id") * 0).alias("v")).collect()
    assert sorted(r.v for r in values) == list(range(120))


def test_pseudonyms_cover_unassigned_area_codes_and_capitals(spark):
    phones = [f"{area}) {exchange}-77{n}" for area in ("017", "755") for exchange in ("155", "555") for n in range(10, 40)]
    rows = [(i, f"+1 ({p}") for i, p in enumerate(phones)] + [(900, 'TOKEN = "9F3A77C0DE"'), (901, "at 122.4194155"), (902, "017-555-7713")]
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = [got[i] for i in range(len(phones))]
    assert len(set(new)) == len(phones) and not set(new) & {text for _, text in rows}
    shape = lambda text: re.sub("[0-9]", "9", re.sub(r"(?<=[(\s])[01](?=\d\d[)-])", "low", text))
    assert [shape(text) for text in new] == [shape(text) for _, text in rows[: len(phones)]]
    assert re.fullmatch('TOKEN = "[0-9A-F]{10}"', got[900]) and got[900] != rows[-3][1]
    assert got[901] == rows[-2][1] and re.fullmatch(r"[01]\d\d-[2-9]\d\d-\d{4}", got[902]) and got[902] != rows[-1][1]


def test_quality_scores_separate_held_out_texts(spark):
    rows = [(i, prose(i, 60) if i % 2 else "$$$ ||| " * 30 + prose(i, 9).upper()) for i in range(200)] + [(999, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score(texts, quality_model.fit_neighbours(texts, labels, "quality")).collect()}
    assert all((scores[i] >= 0.3) == bool(i % 2) for i in range(100, 200)) and scores[999] == 0


@pytest.mark.parametrize(
    "operator",
    [
        line_dedup.remove_repeated_runs,
        quality_rules.judged,
        jaccard_join.near_duplicate_groups,
        lambda d: packing.pack(d.withColumn("n", F.char_length("text")), "n"),
        lambda d: licenses.find_licenses(d, TEMPLATES),
        lambda d: decontamination.contamination(d, d.select(d.doc_id.alias("item_id"), "text")),
    ],
)
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "operator, added",
    [
        (lambda d: packing.pack(d, "n_words"), ["bucket", "padded_length", "batch", "place"]),
        (lambda d: sharding.assign_shards(d, "doc_id", 3), ["shard", "slot"]),
        (lambda d: licenses.find_licenses(d, TEMPLATES), ["licenses"]),
        (quality_rules.judged, ["n_words", "kept"]),
        (lambda d: pseudonyms.pseudonymize(d, "k"), ["n_pseudonyms"]),
        (line_dedup.remove_repeated_runs, ["removed_lines"]),
    ],
)
def test_clashing_columns_are_replaced(spark, operator, added):
    rows = spark.createDataFrame([(1, BASE, "a", 7), (2, None, None, None)], "doc_id long, text string, source string, n_words int")
    clashing = [name for name in added if name != "n_words"]
    got = operator(rows.select("*", *(F.lit("old").alias(name) for name in clashing)))
    assert sorted(got.columns) == sorted(operator(rows).columns)
    assert all("old" not in tuple(r) for r in got.collect())
