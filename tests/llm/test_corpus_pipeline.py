"""The whole pipeline on a few documents whose fate is known.  All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from test_corpus_operators import prose
from tokenizers import Tokenizer

from shoplytics.llm.token_counts import default_vocabulary


def test_each_stage_removes_what_it_should(spark, tmp_path):
    clean = [(i, prose(i, 80, 1 + i % 4), "en", "a.example", i) for i in range(20)]
    passage, shared = prose(900, 30), prose(901, 60, 3)
    rows = [
        *clean,
        (100, "buy now " * 40, "en", "a.example", 0),  # repeats itself
        (101, None, None, None, None),
        (102, "", "en", "a.example", 0),
        (103, clean[4][1] + " indeed", "en", "b.example", 0),  # near copy of a single line
        (104, clean[3][1], "en", "b.example", 0),  # exact copy
        (105, f"{prose(902, 60)} {passage} {prose(903, 40)}", "en", "a.example", 0),  # holds a benchmark item
        (106, f"{prose(904, 60)}\n{shared}", "en", "a.example", 0),
        (107, f"{prose(905, 60)}\n{shared}\n{prose(906, 60)}", "en", "a.example", 0),  # repeats a passage
    ]
    random.Random(3).shuffle(rows)
    # a column may have the name of one that a stage adds
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(out) == [*range(20), 106, 107]
    texts = {r[0]: r[1] for r in rows}
    assert all(out[i].text == texts[i] and out[i].kept == i for i in range(20))
    assert out[107].text == texts[107].replace(shared + "\n", "")
    library = Tokenizer.from_str(default_vocabulary())
    assert all(r.n_tokens == len(library.encode(r.text, add_special_tokens=False).ids) for r in out.values())
    assert all(r.n_tokens <= r.padded_length for r in out.values())
