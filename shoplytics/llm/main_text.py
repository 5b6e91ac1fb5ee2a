"""The main text of web pages, without menus, adverts, comments and other surroundings.

A page becomes a sequence of text blocks.  A small bidirectional network reads each block's place in
the markup, its words and all blocks around it, and decides which blocks belong to the main text.

The network is trained for each table: sentences of a bounded sample of its pages are laid out anew
in common page layouts, where the label of every block is known.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.block_labeller import BlockLabeller, features
from shoplytics.llm.corpus import read_table
from shoplytics.llm.html_blocks import read_blocks
from shoplytics.llm.page_layouts import MARK, composed_page

#: Characters of pages that are read before their blocks are labelled together.
_GATHERED = 1 << 21
_SENTENCES = re.compile(r"[^.!?…]+[.!?…]*")
#: Used where a table has too little text to learn from.
_PLAIN = ["Read the whole story here.", "We met them at the station.", "It rained all day, and nobody came.", "More news"]


def labelled_page(sentences: list[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of a composed page's blocks, and 1 for those of its main text."""
    blocks = read_blocks(composed_page(sentences, seed))
    labels = np.array([MARK in b.text for b in blocks], np.float32)
    return features([b._replace(text=b.text.replace(MARK, "") or ".") for b in blocks]).astype(np.float16), labels


def fit_labeller(pages: DataFrame, sample: int = 200, composed: int = 1000, html_col: str = "html") -> BlockLabeller:
    """Train on ``composed`` pages with sentences from at most ``sample`` pages.

    The sampled pages are chosen by a hash of their content, and at most 50,000 characters of each
    are used.  The order and distribution of the table do not matter, and copies count once.
    """
    share = max(1, pages.count() // (4 * sample))  # so that the tasks return few pages together
    chosen = (
        pages.select(F.left(html_col, F.lit(50_000)).alias("html"), F.xxhash64(html_col).alias("drawn"))
        .where(F.col("html").isNotNull() & (F.pmod("drawn", F.lit(share)) == 0))
        .distinct()
        .orderBy("drawn", "html")
        .limit(sample)
    )
    texts = [b.text for row in chosen.collect() for b in read_blocks(row.html)]
    sentences = [s.strip() for text in texts for s in _SENTENCES.findall(text) if s.strip()] + _PLAIN
    return BlockLabeller.fit([labelled_page(sentences, seed) for seed in range(composed)])


def main_text(pages: DataFrame, labeller: BlockLabeller, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The other columns of ``pages`` with ``text_col``, the main text of each page.

    Blocks are joined by a line feed; within a block, character references are decoded and white
    space is single.  A null, empty or textless page gives an empty text.  Repeated rows are each
    returned.  A column that already has the name ``text_col`` is replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast(labeller.weights)
    others = [c for c in pages.columns if c not in (html_col, text_col)]

    def texts(column: pa.Array) -> list[str]:
        model, out, start = BlockLabeller(sent.value), [""] * len(column), 0
        while start < len(column):
            read, size = [], 0
            while start + len(read) < len(column) and size < _GATHERED:
                html = column[start + len(read)].as_py() or ""
                read.append(read_blocks(html))
                size += len(html)
            for i, chances in model.label(read):
                out[start + i] = "\n".join(b.text for b, chance in zip(read[i], chances) if chance >= 0.5)
            start += len(read)
        return out

    def run(batches):
        for batch in batches:
            columns = [batch.column(i) for i in range(len(others))]
            found = pa.array(texts(batch.column(len(others))), pa.string())
            yield pa.RecordBatch.from_arrays([*columns, found], [*others, text_col])

    schema = pages.select(*others).schema.add(text_col, "string")
    return pages.select(*others, html_col).mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its number of characters."""
    pages = read_table(spark, tables_dir, "pages")
    found = main_text(pages.select("page_id", "url", "html"), fit_labeller(pages))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
