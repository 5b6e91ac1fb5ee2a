"""Finding licence texts in documents, altered or cut ones included.

The templates are cut into word trigrams, and winnowing picks one from every few.  These
fingerprints form a small inverted index.  A document's trigrams are looked up in it; hits on the
same diagonal are a candidate.  A banded alignment of the template with that part of the document
then gives the share of template words found in order, and where they stand.  Versions of a licence
differ in few words, so a template can name phrases that the part must hold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shoplytics.llm.corpus import read_table
from shoplytics.llm.license_texts import TEMPLATES, Template
from shoplytics.llm.textbytes import ALNUM, Tokens, ngrams, text_slices, tokens

_GRAM, _WINDOW = 3, 4
_FOUND = pa.struct(
    [("license", pa.string()), ("coverage", pa.float64()), ("from_word", pa.int64()), ("to_word", pa.int64())]
)


def _words(text: str) -> Tokens:
    (whole,) = text_slices(pa.array([text]), limit=len(text.encode()) + 1)
    return tokens(whole, ALNUM, lower=True)


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    n = len(words) - len(phrase) + 1
    return n > 0 and bool(np.logical_and.reduce([words[i : i + n] == word for i, word in enumerate(phrase)]).any())


class _Index(NamedTuple):
    """Words and needed phrases of each template, and its fingerprints: hash (sorted), template, place."""

    words: list[np.ndarray]
    needs: list[list[np.ndarray]]
    hash: np.ndarray
    template: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, templates: list[Template]) -> _Index:
        words, found = [], []
        for number, template in enumerate(templates):
            own = _words(template.text)
            _, grams = ngrams(own, 1, _GRAM)
            words.append(own.hash)
            width = min(_WINDOW, len(grams))
            picked = {i + int(np.argmin(grams[i : i + width])) for i in range(len(grams) - width + 1)} if width else ()
            found += [(int(grams[i]), number, i) for i in picked]
        found.sort()
        needs = [[_words(phrase).hash for phrase in t.needs] for t in templates]
        return cls(words, needs, *(np.array(x, k) for x, k in zip(zip(*found), (np.uint64, np.int64, np.int64))))

    def candidates(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, template and diagonal of every gram that is a fingerprint."""
        low, high = (np.searchsorted(self.hash, grams, side) for side in ("left", "right"))
        place = np.repeat(np.arange(len(grams)), high - low)
        at = np.arange(len(place)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[place]
        return place, self.template[at], place - self.place[at]


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most template words found in order, and the first and last place, within ``band`` of a diagonal.

    Template word i may stand at places i + shift - band to i + shift + band.  Each row of the table
    holds, per place of the band, the best count so far; going back through it gives the places.
    """
    width = 2 * band + 1
    best = np.zeros((len(template) + 1, width + 1), np.int32)
    places = np.arange(width) + shift - band
    for i, word in enumerate(template):
        at = places + i
        same = (at >= 0) & (at < len(text)) & (text[at.clip(0, len(text) - 1)] == word)
        row = np.maximum(best[i, 1:], best[i, :-1] + same)  # one step on, a place moves one column back
        best[i + 1, :-1] = np.maximum.accumulate(row)
        best[i + 1, -1] = best[i + 1, -2]
    i, column = len(template), width - 1
    first = last = -1
    while i and best[i, column]:
        if column and best[i, column - 1] == best[i, column]:
            column -= 1
        elif best[i - 1, column + 1] == best[i, column]:
            i, column = i - 1, column + 1
        else:
            first = int(places[column]) + i - 1
            last = first if last < 0 else last
            i -= 1
    return int(best[-1].max()), first, last


def _found(words: np.ndarray, hits: np.ndarray, index: _Index, names: list[str], coverage: float) -> list[dict]:
    """Licences in one text. ``hits`` has template and diagonal of its fingerprints."""
    spans = []
    order = np.lexsort((hits[1], hits[0]))
    kinds, diagonals = hits[0][order], hits[1][order]
    cuts = np.ones(len(kinds), bool)
    band_of = np.array([max(2, len(w) // 10) for w in index.words])
    cuts[1:] = (kinds[1:] != kinds[:-1]) | (np.diff(diagonals) > band_of[kinds[1:]])
    for group in np.split(np.arange(len(kinds)), np.flatnonzero(cuts)[1:]):
        template, low, high = int(kinds[group[0]]), int(diagonals[group[0]]), int(diagonals[group[-1]])
        size = len(index.words[template])
        band = int(band_of[template]) + (high - low + 1) // 2
        n, first, last = align(index.words[template], words, (low + high) // 2, band)
        part = words[max(first, 0) : last + 1]
        if n >= coverage * size and all(_holds(part, phrase) for phrase in index.needs[template]):
            spans.append((-n, first, last, names[template], n / size))
    kept: list[tuple] = []
    for span in sorted(spans):  # the most words first; a shorter notice inside it says nothing new
        if all(span[2] < k[1] or k[2] < span[1] for k in kept):
            kept.append(span)
    return [
        {"license": name, "coverage": share, "from_word": a, "to_word": b}
        for _, a, b, name, share in sorted(kept, key=lambda k: k[1])
    ]


def find_licenses(
    docs: DataFrame, templates: list[Template], coverage: float = 0.8, text_col: str = "text"
) -> DataFrame:
    """The other columns of ``docs`` with ``licenses``: license, coverage, from_word and to_word.

    A template's wording is found where at least ``coverage`` of its words stand in order, with small
    gaps, and all phrases that it needs occur among them; the span is its first and last word in the
    document, counted from 0.  Of overlapping finds the longest stays.  Null, empty and unmatched
    texts get an empty list.  Repeated rows are each returned.  A column that already has the name
    ``licenses`` is replaced.
    """
    names = [t.license for t in templates]
    index = _Index.of(templates)
    others = [c for c in docs.columns if c not in (text_col, "licenses")]

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(len(others))):
                words = tokens(texts, ALNUM, lower=True)
                grams = _trigrams(words.hash)
                place, template, diagonal = index.candidates(grams)
                rows = words.row[place]
                inside = rows == words.row[np.minimum(place + _GRAM - 1, len(words.row) - 1)]
                place, template, diagonal, rows = (x[inside] for x in (place, template, diagonal, rows))
                bounds = np.searchsorted(words.row, np.arange(texts.count + 1))
                found: list[list] = [[] for _ in range(texts.count)]
                for row in np.unique(rows).tolist():
                    own = rows == row
                    hits = np.stack([template[own], diagonal[own] - bounds[row]])
                    found[row] = _found(words.hash[bounds[row] : bounds[row + 1]], hits, index, names, coverage)
                columns = [batch.column(i).slice(texts.first, texts.count) for i in range(len(others))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(found, pa.list_(_FOUND))], [*others, "licenses"]
                )

    found = DataType.fromDDL("array<struct<license:string,coverage:double,from_word:long,to_word:long>>")
    return docs.select(*others, text_col).mapInArrow(run, docs.select(*others).schema.add("licenses", found))


def _trigrams(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of three words, across texts too."""
    row = np.zeros(len(hashes), np.int64)
    return ngrams(Tokens(row, row, row, hashes), 1, _GRAM)[1] if len(hashes) >= _GRAM else hashes[:0]


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licence wordings it holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licenses(docs, TEMPLATES).withColumn("n_licenses", F.size("licenses"))
