"""Exact token counts of whole texts without encoding them whole.

A byte-level BPE tokenizer first splits a text at blanks and encodes every word, with the one space
before it, on its own.  So a text's token count is the sum over such pieces.  A compact table of
frequent pieces, counted once on a bounded sample, goes to every task as hashes and lengths; other
pieces are encoded once per worker and remembered there.  Pieces are never shuffled.  The table only
saves time: any table gives the same counts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplytics.llm.corpus import read_table
from shoplytics.llm.textbytes import ALNUM, NOT_BLANK, Texts, range_hashes, runs, text_slices

#: UTF-8 bytes of the blanks outside ASCII.  The split around them depends on the blanks beside them.
_OTHER_BLANKS = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
_SPACE = 0x20
_BYTES = np.arange(256)
#: ASCII letters and digits, and the ASCII signs that end a word; an apostrophe may belong to it.
_ENDS = (_BYTES < 0x80) & ALNUM
_SIGNS = (_BYTES > _SPACE) & (_BYTES < 0x7F) & ~ALNUM & (_BYTES != ord("'"))
#: Remembered pieces per worker; a full memory is emptied and fills again.
_REMEMBERED = 4_000_000
#: The public split pattern of byte-level BPE vocabularies.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_counters: dict[int, _Counter] = {}


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the pieces that are encoded on their own.

    A word takes the space before it along, and signs after it start a new piece.  The blanks before
    that space are one piece, as are all blanks at the end of a text; a last blank that is no space
    stands alone.
    """
    _, start, end = runs(texts, NOT_BLANK)
    blank_row, blank_start, blank_end = runs(texts, ~NOT_BLANK)
    inner = blank_end < texts.bounds[blank_row + 1]
    space = texts.data[blank_end - 1] == _SPACE
    taken = np.zeros(len(texts.data) + 1, bool)
    taken[blank_end[inner & space]] = True
    alone = inner & ~space
    before_end = blank_end - inner
    some = before_end > blank_start
    signs = np.flatnonzero(_ENDS[texts.data[:-1]] & _SIGNS[texts.data[1:]]) + 1
    signs = signs[~np.isin(signs, texts.bounds)]
    start = np.sort(np.concatenate([start - taken[start], signs]))
    end = np.sort(np.concatenate([end, signs]))
    return (
        np.concatenate([np.searchsorted(texts.bounds, start, "right") - 1, blank_row[some], blank_row[alone]]),
        np.concatenate([start, blank_start[some], blank_end[alone] - 1]),
        np.concatenate([end, before_end[some], blank_end[alone]]),
    )


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_encoder(vocabulary: str) -> Callable[[str], int] | None:
    """A fast token counter for single pieces, or None if the vocabulary's ids are not in merge order."""
    model = json.loads(vocabulary)["model"]
    letters, ids = _byte_letters(), model["vocab"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    order = [ids.get(token, -1) for token in [*letters, *merged]]
    if max(order[:256]) > min(order[256:], default=256) or order[256:] != sorted(order[256:]) or min(order) < 0:
        return None
    ranks = {bytes(map(letters.__getitem__, token)): ids[token] for token in [*letters, *merged]}
    encoding = tiktoken.Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda piece: len(encoding.encode_ordinary(piece))


class _Counter:
    """Counts tokens by piece, from the table of frequent pieces and those remembered since."""

    def __init__(self, vocabulary: str, hashes: np.ndarray, lengths: np.ndarray):
        self.frequent = self.known = hashes, lengths
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.piece_length = _piece_encoder(vocabulary) or self.encoded
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile(b"|".join([_OTHER_BLANKS, *added]))

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def piece_lengths(self, texts: Texts, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each of the given distinct pieces, sorted by hash."""
        places = np.searchsorted(self.known[0], hashes)
        found = np.append(self.known[1], 0)[places]
        new = np.flatnonzero(np.append(self.known[0], 0)[places] != hashes)
        data = texts.data.tobytes()
        found[new] = [self.piece_length(data[a:b].decode()) for a, b in zip(start[new].tolist(), end[new].tolist())]
        if len(self.known[0]) > _REMEMBERED:
            self.known = self.frequent
        else:
            self.known = np.insert(self.known[0], places[new], hashes[new]), np.insert(self.known[1], places[new], found[new])
        return found

    def count(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Tokens of every text, slice by slice."""
        for texts in text_slices(column):
            row, start, end = _pieces(texts)
            hashes, first, which = np.unique(range_hashes(texts, start, end), return_index=True, return_inverse=True)
            lengths = self.piece_lengths(texts, hashes, start[first], end[first])
            counts = np.bincount(row, weights=lengths[which], minlength=texts.count).astype(np.int64)
            special = [m.start() for m in self.whole.finditer(texts.data)]
            for i in np.unique(np.searchsorted(texts.bounds, special, "right") - 1).tolist():
                counts[i] = self.encoded(texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().decode())
            yield counts


def frequent_pieces(texts: list[str], vocabulary: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and token counts of the ``size`` most frequent pieces of ``texts``."""
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    every, seen, counter = [], {}, _Counter(vocabulary, *nothing)
    for part in text_slices(pa.array(texts, pa.string())):
        _, start, end = _pieces(part)
        hashes, first, counts = np.unique(range_hashes(part, start, end), return_index=True, return_counts=True)
        every.append((hashes, counts))
        seen.update(zip(hashes.tolist(), counter.piece_lengths(part, hashes, start[first], end[first]).tolist()))
    if not every:
        return nothing
    hashes, which = np.unique(np.concatenate([h for h, _ in every]), return_inverse=True)
    total = np.bincount(which, weights=np.concatenate([n for _, n in every]))
    kept = np.sort(hashes[np.argsort(-total, kind="stable")[:size]])
    return kept, np.array([seen[h] for h in kept.tolist()], np.int64)


def token_counts(
    docs: DataFrame, vocabulary: str, text_col: str = "text", table_texts: int = 1000, table_size: int = 20_000
) -> DataFrame:
    """The other columns of ``docs`` with ``n_tokens``, the number of tokens of the whole text.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer.  The count is the library's own,
    without added begin or end tokens; a special token's string inside a text counts as that token.
    A null text counts as empty.  A column that already has the name ``n_tokens`` is replaced.  The
    table of frequent pieces comes from at most ``table_texts`` texts and holds at most
    ``table_size`` pieces.
    """
    sample = [r[0] for r in docs.select(F.left(text_col, F.lit(20_000))).limit(table_texts).collect() if r[0]]
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, *frequent_pieces(sample, vocabulary, table_size)))
    others = [c for c in docs.columns if c not in (text_col, "n_tokens")]

    def run(batches):
        key = id(sent.value)
        if key not in _counters:
            _counters.clear()
            _counters[key] = _Counter(*sent.value)
        for batch in batches:
            at = 0
            for counts in _counters[key].count(batch.column(len(others))):
                columns = [batch.column(i).slice(at, len(counts)) for i in range(len(others))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*others, "n_tokens"])
                at += len(counts)

    schema = docs.select(*others).schema.add("n_tokens", "long")
    return docs.select(*others, text_col).mapInArrow(run, schema)


def default_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The byte-level BPE vocabulary of 50,257 tokens from ``tokenizer_dir``, by default TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    return token_counts(docs, default_vocabulary(tokenizer_dir)).withColumn("over_limit", F.col("n_tokens") > 1024)
