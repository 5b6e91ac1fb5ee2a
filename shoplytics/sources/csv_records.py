"""Reading large headed CSV files in many tasks although quoted values hold line breaks.

A line break ends a record only outside quotes, that is, after an even number of quote characters.  So
the lines are read in splits, and the quotes of every split are counted first: the sums before a split
say whether it starts inside a quoted value.  Each task then puts its own records together.  Only the
pieces of records that cross a border between splits are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PIECE = "file string, block long, number int, opens boolean, closes boolean, record string"


class _Records:
    """Puts the lines of one split together; ``inside`` says whether a quoted value is open."""

    def __init__(self, file: str, block: int, inside: bool):
        self.file, self.block, self.inside = file, block, inside
        self.opened = not inside
        self.header = block == 0
        self.held: list[str] = []
        self.pieces: list[tuple] = []

    def close(self, closes: bool) -> None:
        """Keep the lines held so far as a piece: a whole record if it opens and closes here."""
        if self.held:
            self.pieces.append((self.file, self.block, len(self.pieces), self.opened, closes, "\n".join(self.held)))
        self.held, self.opened = [], True

    def add(self, lines: pa.Array, odd: np.ndarray) -> pa.Array:
        """Lines that are records of their own; the others are held."""
        after = (np.cumsum(odd) + self.inside) % 2 == 1
        before = np.concatenate([[self.inside], after[:-1]])
        self.inside = bool(after[-1])
        alone = ~before & ~after
        for i in np.flatnonzero(~alone).tolist():
            self.held.append(lines[i].as_py())
            if not after[i]:
                self.close(True)
        if self.header:
            alone[0] = self.header = False
        return lines.filter(pa.array(alone))


def _pieces(records: pa.Array | None, pieces: list[tuple]) -> pa.RecordBatch:
    """Whole records have no place; pieces keep theirs."""
    n = 0 if records is None else len(records)
    columns = list(zip(*pieces)) or [[]] * 6
    types = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.bool_(), pa.string()]
    whole = [pa.nulls(n, t) for t in types[:3]] + [pa.array([True] * n, pa.bool_())] * 2 + [records if n else pa.array([], pa.string())]
    arrays = [pa.concat_arrays([a, pa.array(c, t)]) for a, c, t in zip(whole, columns, types)]
    return pa.RecordBatch.from_arrays(arrays, ["file", "block", "number", "opens", "closes", "record"])


def _joined_records(lines: DataFrame, inside: dict[tuple[str, int], bool]) -> DataFrame:
    """record: every record but the headers.  ``inside`` has one entry per split."""
    sent = lines.sparkSession.sparkContext.broadcast(inside)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = None
        for batch in batches:
            files, blocks = batch.column(0).to_pylist(), np.asarray(batch.column(1))
            starts = [0, *(i for i in range(1, len(files)) if blocks[i] != blocks[i - 1] or files[i] != files[i - 1]), len(files)]
            for a, b in zip(starts, starts[1:]):
                if records is None or (records.file, records.block) != (files[a], int(blocks[a])):
                    if records is not None:
                        records.close(False)
                        yield _pieces(None, records.pieces)
                    records = _Records(files[a], int(blocks[a]), sent.value[files[a], int(blocks[a])])
                odd = np.asarray(batch.column(2).slice(a, b - a).to_numpy(zero_copy_only=False), np.int64)
                yield _pieces(records.add(batch.column(3).slice(a, b - a), odd), [])
        if records is not None:
            records.close(False)
            yield _pieces(None, records.pieces)

    found = lines.mapInArrow(run, _PIECE)
    whole = F.col("opens") & F.col("closes")
    in_file = Window.partitionBy("file").orderBy("block", "number")
    crossing = (
        found.where(~whole)
        .withColumn("first", F.sum(F.col("opens").cast("int")).over(in_file))
        .groupBy("file", "first")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "number", "record"))), lambda p: p["record"]), "\n").alias("record"))
    )
    return found.where(whole).select("record").unionByName(crossing.select("record"))


def read_headed_csv(spark: SparkSession, path: str, options: dict[str, str]) -> DataFrame:
    """All columns of the CSV files at ``path`` as text.

    The files have the same one-line header, and a quote inside a value is doubled.  Without line breaks
    inside values, Spark's own reader splits the files; otherwise their records are put together first.
    """
    plain = spark.read.options(**options).csv(path)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("odd"),
        "value",
    )
    breaks = F.count_if(F.col("odd") | F.contains("value", F.lit("\r")))
    splits = lines.groupBy("file", "block").agg(F.count_if("odd").alias("odd"), breaks.alias("breaks")).orderBy("file", "block").collect()
    if not any(s.breaks for s in splits):
        return plain
    inside, file, open_value = {}, None, False
    for split in splits:
        open_value = open_value and split.file == file
        inside[split.file, split.block] = open_value
        file, open_value = split.file, open_value ^ (split.odd % 2 == 1)
    schema = ", ".join(f"`{name}` string" for name in plain.columns)
    parsing = {k: v for k, v in options.items() if k not in ("header", "encoding")} | {"multiLine": "true"}
    record = F.regexp_replace("record", r"\r\z", "")  # what stands before the line break that ends it
    return _joined_records(lines, inside).select(F.from_csv(record, schema, parsing).alias("row")).select("row.*")
