"""Quality rules: counts per document, and boilerplate lines found by their frequency in a host.

A line that many documents of one host carry is boilerplate.  Lines are normalised and hashed,
the distinct documents of each line are counted per host, and lines above the limit are removed.
A document that loses most of its text this way is rejected, like one that fails the base rules.

Copies of a page must not make its own text look like boilerplate.  Documents of equal text
therefore count once, both among the holders of a line and in the size of their host.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.corpus import read_table, stored

_BLANK = r"[\x20\x09-\x0D]+"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, and only where the result is needed."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = 5) -> Column:
    """Words of an array that lie in a run of ``window`` words found twice or more in it."""

    def covered(grams: Column) -> Column:
        placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def twice(sorted_grams: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(sorted_grams, j)["g"] == x["g"], F.lit(False))
            return F.filter(sorted_grams, lambda x, j: same(x, j - 1) | same(x, j + 1))

        starts = F.array_sort(F.transform(_bind(placed, twice), lambda x: x["i"]))
        return _bind(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda at, j: F.least(F.lit(window), F.coalesce(F.get(s, j + 1) - at, F.lit(window)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def counted(grams: Column) -> Column:
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(covered(grams))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    grams = lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - window + 1, F.lit(0))),
        lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, window))),
    )
    return _bind(_bind(hashes, grams), counted)


def base_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    Words are separated by ASCII blanks.  A null text has none, and zero counts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("__words", F.array_remove(F.split(text, _BLANK), ""))
        .withColumn("__lines", lines)
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("n_repeat_words", repeated_words(F.col("__words")).cast("long"))
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .drop("__words", "__lines")
    )


def line_hash(line: Column) -> Column:
    """Hash of a line without its case, digits and blanks; null when nothing is left."""
    plain = F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D0-9]+", "")
    return F.when(plain != "", F.xxhash64(plain))


def frequent_lines(docs: DataFrame, host: str = "source", share: float = 0.02, least: int = 10) -> DataFrame:
    """key, lost, total, hashes: the frequent lines of each document that has any.

    ``key`` is ``xxhash64(doc_id, text)``, ``lost`` and ``total`` are characters in lines.  A line
    is frequent when more than ``share`` of its host's distinct texts hold it, and more than
    ``least``.  Documents without a host are one host.
    """
    hashed = lambda line: F.struct(line_hash(line).alias("hash"), F.char_length(line).alias("chars"))
    lines = F.filter(F.transform(F.split("text", "\n"), hashed), lambda x: x["hash"].isNotNull())
    host_name = F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")
    content = F.xxhash64("text").alias("content")
    documents = (
        docs.where(F.col("text").isNotNull())
        .select(host_name, F.xxhash64("doc_id", "text").alias("key"), content, lines.alias("lines"))
        .withColumn("total", F.aggregate("lines.chars", F.lit(0).cast("long"), lambda a, n: a + n))
    )
    held = stored(
        documents.select("host", "key", "content", "total", F.explode("lines").alias("line")).select("host", "key", "content", "total", "line.*"),
        "host-lines",
    )
    sizes = docs.select(host_name, content).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    frequent = (
        held.select("host", "hash", "content")
        .distinct()
        .groupBy("host", "hash")
        .agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") > least)
        .join(sizes, "host")
        .where(F.col("holders") > share * F.col("documents"))
        .select("host", "hash")
    )
    return (
        held.join(frequent, ["host", "hash"])
        .groupBy("key", "hash", "total")
        .agg(F.sum("chars").alias("lost"), F.count(F.lit(1)).alias("times"))
        .groupBy("key", "total")
        .agg(F.sum("lost").alias("lost"), F.collect_set("hash").alias("hashes"))
    )


def judged(docs: DataFrame, host: str = "source", depleted: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with their base counts, ``kept``, and ``text`` without frequent lines.

    A document is kept unless it fails the base rules or its frequent lines hold more than
    ``depleted`` of its characters.  Rows equal in doc_id and text are judged alike.  A column that
    already has the name of an added one is replaced.
    """
    lines = frequent_lines(docs, host).select(
        F.col("key").alias("__key"), (F.col("lost") > depleted * F.col("total")).alias("__depleted"), F.col("hashes").alias("__hashes")
    )
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(F.array_contains("__hashes", line_hash(line)), F.lit(False)))
    return (
        base_counts(docs.withColumn("__key", F.xxhash64("doc_id", "text")))
        .join(lines, "__key", "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("__depleted", F.lit(False)))
        .withColumn("text", F.when(F.col("__hashes").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
        .drop("__key", "__depleted", "__hashes")
    )


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether it passes the quality rules."""
    return judged(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
