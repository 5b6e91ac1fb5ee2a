"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, addresses and dates are checked and then permuted within their own
format by a keyed Feistel network.  The permutation has no collisions, so equal values stay equal
across documents, different ones stay different, and the result is again a valid value: a card
number passes its check digit, a date exists.  E-mail names and credentials have no number format;
a keyed digest of the same alphabet replaces them.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.corpus import read_table

_ROUNDS = 5

#: What is looked for, in order. Bounded or possessive repeats keep the search linear.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?i:\bAKIA[0-9A-Z]{16}\b|\bpassword=[^\s\"',;]++|\b(?:token|secret|api_key) ?= ?\"[0-9A-Za-z]++\")",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "date": r"(?<![0-9-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])",
    # Digits in three groups are a phone number whatever they are; in two, 122.4194155 may be a longitude.
    "phone": r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]?[0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}"
    r"|[2-9][0-9]{2}[.-][2-9][0-9]{2} ?[0-9]{4})(?![0-9])",
    "card": r"(?<![0-9])[1-9][0-9]{3}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])|(?<![0-9])[1-9][0-9]{12,18}(?![0-9])",
}


def _number(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("long")


def feistel(value: Column, left: int | Column, right: int | Column, key: Column) -> Column:
    """Permute 0 to ``left * right`` - 1 by a keyed, unbalanced Feistel network."""
    mixed = lambda half, step, size: F.pmod(
        _number(F.substring(F.sha2(F.concat_ws("|", key, step, half), 256), 1, 15)), F.lit(size)
    )

    def turn(at: Column, step: Column) -> Column:
        a = F.pmod(at["a"] + mixed(at["b"], step, left), F.lit(left))
        return F.struct(a.alias("a"), at["b"].alias("b"), step.alias("step"))

    def turn_back(at: Column) -> Column:
        b = F.pmod(at["b"] + mixed(at["a"], -at["step"], right), F.lit(right))
        return F.struct(at["a"].alias("a"), b.alias("b"), at["step"].alias("step"))

    start = F.struct(
        F.floor(value / right).cast("long").alias("a"), F.pmod(value, F.lit(right)).cast("long").alias("b"), F.lit(0).alias("step")
    )
    bound = lambda x, use: F.transform(F.array(x), use)[0]
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_ROUNDS)),
        start,
        lambda at, step: bound(turn(at, step), turn_back),
        lambda at: at["a"] * right + at["b"],
    )


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Check sum of a digit string; every second digit from the right counts double, from place ``doubled``."""
    values = F.reverse(F.split(digits, ""))
    weigh = lambda d, i: F.when(i % 2 == doubled, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(
        F.transform(F.filter(values, lambda c: c != ""), lambda c, i: weigh(c.cast("int"), i)), F.lit(0), lambda a, x: a + x
    )


def _refilled(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""
    step = lambda at, c: F.when(
        c.rlike("[0-9]"),
        F.struct(F.concat(at["out"], F.substring(digits, at["next"], F.lit(1))).alias("out"), (at["next"] + 1).alias("next")),
    ).otherwise(F.struct(F.concat(at["out"], c).alias("out"), at["next"].alias("next")))
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    return F.aggregate(F.split(pattern, ""), start, step, lambda at: at["out"])


def _padded(number: Column, width) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _card(found: Column, key: Column) -> Column:
    """Keeps the first digit, which names the card network, and permutes the rest; the check digit follows."""
    digits = F.regexp_replace(found, "[^0-9]", "")

    def changed(d: Column) -> Column:
        size = F.length(d)
        body = F.substring(d, F.lit(2), size - 2)
        # Eleven digits are permuted as one number; further ones are shifted by digits drawn from it.
        head = _padded(feistel(F.substring(body, 1, 11).cast("long"), 10**5, 10**6, F.concat(key, F.lit("card"))), 11)
        tail = F.substring(body, F.lit(12), F.greatest(size - 13, F.lit(0)))
        shifts = F.sha2(F.concat(key, F.lit("tail"), head), 256)
        moved = F.array_join(
            F.transform(
                F.filter(F.split(tail, ""), lambda c: c != ""),
                lambda c, i: F.pmod(c.cast("int") + _number(F.substring(shifts, i * 4 + 1, F.lit(4))), F.lit(10)).cast("string"),
            ),
            "",
        )
        start = F.concat(F.substring(d, 1, 1), head, moved)
        return F.transform(F.array(start), lambda s: F.concat(s, F.pmod(-_luhn_sum(s, 0), F.lit(10)).cast("string")))[0]

    valid = (F.length(digits).between(13, 19)) & (F.pmod(_luhn_sum(digits, 1), F.lit(10)) == 0)
    return F.when(valid, _refilled(found, F.transform(F.array(digits), changed)[0])).otherwise(found)


def _phone(found: Column, key: Column) -> Column:
    """Permutes area, exchange and line; codes that start with 2 to 9 still do, and so do those with 0 or 1."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    local = F.right(digits, F.lit(10))
    area, exchange, line = (F.substring(local, at, n).cast("long") for at, n in ((1, 3), (4, 3), (7, 4)))
    first = lambda code: F.when(code < 200, 0).otherwise(200)
    root = lambda code: F.when(code < 200, 1).otherwise(2)  # of the number of such codes, in 200s
    exchanges = 200 * root(exchange) * root(exchange)
    value = ((area - first(area)) * exchanges + exchange - first(exchange)) * 10_000 + line
    back = lambda v: F.concat(
        F.substring(digits, F.lit(1), F.length(digits) - 10),
        _padded(F.floor(v / (exchanges * 10_000)) + first(area), 3),
        _padded(F.pmod(F.floor(v / 10_000), exchanges) + first(exchange), 3),
        _padded(F.pmod(v, F.lit(10_000)), 4),
    )
    side = 20_000 * root(area) * root(exchange)
    permuted = feistel(value, side, side, F.concat(key, F.lit("phone")))
    return _refilled(found, F.transform(F.array(permuted), back)[0])


def _ip(found: Column, key: Column) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    back = lambda v: F.concat_ws(".", *(F.pmod(F.floor(v / 256**i), F.lit(256)).cast("string") for i in (3, 2, 1, 0)))
    permuted = feistel(value, 2**16, 2**16, F.concat(key, F.lit("ip")))
    return F.when(F.forall(parts, lambda p: p < 256), F.transform(F.array(permuted), back)[0]).otherwise(found)


def _date(found: Column, key: Column) -> Column:
    """Permutes the days from 1900 to 2062, which are 243 times 245."""
    day = F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date")
    first = F.lit("1900-01-01").cast("date")
    permuted = feistel(F.datediff(day, first).cast("long"), 243, 245, F.concat(key, F.lit("date")))
    known = day.isNotNull() & (day < F.lit("2063-01-01").cast("date"))
    return F.when(known, F.date_add(first, permuted.cast("int")).cast("string")).otherwise(found)


def _digest(found: Column, key: Column) -> Column:
    return F.sha2(F.concat(key, found), 256)


def _email(found: Column, key: Column) -> Column:
    address = F.lower(found)
    return F.concat(F.lit("u"), F.substring(_digest(address, key), 1, 14), F.lit("@"), F.substring_index(found, "@", -1))


def _secret(found: Column, key: Column) -> Column:
    """Keeps what announces the credential; the credential keeps its length up to 64, and capitals."""
    value = F.regexp_extract(found, r"(?i)^(?:AKIA|password=|[a-z_]+ ?= ?\")(.*?)\"?$", 1)
    new = F.substring(_digest(value, key), F.lit(1), F.length(value))
    return F.replace(found, value, F.when(value == F.upper(value), F.upper(new)).otherwise(new))


_CHANGES = {"email": _email, "secret": _secret, "ip": _ip, "date": _date, "phone": _phone, "card": _card}


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col``, and ``n_pseudonyms``, how many values were replaced.

    The same ``key`` gives the same pseudonyms in every run; another key gives unrelated ones.
    Numbers that fail their check (card check digit, address parts, calendar) stay as they are.  A
    null text stays null, with a count of 0.  Other columns and repeated rows are kept, but a column
    that already has the name ``n_pseudonyms`` is replaced.  Whoever has the key can undo the change.
    """
    every = "|".join(PATTERNS.values())
    secret = F.lit(key)

    def changed(found: Column) -> Column:
        out = found
        for name, change in reversed(_CHANGES.items()):
            out = F.when(found.rlike(f"^(?:{PATTERNS[name]})$"), change(found, secret)).otherwise(out)
        return out

    text = F.col(text_col)
    between = F.split(text, every, -1)
    return (
        docs.withColumn("__found", F.regexp_extract_all(text, F.lit(every), F.lit(0)))
        .withColumn("__new", F.transform("__found", changed))
        .withColumn(
            "n_pseudonyms",
            F.coalesce(F.size(F.filter(F.arrays_zip("__found", "__new"), lambda x: x["__found"] != x["__new"])), F.lit(0)),
        )
        .withColumn(
            text_col,
            F.when(F.size("__found") == 0, text).otherwise(
                F.array_join(F.zip_with(between, F.concat("__new", F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
            ),
        )
        .drop("__found", "__new")
    )


def session_key(spark: SparkSession) -> str:
    """The key set as ``spark.shoplytics.pseudonymKey``, or a new random one that is kept nowhere.

    Set it to link values across runs.  Without it, values are linked within one run only, and
    nobody can undo the change.
    """
    return spark.conf.get("spark.shoplytics.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with its personal data replaced by pseudonyms."""
    return pseudonymize(read_table(spark, tables_dir, "documents").select("doc_id", "text"), session_key(spark))
