"""Column expressions shared by the operators.  All are built-in Spark functions (codegen, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE = "decimal(38,6)"
COST = "decimal(38,2)"

# Characters that an email part may not contain: '@' and every character Python's str.isspace()
# accepts (ASCII blanks, the separators U+001C-U+001F, NEL, no-break space, the Unicode space
# separators, line and paragraph separators).  Written out so Java and RE2 regexes agree exactly.
EMAIL_EXCLUDED = (
    "@\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
_PART = f"[^{EMAIL_EXCLUDED}]+"
# Full-match body: local@domain.tld, tolerating one trailing line feed.
EMAIL_BODY = f"{_PART}@{_PART}\\.{_PART}\\n?"
# Anchored form for Java's find()-style rlike.
EMAIL_PATTERN = f"\\A{EMAIL_BODY}\\z"


def email_is_valid(col: str | Column) -> Column:
    """True when the address has the form X@X.X; NULL input gives NULL (callers treat it as a failure)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(EMAIL_PATTERN)


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price", discount: str = "discount") -> Column:
    """quantity * price * (1 - discount) as an exact decimal(38,6); any NULL operand gives NULL."""
    return (F.col(quantity) * F.col(unit_price) * (F.lit(1) - F.col(discount))).cast(REVENUE)


def line_cost(quantity: str = "quantity", unit_cost: str = "unit_cost") -> Column:
    """quantity * product cost, undiscounted, as decimal(38,2)."""
    return (F.col(quantity) * F.col(unit_cost)).cast(COST)


def year_month(date_col: str | Column) -> Column:
    """'yyyy-MM' label of a date, independent of the session time zone."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def calendar_months_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed difference in calendar months (31 July -> 1 August is 1), as int."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), F.when(d != 0, d.cast("double")))


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """Like :func:`ratio` but 0.0 instead of NULL."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def round_half_even(col: Column, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals with ties to even (6.25 -> 6.2)."""
    scale = float(10**digits)
    return F.rint(col * scale) / scale


def violations(predicate: Column) -> Column:
    """Count rows where a value rule does not hold; a NULL outcome counts as a violation."""
    return F.count_if(~F.coalesce(predicate, F.lit(False)))
