"""Column expressions shared by every operator.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that count as white space when trimming text: the ASCII ones,
# the no-break space and the other Unicode space separators.
WHITESPACE = (
    " \t\n\r\f\v\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
    "\u001c\u001d\u001e\u001f"
)
WS_CLASS = "[" + WHITESPACE + "]"

# A decimal number with optional sign, point and exponent; no thousands
# separators, no decimal comma, no trailing type letters.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number, optionally written with a zero fraction (2019 or 2019.0).
WHOLE_PATTERN = r"^[+-]?[0-9]+([.]0*)?$"
# ISO dates and date-times (2020-01-31, 2020-01-31T10:00, 2020-01-31 10:00:05.5).
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)

# Year bounds used by the validity rules.
MIN_YEAR = 1900
MAX_YEAR = 2025
MAX_FILTER_YEAR = 2026


def col(name: str) -> Column:
    """Column reference that is safe for names with dots or spaces."""
    return F.col(quote(name))


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space, no-break space included."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_str(c: Column) -> Column:
    """Trimmed text with blank turned into null."""
    return F.nullif(trim_ws(c), F.lit(""))


def norm_key(c: Column) -> Column:
    """Trimmed, lower-cased text key; blank becomes null."""
    return F.nullif(F.lower(trim_ws(c)), F.lit(""))


def safe_div(a: Column, b: Column) -> Column:
    """a / b as a double, null for a null operand or a zero divisor."""
    return F.try_divide(a.cast("double"), F.nullif(b.cast("double"), F.lit(0.0)))


def pct(a: Column, b: Column) -> Column:
    """100 * a / b, null for a null operand or a zero divisor."""
    return F.lit(100.0) * safe_div(a, b)


def pct_change(cur: Column, prev: Column) -> Column:
    """Percent change from prev to cur; null for a null or zero prev."""
    return F.lit(100.0) * safe_div(cur - prev, prev)


def round_half_even(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, ties to even, as NumPy and pandas do."""
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def parse_number(c: Column) -> Column:
    """The number a text states, else null (so 'n/a', '12d' and '3,5' give null)."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_whole(c: Column) -> Column:
    """The integer a whole-number text states, else null ('2019Q1' gives null)."""
    t = trim_ws(c)
    return F.when(t.rlike(WHOLE_PATTERN), F.regexp_replace(t, r"[.]0*$", "").try_cast("int"))


def valid_year(c: Column, lo: int = MIN_YEAR, hi: int = MAX_YEAR) -> Column:
    return c.isNotNull() & c.between(lo, hi)


def is_numeric_type(dt: T.DataType, with_boolean: bool = False) -> bool:
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                       T.FloatType, T.DoubleType, T.DecimalType)):
        return True
    return with_boolean and isinstance(dt, T.BooleanType)


def is_floating_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_temporal_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType))


def columns_of(df: DataFrame, pred) -> list[str]:
    return [f.name for f in df.schema.fields if pred(f.dataType)]


def double_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Floating measure columns in table order."""
    skip = set(exclude)
    return [n for n in columns_of(df, is_floating_type) if n not in skip]


def first_match(name_col: Column, rules: Sequence[tuple[str, Sequence[str]]],
                default: str | None) -> Column:
    """Label of the first rule with a keyword contained in the lower-cased name."""
    lowered = F.lower(name_col)
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = lowered.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def threshold_label(score: Column, bands: Sequence[tuple[float, str]], last: str) -> Column:
    """Label by the first band whose lower bound the score is strictly above."""
    expr = None
    for bound, label in bands:
        cond = score > F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(last))
