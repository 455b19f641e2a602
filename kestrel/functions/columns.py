"""Column expressions shared by the jobs; all are built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Added before flooring so that a value meant as an exact tie (0.525 computed
# as 0.52499999...) still rounds up; far below any published precision.
_TIE_EPSILON = 1e-9


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c: str | Column) -> Column:
    """Trimmed id; empty becomes NULL."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def clean_text(c: str | Column) -> Column:
    """Trimmed text; empty becomes NULL."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, stable at computed ties."""
    scale = float(10 ** digits)
    x = col_(c)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5 + _TIE_EPSILON) / scale


def sign_int(c: str | Column) -> Column:
    return F.signum(col_(c)).cast("int")


def contains_any(c: str | Column, words: Iterable[str]) -> Column:
    """True when the text contains any of ``words``; NULL text gives false."""
    x = col_(c)
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(F.instr(x, w) > 0, F.lit(False))
    return cond


def first_number(c: str | Column, allow_commas: bool = True) -> Column:
    """First numeric run of a text as a double, NULL when there is none.

    With ``allow_commas`` the run may contain commas, which are dropped
    (``1,234.5万`` gives 1234.5). Otherwise commas are removed from the whole
    text first and the run is digits and dots only.
    """
    x = col_(c)
    if allow_commas:
        run = F.regexp_replace(F.regexp_extract(x, r"[0-9.,]+", 0), ",", "")
    else:
        run = F.regexp_extract(F.regexp_replace(x, ",", ""), r"[0-9.]+", 0)
    return run.try_cast("double")


def text_number(c: str | Column, digits: int = 2) -> Column:
    """First number of a text rounded half up, 0 when the text has none."""
    return F.coalesce(round_half_up(first_number(c), digits), F.lit(0.0))


def bigrams(c: str | Column) -> Column:
    """Array of the distinct two-character runs of a text (empty when shorter)."""
    x = col_(c)
    runs = F.transform(F.sequence(F.lit(1), F.length(x) - 1), lambda i: F.substring(x, i, 2))
    return F.when(F.length(x) >= 2, F.array_distinct(runs)).otherwise(
        F.array().cast("array<string>"))


def decay(values: list[Column], digits: int = 2) -> Column:
    """v0 + v1/2 + v2/3 + v3/4 over hop values, rounded half up.

    Summed in integer twelfths (12v0 + 6v1 + 4v2 + 3v3) and divided once so
    that summation order cannot move a tie.
    """
    weights = [12, 6, 4, 3]
    total = None
    for w, v in zip(weights, values):
        term = F.coalesce(v, F.lit(0)).cast("double") * w
        total = term if total is None else total + term
    return round_half_up(total / 12.0, digits)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def flag_int(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def month_of_version(c: str | Column) -> Column:
    """yyyy-MM of a yyyyMMdd version string."""
    x = col_(c)
    return F.concat_ws("-", F.substring(x, 1, 4), F.substring(x, 5, 2))


# Text that stands for a missing value in the feeds.
MISSING_TEXT = ["null", "NULL", "NaN", "nan", ""]


def normalize_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Treat placeholder text and NaN as missing, then fill each listed column.

    ``defaults`` maps a column to its fill value: 0 for numbers, ``-`` for
    text, the region placeholder for regions. Other columns pass through.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(F.trim(c).isin(MISSING_TEXT), F.lit(None).cast("string")).otherwise(c)
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c)
        if field.name in defaults:
            c = F.coalesce(c, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)
