"""Scalar column helpers.

Ratios are computed in decimal arithmetic and rounded half-up, so that results do not depend on
floating-point summation order; they are returned as double at the output boundary.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded(c, scale: int = 2) -> Column:
    """Half-up rounding through decimal, returned as double (null stays null)."""
    return F.round(_col(c).cast("decimal(38,12)"), scale).cast("double")


def ratio(num, den, scale: int | None = 2, factor: float | int = 1) -> Column:
    """factor * num / den, null when den is 0 or null; exact decimal division."""
    n = _col(num).cast("decimal(38,10)")
    if factor != 1:
        n = n * F.lit(factor).cast("decimal(10,2)")
    d = _col(den).cast("decimal(38,10)")
    q = F.try_divide(n, F.nullif(d, F.lit(0)))
    if scale is None:
        return q.cast("double")
    return F.round(q, scale).cast("double")


def pct(num, den, scale: int | None = 2) -> Column:
    """100 * num / den with the ratio rules."""
    return ratio(num, den, scale, factor=100)


def quotient(num, den, factor: int = 1) -> Column:
    """factor * num / den as an unrounded double, null when den is 0 or null."""
    return F.try_divide(factor * _col(num).cast("double"), _col(den).cast("double"))


def exact_mean(c) -> Column:
    """Mean of non-null values as an exact decimal (aggregate expression)."""
    x = _col(c)
    return F.try_divide(F.sum(x).cast("decimal(38,10)"), F.nullif(F.count(x), F.lit(0)))


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only (tabs and line breaks are content)."""
    return F.btrim(_col(c), F.lit(" "))


def collapse_spaces(c) -> Column:
    """Every run of white space (incl. Unicode spaces and line breaks) to one space, trimmed."""
    return F.trim(F.regexp_replace(_col(c), r"[\s\p{Z}\x{FEFF}]+", " "))


def title_case(c) -> Column:
    """Capitalise each run of letters or digits and lower-case the rest ("pau d'alho" -> "Pau D'Alho").

    Spark's ``initcap`` only breaks words at spaces; here the value is cut into alternating runs
    of letters/digits and other characters, and each run is capitalised on its own.
    """
    parts = F.regexp_extract_all(_col(c), F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    return F.when(_col(c).isNull(), None).otherwise(
        F.array_join(F.transform(parts, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                             F.lower(F.substring(w, 2, 1 << 30)))), "")
    )


def _strip_accents(values):
    import unicodedata

    def fold(v):
        if v is None:
            return None
        d = unicodedata.normalize("NFD", v.lower())
        d = "".join(ch for ch in d if not unicodedata.combining(ch))
        return " ".join(d.split())

    return values.map(fold)


@F.pandas_udf(T.StringType())
def _fold_city(s: pd.Series) -> pd.Series:
    return _strip_accents(s)


def normal_city(c) -> Column:
    """Lower case, accents removed (NFD, combining marks dropped), white-space runs to one space.

    A vectorised pandas UDF, because Spark SQL has no Unicode decomposition; apply it to distinct
    values only, since place names repeat heavily.
    """
    return _fold_city(_col(c))


def money_text(c, currency: str = "R$") -> Column:
    """Short money text: 'R$ 1.23M', 'R$ 45.6K', 'R$ 789' (null stays null)."""
    x = _col(c).cast("double")
    a = F.abs(x)
    body = (F.when(a >= 1e6, F.concat(F.format_number(x / 1e6, 2), F.lit("M")))
            .when(a >= 1e3, F.concat(F.format_number(x / 1e3, 1), F.lit("K")))
            .otherwise(F.format_number(x, 0)))
    return F.when(x.isNotNull(), F.concat(F.lit(currency + " "), body))


def signed_pct_text(c, scale: int = 1) -> Column:
    """'+4.2%' / '-3.0%'; 'n/a' when null."""
    x = _col(c).cast("double")
    return F.when(x.isNull(), F.lit("n/a")).otherwise(
        F.concat(F.when(x >= 0, F.lit("+")).otherwise(F.lit("")), F.format_number(x, scale), F.lit("%")))
