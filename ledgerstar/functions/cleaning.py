"""Text and code cleaning expressions used by the staging models.

Trimming removes spaces only (Spark's ``trim``), matching how the source
system pads its text.  Code lookups upper-case and trim before matching.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"

# Product code labels: product line, class and style codes and their names.
PRODUCT_LINE_LABELS = {"R": "Road", "M": "Mountain", "T": "Touring", "S": "Standard"}
PRODUCT_CLASS_LABELS = {"L": "Low", "M": "Medium", "H": "High"}
PRODUCT_STYLE_LABELS = {"W": "Women", "M": "Men", "U": "Universal"}

# Pounds to kilograms.
POUND_IN_KG = "0.453592"
# Inches to centimetres.
INCH_IN_CM = "2.54"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: Column | str) -> Column:
    """Trimmed, upper-cased code text."""
    return F.upper(F.trim(_col(c)))


def loose_key(c: Column | str) -> Column:
    """Text compared ignoring case and trailing spaces, as the source collation does."""
    return F.upper(F.rtrim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result as NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def blank_to_default(c: Column | str, default: str = NA) -> Column:
    """Trimmed text; blank or NULL becomes ``default``."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def fill_default(c: Column | str, default, type_name: str | None = None) -> Column:
    """NULL becomes ``default`` (cast to ``type_name`` when given)."""
    lit = F.lit(default)
    if type_name:
        lit = lit.cast(type_name)
    return F.coalesce(_col(c), lit)


def decode(c: Column | str, mapping: Mapping[str, str], default: str = NA) -> Column:
    """Label of a trimmed, upper-cased code; unknown codes give ``default``."""
    code = norm_code(c)
    expr = None
    for key, label in mapping.items():
        expr = (F.when(code == key, F.lit(label)) if expr is None
                else expr.when(code == key, F.lit(label)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def as_flag(c: Column | str) -> Column:
    """Integer flag to boolean: non-zero is true, NULL stays NULL."""
    return _col(c).cast("boolean")


def unknown_member(c: Column | str, sentinel: int = -1) -> Column:
    """NULL keys become the sentinel key of the unknown member."""
    return F.coalesce(_col(c), F.lit(sentinel).cast("bigint"))


def size_in_cm(size: Column | str, unit: Column | str) -> Column:
    """Size in centimetres as text when the unit is inches, else the trimmed size.

    An inch size is multiplied by 2.54, rounded half-up to two places and
    printed without trailing zeros (40 gives '101.6', 50 gives '127').  A
    non-numeric inch size fails the job, since it cannot be converted.
    """
    s = blank_to_null(size)
    inches = norm_code(unit) == "IN"
    converted = F.round(s.cast("decimal(30,10)") * F.lit(INCH_IN_CM).cast("decimal(3,2)"), 2)
    text = converted.cast("decimal(20,2)").cast("string")
    text = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(inches & s.isNotNull(), text).otherwise(F.coalesce(s, F.lit(NA)))


def size_unit(unit: Column | str) -> Column:
    """IN becomes CM, blank or NULL 'N/A', anything else upper-cased."""
    u = norm_code(unit)
    return (F.when(u == "IN", F.lit("CM"))
            .when(u.isNull() | (u == ""), F.lit(NA))
            .otherwise(u))


# Units converted to kilograms, by factor; other units are kept as they are.
KG_FACTORS = {"LB": POUND_IN_KG}


def weight_in_kg(weight: Column | str, unit: Column | str,
                 factors: Mapping[str, str] = KG_FACTORS) -> Column:
    """Weight times its unit's factor to kilograms, rounded to four places; NULL is 0.

    Only the units in ``factors`` are converted (by default pounds); a
    weight in any other unit is kept unchanged.  Pass e.g. ``{"LB":
    POUND_IN_KG, "G": "0.001"}`` to convert grams too.
    """
    w = F.coalesce(_col(weight).cast("decimal(12,4)"), F.lit(0).cast("decimal(12,4)"))
    code = norm_code(unit)
    expr = None
    for u, factor in factors.items():
        scale = len(factor.split(".")[-1]) if "." in factor else 0
        converted = F.round(w * F.lit(factor).cast(f"decimal({max(scale + 1, 7)},{scale})"), 4)
        expr = F.when(code == u, converted) if expr is None else expr.when(code == u, converted)
    return (expr.otherwise(w) if expr is not None else w).cast("decimal(12,4)")


def weight_unit(unit: Column | str) -> Column:
    """Blank or NULL unit gives 'N/A'; any other unit is reported as KG."""
    u = blank_to_null(unit)
    return F.when(u.isNull(), F.lit(NA)).otherwise(F.lit("KG"))


def full_name(title: Column | str, first: Column | str, middle: Column | str,
              last: Column | str, suffix: Column | str) -> Column:
    """Title, first, middle, last and suffix joined by single spaces.

    Optional parts (title, middle, suffix) are trimmed and skipped when
    blank.  A NULL first or last name makes the whole name NULL.
    """
    t = F.coalesce(F.trim(_col(title)), F.lit(""))
    m = F.coalesce(F.trim(_col(middle)), F.lit(""))
    s = F.coalesce(F.trim(_col(suffix)), F.lit(""))
    f = F.trim(_col(first))
    ln = F.trim(_col(last))
    parts = F.concat(
        F.when(t != "", F.concat(t, F.lit(" "))).otherwise(F.lit("")),
        f, F.lit(" "),
        F.when(m != "", F.concat(m, F.lit(" "))).otherwise(F.lit("")),
        ln,
        F.when(s != "", F.concat(F.lit(" "), s)).otherwise(F.lit("")),
    )
    return F.trim(parts)
