"""Text expressions: name keys, percentage text and HTML entity decoding."""

from __future__ import annotations

import html
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _accent_folding_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for the Latin blocks of Unicode.

    Built from the Unicode database by rule: a letter is folded when its
    canonical decomposition is one base letter followed by combining marks.
    Together with removing free-standing combining marks this equals
    decomposing a text and dropping its accents.
    """
    src, dst = [], []
    blocks = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for lo, hi in blocks:
        for cp in range(lo, hi):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            base = "".join(c for c in decomposed if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _accent_folding_table()


# Every white-space character of the Basic Multilingual Plane, by Unicode's rule.
_WHITE_SPACE = "".join(chr(cp) for cp in range(0x10000) if chr(cp).isspace())


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def strip_accents(c: str | Column) -> Column:
    """Fold accented letters to their base letter, precomposed or decomposed."""
    return F.regexp_replace(F.translate(_col(c), _FOLD_SRC, _FOLD_DST), r"\p{M}+", "")


@pandas_udf(StringType())
def _compose(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def composed_name(c: str | Column) -> Column:
    """A name without surrounding white space and with composed accents; case and accents stay.

    Only texts with characters from U+0300 on can change and go to Python.
    """
    trimmed = trim_space(c)
    other = F.when(trimmed.rlike(r"[^\x{0}-\x{2FF}]"), trimmed)
    return F.coalesce(_compose(other), trimmed)


def name_key(c: str | Column) -> Column:
    """Normalised name: trimmed, upper case and without accents.

    ' éva', 'Éva' (either composed or decomposed) and 'EVA' all give 'EVA'.
    """
    return strip_accents(F.upper(trim_space(c)))


def category_label(c: str | Column) -> Column:
    """Categories compare trimmed and in lower case."""
    return F.lower(trim_space(c))


def int_div(num: Column, den: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``); NULL on a 0 divisor."""
    return F.when(den != 0, F.call_function("div", num.cast("bigint"), den.cast("bigint")))


def truncated_percent(numerator: Column, base: Column) -> Column:
    """(100 * numerator) divided by base, truncated toward zero; NULL on a 0 base."""
    return int_div(numerator.cast("bigint") * F.lit(100), base)


def percent_text(p: Column) -> Column:
    """Whole percentage as right-aligned four characters followed by '%'.

    -1 gives '  -1%', 24 gives '  24%'; a value above 999 in size cannot be
    written in four characters and shows as ' ###%' or '-###%'.
    """
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p > 999, F.lit(" ###%"))
        .when(p < -999, F.lit("-###%"))
        .otherwise(F.concat(F.lpad(p.cast("string"), 4, " "), F.lit("%")))
    )


@pandas_udf(ArrayType(StringType()))
def _unescape_arrays(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else [html.unescape(x) if isinstance(x, str) else x for x in v])


def decode_entities_in(texts: Column) -> Column:
    """Array of texts with HTML character references decoded (&Eacute;, &#233;, &#xE9;).

    Only the texts that contain '&' go to the vectorised Python helper, and
    an array without any is not sent at all; the others stay on the JVM.
    The result holds the plain texts first, then the decoded ones.
    """
    coded = F.filter(texts, lambda t: t.contains("&"))
    plain = F.filter(texts, lambda t: ~t.contains("&"))
    decoded = _unescape_arrays(F.when(F.size(coded) > 0, coded))
    return F.concat(plain, F.coalesce(decoded, F.array().cast(ArrayType(StringType()))))
