"""Column helpers for the text rules of the warehouse cleaning steps.

All helpers return ``pyspark.sql.Column`` expressions built from Spark's own
functions, so they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Values that a header-CSV staging step reads back as missing: the empty
# string and the default missing-value tokens of the pandas CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters removed from both ends by ``strip``: every code point with the
# Unicode White_Space property, plus the separators U+001C to U+001F.
STRIP_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A cased character: one with the Unicode Lowercase, Uppercase or Titlecase
# property (Java regular-expression classes).
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null when the value equals one of ``tokens`` exactly (no trimming, case kept)."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def normalize_missing(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens into nulls in every string column of ``df``.

    Non-string columns and column order are unchanged. This is the rule a
    header-CSV staging step applies implicitly, made explicit so that it runs
    once, on the executors, before any cleaning rule. The whole projection is
    one SQL expression list, so building it costs one call however many
    columns and tokens there are.
    """
    token_list = ", ".join(_sql_string(t) for t in tokens)
    exprs = [
        f"CASE WHEN {_quoted(f.name)} IN ({token_list}) THEN NULL ELSE {_quoted(f.name)} END AS {_quoted(f.name)}"
        if isinstance(f.dataType, StringType)
        else _quoted(f.name)
        for f in df.schema.fields
    ]
    return df.selectExpr(*exprs)


def strip(c: Column | str) -> Column:
    """Remove Unicode whitespace (see ``STRIP_CHARS``) from both ends."""
    return F.btrim(_col(c), F.lit(STRIP_CHARS))


# A noncharacter (reserved by Unicode for internal use, never interchanged)
# that marks where a run of cased letters starts while title-casing.
_RUN_MARK = "\ufdd0"


def title_case(c: Column | str) -> Column:
    """Title-case every run of cased letters: first letter up, the rest of the run down.

    Any non-cased character (apostrophe, hyphen, digit, space) ends a run, so
    ``o'NEIL`` gives ``O'Neil`` and ``mary-jane`` gives ``Mary-Jane``, as
    Python's ``str.title`` does; Spark's ``initcap`` alone splits on spaces
    only and would give ``O'neil``. The start of each run is marked with a
    reserved character and a space, ``initcap`` (which title-cases the letter
    after a space and lower-cases the rest) does the casing, and the marks are
    removed again: three built-in string functions, all inside generated code.
    """
    mark = _RUN_MARK + " "
    marked = F.regexp_replace(_col(c), f"(?<![{_CASED}])(?=[{_CASED}])", mark)
    return F.replace(F.initcap(marked), F.lit(mark), F.lit(""))


def capitalize(c: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def flatten_lines(c: Column | str, sep: str = ", ") -> Column:
    """Replace line breaks by ``sep`` so that a multi-line address fits one line."""
    return F.regexp_replace(_col(c), r"\r\n|\r|\n", sep)


def round_money(c: Column | str, digits: int = 2) -> Column:
    """Round half to even to ``digits`` decimals, as Python's ``round`` does."""
    return F.bround(_col(c), digits)


def sql_quote(c: Column | str) -> Column:
    """Render a string as a single-quoted SQL literal, doubling quotes; null gives NULL."""
    c = _col(c)
    return F.coalesce(F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'")), F.lit("NULL"))
