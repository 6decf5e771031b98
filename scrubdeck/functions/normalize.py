"""Label normalisers, as native Spark expressions (no Python UDF).

``normalize_brand_label`` turns a free-typed maker name into its lookup form:
lower case, with white space and the characters U+002C..U+005F (comma through
underscore: punctuation, digits, capitals' code range) folded into single
spaces, trimmed.  ``normalize_model_key`` keeps only ``a-z``, ``0-9`` and ``+``.

Both compile to one ``regexp_replace`` each, so they stay inside whole-stage
code generation and Catalyst can fold them into the surrounding projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: the ASCII controls
# TAB..CR, the separators U+001C..U+001F, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE
# MARK, EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")

# Characters a brand label turns into spaces: ',' (U+002C) through '_' (U+005F).
BRAND_SEPARATOR_CLASS = r"\x{2c}-\x{5f}"

BRAND_FOLD_PATTERN = f"[{WHITESPACE_CLASS}{BRAND_SEPARATOR_CLASS}]+"

# A model key keeps these characters only.
MODEL_KEY_DROP_PATTERN = r"[^a-z0-9+]+"

# The form every reachable model key has.
MODEL_KEY_FORM = r"^[a-z0-9+]+$"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_brand_label(c, separators: str = BRAND_SEPARATOR_CLASS) -> Column:
    """Lower-case ``c``, fold white space and separator characters into one space, trim.

    Null stays null; a value made only of separators becomes ``''``.
    ``separators`` is a regex character-class body; the default is U+002C..U+005F.
    """
    pattern = f"[{WHITESPACE_CLASS}{separators}]+"
    return F.trim(F.regexp_replace(F.lower(_as_column(c)), F.lit(pattern), F.lit(" ")))


def normalize_model_key(c) -> Column:
    """Lower-case ``c`` and delete everything but ``a-z0-9+``; empty becomes null."""
    kept = F.regexp_replace(F.lower(_as_column(c).cast("string")),
                            F.lit(MODEL_KEY_DROP_PATTERN), F.lit(""))
    return F.nullif(kept, F.lit(""))

