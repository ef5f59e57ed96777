"""Trim and normalize names for comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, java_method, lit, lower, regexp_replace

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; plain ``trim`` removes spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def fold(name: Column | str) -> Column:
    """Normalize a name for comparison: apply NFC, lowercase and collapse whitespace.

    Spark has no Unicode normalization function, so this calls its bundled ICU library.
    """
    nfc_name = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), name, lit(False)
    )
    return regexp_replace(lower(nfc_name), f"[{WHITE_SPACE}]+", " ")
