"""Name normalization for comparisons that ignore case, surrounding spaces and Unicode form."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, lit, lower, reflect, trim, when

# Text containing only Latin and basic Cyrillic characters is already NFC-normalized.
_MAYBE_NON_NFC_PATTERN = r"[^\x{0000}-\x{02FF}\x{0400}-\x{0482}]"

# Spark has no normalization function, but it ships the ICU library for its collations.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def _normalize_nfc(text: Column) -> Column:
    normalized = reflect(lit(_NORMALIZER_CLASS), lit("compose"), text, lit(False))
    return when(text.rlike(_MAYBE_NON_NFC_PATTERN), normalized).otherwise(text)


def normalize_name(name: Column) -> Column:
    """Normalize a name to NFC, lowercase it using the Unicode root locale, and trim spaces."""
    lowercased = lower(collate(_normalize_nfc(name), "UNICODE"))
    return trim(collate(lowercased, "UTF8_BINARY"))
