"""Feature extraction from the catalogue's free-text columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    reflect,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    translate,
)

# Catalogue conventions: the "theatrical version" marker in film names, the length of a franchise key,
# the tag list separator, and the duration units.
FILM_MARKER = "劇場版"
FRANCHISE_PREFIX_LENGTH = 4
TAG_SEPARATOR = ", "
HOUR_UNIT = "hr"
MINUTE_UNIT = "min"


def normalize_nfkc(text: Column) -> Column:
    """Normalize text to Unicode NFKC in the JVM, using Spark's bundled ICU library. Null becomes an empty string."""
    return reflect(
        lit("com.ibm.icu.text.Normalizer"),
        lit("compose"),
        coalesce(text, lit("")),
        lit(True),
    )


def franchise_key(name: Column) -> Column:
    """Return the first four characters of a name's first word, or null if it has none. Sequels and films share a key.

    Lowercasing runs before normalization, so uppercase letters produced by normalization (™ to TM) are kept.
    """
    without_marker = replace(name, lit(FILM_MARKER))
    trimmed = regexp_replace(without_marker, r"(?U)\A\s+", "")
    return regexp_substr(
        normalize_nfkc(lower(trimmed)), lit(rf"(?U)\A\S{{1,{FRANCHISE_PREFIX_LENGTH}}}")
    )


def normalize_digits(text: Column) -> Column:
    return translate(text, "０１２３４５６７８９", "0123456789")


def first_year(aired: Column) -> Column:
    """Extract the first four consecutive digits as a number, or null if there is no match."""
    return regexp_extract(normalize_digits(aired), "[0-9]{4}", 0).try_cast("double")


def duration_minutes(duration: Column) -> Column:
    """Parse text like "1 hr. 42 min." into minutes. A unit must be followed by a character; a missing part is 0."""

    def extract_amount(unit: str) -> Column:
        digits = regexp_extract(
            normalize_digits(duration), rf"(?<![0-9])([0-9]++) {unit}[^\n]", 1
        )
        return coalesce(digits.try_cast("double"), lit(0.0))

    return extract_amount(HOUR_UNIT) * 60 + extract_amount(MINUTE_UNIT)


def split_tags(tag_list: Column) -> Column:
    """Split a tag list into an array without trimming, keeping empty and duplicate tags."""
    return split(tag_list, TAG_SEPARATOR)
