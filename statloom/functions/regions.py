"""Helpers for territory labels: regions and their district- and country-level roll-ups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case suffixes that identify country and district labels.
COUNTRY_SUFFIX = "ФЕДЕРАЦИЯ"
DISTRICT_SUFFIX = "ОКРУГ"

# Spellings treated as equivalent when matching labels to official names.
SPELLING_VARIANTS = {"ё": "е", "обл.": "область"}


def is_country(label: Column) -> Column:
    """Return whether the label refers to the whole country."""
    return label.endswith(COUNTRY_SUFFIX)


def is_rollup(label: Column) -> Column:
    """Return whether the label refers to the country or a district, both of which aggregate regional values."""
    return is_country(label) | label.endswith(DISTRICT_SUFFIX)


def is_region(label: Column) -> Column:
    """Return whether the label is not a roll-up. A null label is neither a region nor a roll-up."""
    return ~is_rollup(label)


def normalise_name(label: Column) -> Column:
    """Lower-case a name, standardise its spelling and collapse punctuation to single spaces."""
    name = F.lower(label)
    for variant, canonical in SPELLING_VARIANTS.items():
        name = F.replace(name, F.lit(variant), F.lit(canonical))
    return F.trim(F.regexp_replace(name, r"[^\p{L}\p{Nd}]+", " "))
