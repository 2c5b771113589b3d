"""Naming rules for files, folders and columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventsluice.functions.reuse import built_once

# Writers use these prefixes to mark files that readers should skip.
HIDDEN_PREFIXES = ("_", ".")

_SLUG_LENGTH = 40


def is_hidden(file_name: Column) -> Column:
    underscore, dot = HIDDEN_PREFIXES
    return file_name.startswith(underscore) | file_name.startswith(dot)


def folder_name(value: Column) -> Column:
    """Map any string or null to a folder name that is unique even on case-insensitive file systems.

    Short lowercase names are unchanged. Others become a readable slug, a tilde and a digest of the original value.
    """
    slug = F.left(
        F.regexp_replace(F.lower(value), "[^a-z0-9]+", "-"), F.lit(_SLUG_LENGTH)
    )
    return (
        F.when(value.isNull(), "~null")
        .when(
            value.rlike(rf"\A[a-z0-9][a-z0-9.-]{{0,{_SLUG_LENGTH - 1}}}(?<!\.)\z"),
            value,
        )
        .otherwise(F.concat(slug, F.lit("~"), F.left(F.sha2(value, 256), F.lit(32))))
    )


@built_once
def column(name: str) -> Column:
    """Reference a top-level column by name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
