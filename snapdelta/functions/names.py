"""Helpers for quoting column names and sanitizing them for Parquet."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters reserved in Parquet schemas, in addition to the space.
RESERVED_CHARACTERS = ",;{}()="


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, including dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def clean_name(name: str) -> str:
    """Lowercase a name, replace spaces with underscores and remove reserved characters."""
    return name.lower().translate(str.maketrans(" ", "_", RESERVED_CHARACTERS))


def clean_name_column(name: Column) -> Column:
    """Apply the `clean_name` rules to a column of names. The collation avoids depending on the JVM locale."""
    lowercased = F.collate(F.lower(F.collate(name, "UTF8_LCASE")), "UTF8_BINARY").cast(
        "string"
    )
    return F.translate(lowercased, " " + RESERVED_CHARACTERS, "_")
