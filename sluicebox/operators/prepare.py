"""Define feeds declaratively and parse their raw strings into typed, normalised columns."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

VALID, INVALID = "valid", "invalid"


@dataclass(frozen=True)
class Field:
    """Parsing and validation rules for one column of a feed.

    ``read`` parses the raw string, returning null on failure. ``check`` validates the parsed value, and its result
    is stored in a ``<name>_valid`` column. ``default`` replaces null and NaN only after the check has run.
    ``parent`` marks the column as a foreign key and names the feed whose clean rows it must reference.
    """

    name: str
    read: Callable[[Column], Column]
    required: bool = False
    check: Callable[[Column], Column] | None = None
    default: str | float | None = None
    parent: str | None = None

    @property
    def flag(self) -> str:
        return f"{self.name}_valid"


@dataclass(frozen=True)
class Feed:
    """A feed's fields and output tables. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    clean_table: str
    rejected_table: str
    keeps_added_columns: bool = True

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def verdict_table(self) -> str:
        return f"{self.name}_verdicts"

    @property
    def raw_columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [StructField(name, StringType()) for name in self.raw_columns]
        )

    @property
    def checked(self) -> list[Field]:
        return [field for field in self.fields if field.check]

    @property
    def columns(self) -> list[str]:
        """Column names after ``prepare``: the raw columns followed by the validation flags."""
        return [*self.raw_columns, *(field.flag for field in self.checked)]

    @property
    def parents(self) -> dict[str, str]:
        """Mapping from each foreign key column to the name of its parent feed."""
        return {field.name: field.parent for field in self.fields if field.parent}


def cast_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each field from its raw string. Unparseable values become null; other columns pass through."""
    return raw_df.withColumns(
        {field.name: field.read(col(field.name)) for field in feed.fields}
    )


def flag_checks(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``valid``/``invalid`` flag column for each check. Null fails every check."""
    return df.withColumns(
        {
            field.flag: when(field.check(col(field.name)), VALID).otherwise(INVALID)
            for field in feed.checked
        }
    )


def fill_defaults(df: DataFrame, feed: Feed) -> DataFrame:
    """Replace nulls and numeric NaNs in the fields that have a default."""
    defaults = {
        field.name: field.default for field in feed.fields if field.default is not None
    }
    return df.fillna(defaults) if defaults else df


def prepare(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast, normalise, check and fill defaults in batch or streaming data, without dropping or shuffling rows."""
    return fill_defaults(flag_checks(cast_columns(raw_df, feed), feed), feed)
