"""Layouts define how a table's rows are bucketed, sorted and split into chunks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdelta.columns import FIRST_LABEL, LAST_LABEL
from snapdelta.errors import SpecError
from snapdelta.functions.buckets import (
    BUCKET_NAMES,
    KEY_FUNCTIONS,
    KeyFunction,
    identity,
)
from snapdelta.functions.names import quoted

DEFAULT_CHUNK_LENGTH = 250_000


@dataclass(frozen=True)
class Bucket:
    """A bucket column `name`, derived by applying `function` to the column `key`."""

    name: str
    key: str
    function: KeyFunction = identity

    @classmethod
    def by_function_name(cls, key: str, function_name: str | None) -> Bucket:
        """Create a bucket for `key` using a registered key function, or `identity` if `function_name` is None."""
        key_function = (
            identity if function_name is None else KEY_FUNCTIONS[function_name]
        )
        return cls(BUCKET_NAMES.get(function_name, f"{key}_bucket"), key, key_function)

    @property
    def kind(self) -> str:
        """The name of the key function, or 'custom' if it is not registered."""
        return KEY_FUNCTIONS.name_of(self.function) or "custom"

    def value(self) -> Column:
        """Return the expression that computes each row's bucket value."""
        return self.function(F.col(quoted(self.key)))


@dataclass(frozen=True)
class Layout:
    """Groups rows by `buckets`, sorts them by `keys` and splits them into chunks of up to `max_chunk_length` rows.

    Bucketing a key is optional. A layout with no buckets range-partitions the whole table.
    """

    name: str
    keys: tuple[str, ...]
    buckets: tuple[Bucket, ...] = ()
    descending: bool = True
    max_chunk_length: int = DEFAULT_CHUNK_LENGTH

    def __post_init__(self):
        if not self.keys:
            raise SpecError(f"layout {self.name!r} has no keys")
        if self.max_chunk_length < 1:
            raise SpecError(f"layout {self.name!r} needs a chunk length above 0")
        if unknown_keys := [
            bucket.key for bucket in self.buckets if bucket.key not in self.keys
        ]:
            raise SpecError(
                f"layout {self.name!r} buckets by {unknown_keys}, which are not among its keys"
            )
        names = [*self.keys, *self.bucket_names]
        if len(set(names)) < len(names):
            raise SpecError(
                f"layout {self.name!r} uses a name twice among its keys and buckets: {names}"
            )

    @property
    def bucket_names(self) -> list[str]:
        return [bucket.name for bucket in self.buckets]

    @property
    def lowest_label(self) -> str:
        """The name of the label column that holds a chunk's minimum key."""
        return LAST_LABEL if self.descending else FIRST_LABEL

    @property
    def highest_label(self) -> str:
        """The name of the label column that holds a chunk's maximum key."""
        return FIRST_LABEL if self.descending else LAST_LABEL

    def sort_order(self) -> list[Column]:
        """Return the sort expressions for rows within a chunk."""
        return self.ordered(*self.keys)

    def ordered(self, *columns: str) -> list[Column]:
        """Return sort expressions for `columns` in the layout's sort direction."""
        return [
            F.desc(name) if self.descending else F.asc(name)
            for name in map(quoted, columns)
        ]
