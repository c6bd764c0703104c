"""Exceptions raised before an operation can corrupt data."""


class SpecError(ValueError):
    """A dataset spec, column mapping or layout is invalid."""


class SchemaMismatchError(ValueError):
    """Two datasets that must share a schema have different columns or types."""


class StoreError(RuntimeError):
    """A store operation cannot be completed, such as reading a version that does not exist."""
