"""Versioning of large tabular datasets on Spark: load, partition into chunks, diff and publish."""

from snapdelta.datasets import find_dataset
from snapdelta.errors import SchemaMismatchError, SpecError, StoreError
from snapdelta.functions.buckets import KEY_FUNCTIONS, python_key_function
from snapdelta.functions.transforms import TRANSFORMS
from snapdelta.layout import Bucket, Layout
from snapdelta.plans.datasets import publish_dataset, publish_paths
from snapdelta.plans.evolve import publish_schema_change, read_all_versions
from snapdelta.plans.inspection import plan_cleanup
from snapdelta.plans.publish import publish_backlog, publish_version
from snapdelta.plans.revise import publish_changed_chunks, publish_patched, roll_back
from snapdelta.plans.serving import catch_up, fetch_chunks, read_range, tags_at
from snapdelta.plans.summaries import StoredSummary
from snapdelta.schema_change import SchemaChange
from snapdelta.session import build_session
from snapdelta.sources.store import TableStore

__all__ = [
    "KEY_FUNCTIONS",
    "TRANSFORMS",
    "Bucket",
    "Layout",
    "SchemaChange",
    "SchemaMismatchError",
    "SpecError",
    "StoreError",
    "StoredSummary",
    "TableStore",
    "build_session",
    "catch_up",
    "fetch_chunks",
    "find_dataset",
    "plan_cleanup",
    "publish_backlog",
    "publish_changed_chunks",
    "publish_dataset",
    "publish_patched",
    "publish_paths",
    "publish_schema_change",
    "publish_version",
    "python_key_function",
    "read_all_versions",
    "read_range",
    "roll_back",
    "tags_at",
]
