"""Direct file I/O from Spark tasks, for the few operations that Spark's readers and writers do not support.

Tasks access storage through Arrow's file systems, so executors need credentials in their environment for
S3, GCS or Azure, and libhdfs for HDFS.
"""

import shutil
import sys
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark import cloudpickle

# Pickle this module by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 8 << 20


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(rest, '/:@')}"
    )


def exists(uri: str) -> bool:
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_data_file_names(uri: str) -> list[str]:
    """List the file names in a folder, excluding marker and checksum files."""
    filesystem, path = resolve(uri)
    names = (
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(path))
    )
    return [name for name in names if not name.startswith((".", "_"))]


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """Write a file that becomes visible only on close, using a temporary file and rename or a multipart upload."""
    filesystem, path = resolve(uri)
    folder, write_path = path.rpartition("/")[0], path
    if filesystem.type_name in ("local", "hdfs"):
        filesystem.create_dir(folder)
        write_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        yield stream
    if write_path != path:
        filesystem.move(write_path, path)


def concat_files(part_uris: Sequence[str], target: str, size_bytes: int) -> None:
    """Concatenate the part files into `target` in order. Raise OSError if the total size is not `size_bytes`."""
    with new_file(target) as output_stream:
        for filesystem, path in map(resolve, part_uris):
            with filesystem.open_input_stream(path, compression=None) as input_stream:
                shutil.copyfileobj(input_stream, output_stream, _BUFFER_BYTES)
        if output_stream.tell() != size_bytes:
            raise OSError(
                f"{target} should have {size_bytes} bytes, but its parts have {output_stream.tell()}"
            )
