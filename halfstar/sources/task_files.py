"""Direct file I/O for Python tasks running on executors.

Spark loads each binary file as a single value of at most 2 GiB. These streams have no such limit.
They use PyArrow, which accesses local, HDFS, S3, GCS and Azure paths with credentials from the
executor's environment.
"""

import io
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem

from halfstar.storage.folders import Folder

READ_BYTES = 4 << 20


class StorageError(Exception):
    """A storage failure. Not an `OSError`, so readers do not mistake it for file corruption."""


@dataclass(frozen=True)
class TaskFolder:
    uri: str

    @classmethod
    def of(cls, folder: Folder) -> "TaskFolder":
        file_system, path = folder.hadoop()
        uri = file_system.makeQualified(path).toUri().toASCIIString()
        return cls(uri.replace("s3a://", "s3://", 1))

    def open(self, name: str) -> BinaryIO:
        """Open a file as a seekable binary stream."""
        file_system, root = self._place
        return io.BufferedReader(
            _Stream(file_system.open_input_file(f"{root}/{name}")), READ_BYTES
        )

    def write(self, name: str, content: bytes) -> None:
        """Write to a temporary file, then rename it so readers never see a partial file."""
        file_system, root = self._place
        temp_path = f"{root}/.{uuid.uuid4().hex}.part"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        file_system.move(temp_path, f"{root}/{name}")

    @cached_property
    def _place(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)


class _Stream(io.RawIOBase):
    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._file.tell(), self._file.size())[whence]
        if not 0 <= position <= self._file.size():
            raise OSError(f"position {position} lies outside the file")
        return self._file.seek(position)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()
