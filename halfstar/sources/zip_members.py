"""Zip member decompression, run in Python workers on the executors.

Compressed members are not splittable, so a single task streams each archive in one pass. It emits
small blocks of complete lines, which Spark then repartitions for splitting and parsing.
"""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

BLOCK_BYTES = 32 << 10
BLOCKS_PER_BATCH = 256

SUMMARY_SCHEMA = pa.schema(
    {"n_rating_lines": pa.int64(), "n_movie_lines": pa.int64(), "problem": pa.string()}
)
# Each archive ends with a trailer row that has a null `member` and either `problem` or `digest`.
BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "member": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
        "problem": pa.string(),
        "digest": pa.string(),
    }
)

# Exceptions that `zipfile` raises for corrupt, encrypted or unsupported archives.
_UNREADABLE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def summarize_archive(content: bytes) -> dict:
    """Fully read the ratings and movies members and return their line counts or the error."""
    line_counts: Counter[str] = Counter()
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for entry in _data_entries(archive):
                line_counts[_base_name(entry)] += sum(
                    map(_count_lines, _line_blocks(archive, entry))
                )
    except _UNREADABLE_ERRORS as error:
        return _error_summary(error)
    return {
        "n_rating_lines": line_counts.get(RATINGS_MEMBER),
        "n_movie_lines": line_counts.get(MOVIES_MEMBER),
    }


def unpack(
    open_file: Callable[[str], BinaryIO] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decompress (`archive_id`, `file_name`, `content`) rows to bounded batches of text blocks."""

    def open_stream(file_name: str, content: bytes | None) -> BinaryIO:
        return (
            open_file(file_name)
            if open_file and content is None
            else io.BytesIO(content)
        )

    blocks = (
        {"archive_id": archive_id.as_py(), "file_name": file_name.as_py(), **block}
        for batch in batches
        for archive_id, file_name, content in zip(*batch.columns, strict=True)
        for block in _text_blocks(open_stream(file_name.as_py(), content.as_py()))
    )
    while block_batch := list(islice(blocks, BLOCKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(block_batch, BLOCK_SCHEMA)


def _text_blocks(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's text blocks, followed by its trailer row.

    Entries with the same path are treated as one member with continuous line numbers.
    """
    line_counts: Counter[str] = Counter()
    digest = hashlib.sha256()
    try:
        with stream, zipfile.ZipFile(stream) as archive:
            for entry in _data_entries(archive):
                member = entry.filename
                for block in _line_blocks(archive, entry):
                    text = block.decode("utf-8", errors="replace")
                    yield {
                        "member": member,
                        "first_line_no": line_counts[member] + 1,
                        "text": text,
                    }
                    line_counts[member] += _count_lines(block)
                    digest.update(f"{member!a} {len(block)}\n".encode() + block)
    except _UNREADABLE_ERRORS as error:
        yield _error_summary(error)
    else:
        yield {"digest": digest.hexdigest()}


def _line_blocks(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[bytes]:
    """Yield blocks of complete, LF-separated lines with the final line ending removed."""
    with archive.open(entry) as stream:
        while block := stream.read(BLOCK_BYTES) + stream.readline():
            yield block.replace(b"\r\n", b"\n").removesuffix(b"\n")


def _data_entries(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    member_names = (RATINGS_MEMBER, MOVIES_MEMBER)
    return [entry for entry in archive.infolist() if _base_name(entry) in member_names]


def _base_name(entry: zipfile.ZipInfo) -> str:
    return entry.filename.rpartition("/")[2]


def _count_lines(block: bytes) -> int:
    return block.count(b"\n") + 1


def _error_summary(error: Exception) -> dict:
    return {"problem": f"{type(error).__name__}: {error}"}
