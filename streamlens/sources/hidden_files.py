"""Reader for hidden files (underscore or dot prefix), which Spark's file sources skip."""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from streamlens.sinks.tables import create_local_df
from streamlens.storage import Location

_CHARACTERS_PER_BATCH = 4 * 1024 * 1024


def read_hidden_contents(
    folder: Location, paths: list[str], as_lines: bool
) -> DataFrame:
    """Read hidden files on the executors using PyArrow.

    Returns one ``path, written_ts, split_start, content`` row per line or file.
    """
    folder_uri = folder.uri()

    def read_chunks(fs: FileSystem, path: str) -> Iterator[list]:
        with fs.open_input_stream(path, "detect" if as_lines else None) as stream:
            if not as_lines:
                yield [stream.read()]
                return
            text_stream = io.TextIOWrapper(stream, "utf-8-sig", "replace")
            while lines := text_stream.readlines(_CHARACTERS_PER_BATCH):
                yield [line.removesuffix("\n") for line in lines]

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            written_ts = fs.get_file_info(f"{root}/{path}").mtime_ns // 1_000_000
            metadata = {"path": path, "written_ts": written_ts, "split_start": 0}
            for chunk in read_chunks(fs, f"{root}/{path}"):
                columns = {
                    name: pa.repeat(value, len(chunk))
                    for name, value in metadata.items()
                }
                yield pa.record_batch({**columns, "content": chunk})

    paths_df = create_local_df(folder.spark, zip(paths), "path string")
    content_ddl = "content string" if as_lines else "content binary"
    return paths_df.mapInArrow(
        read_files, f"path string, written_ts long, split_start long, {content_ddl}"
    )
