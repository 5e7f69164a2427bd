"""Write plain text files to explicit paths, for directory layouts that other tools read."""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pingloom import files
from pingloom.task_files import resolve_uri, whole_file


def write_files(df: DataFrame, root: str, order: Sequence[str] = ()) -> None:
    """Write each row's ``text`` as UTF-8 to its ``file_path`` under ``root``, replacing each file atomically.

    With ``order``, rows sharing a path are concatenated in that order; otherwise each row is one file. A file's rows
    stream through one task without being fully buffered. Failed or retried tasks never leave a file partly written.
    """
    root_uri = files.qualify_path(df.sparkSession, root)

    def concat_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.StringScalar]]:
        path_runs = pc.run_end_encode(batch["file_path"])
        texts = batch["text"]
        texts_by_path = pa.ListArray.from_arrays(
            [0, *path_runs.run_ends.to_pylist()], texts
        )
        return zip(
            path_runs.values.to_pylist(),
            pc.binary_join(texts_by_path, pa.scalar("", texts.type)),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_dir = resolve_uri(root_uri)
        for file_path, chunks in groupby(
            chain.from_iterable(map(concat_by_path, batches)), itemgetter(0)
        ):
            if ".." in file_path.split("/"):
                raise ValueError(f"{file_path} does not lie below {root_dir}")
            with whole_file(file_system, f"{root_dir}/{file_path}") as sink:
                for _, text in chunks:
                    sink.write(text.as_buffer())
        return iter(())

    if order:
        df = df.repartition("file_path").sortWithinPartitions("file_path", *order)
    write_plan = df.select("file_path", "text").mapInArrow(
        write_partition, "file_path string"
    )
    write_plan.write.format("noop").mode("append").save()
