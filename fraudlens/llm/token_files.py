"""Writes the token ids of a corpus to packed binary files and reads any document back by its position."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudlens.llm.batches import with_batch_columns
from fraudlens.llm.packed_ints import PackedReader, PackedWriter
from fraudlens.llm.pieces import PieceEncoder
from fraudlens.llm.staging import new_file_name, open_folder, staged
from fraudlens.session import scratch_path
from fraudlens.sources.tables import read_table

READ_TOKENS = 4_000_000


@cache
def _encoder(tokenizer_path: str) -> PieceEncoder:
    """One encoder per worker process, so that later tasks find the pieces of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return PieceEncoder(lambda pieces: [np.array(e.ids, "<u4").tobytes() for e in
                                        tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the ids of all texts to ``folder`` in ascending id order and return the index of documents.

    The tokenizer file must be a byte-level BPE with the usual split pattern.
    ``end_id`` follows every document; a null or empty text has only that one.
    One file is written per partition. The index has a row per document: id,
    file, file_first (its first token in the file), n_tokens and start (the
    tokens of all documents before it). Equal ids stand next to each other in
    any order, null ids come first. A retried task writes a new file, and the
    index names only files of tasks that ended well.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, name = _encoder(tokenizer_path), None, new_file_name("tokens", ".pfor")
        files, path = open_folder(folder)
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                stream = files.open_output_stream(f"{path}/{name}")
                writer = PackedWriter(stream)
            first, sizes = writer.n, []
            for ids, offsets in encoder.encode(batch.column(1)):
                writer.append(np.insert(ids, offsets[1:], end_id))
                sizes.append(np.diff(offsets) + 1)
            lengths = np.concatenate(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name] * batch.num_rows), pa.array(first + np.cumsum(lengths) - lengths),
                 pa.array(lengths)], ["id", "file", "file_first", "n_tokens"])
        if writer is not None:
            writer.finish()
            stream.close()

    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    in_order = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .repartitionByRange("id").sortWithinPartitions("id"))
    kind = docs.schema[id_col].dataType.simpleString()
    index = staged(in_order.mapInArrow(write, f"id {kind}, file string, file_first long, n_tokens long"), "token-index")
    # One row per file: few enough for a single running sum.
    totals = index.groupBy("file").agg(F.min("id").alias("low"), F.sum("n_tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (index.join(totals.select("file", before.alias("before")), "file")
            .withColumn("start", F.col("before") + F.col("file_first")).drop("before"))


def read_token_files(index: DataFrame, folder: str, ids_col: str = "token_ids") -> DataFrame:
    """Add each document's ids, read from the files by position, as little-endian unsigned 32-bit integers.

    Documents that stand next to each other in a file are fetched by one read.
    """
    def setup():
        files, path = open_folder(folder)

        def read(batch: pa.RecordBatch) -> list:
            names = batch.column("file").to_pylist()
            first = batch.column("file_first").to_numpy()
            end = first + batch.column("n_tokens").to_numpy()
            out, row, opened, reader = [], 0, None, None
            while row < len(names):
                stop = row + 1
                while (stop < len(names) and names[stop] == names[row] and first[stop] == end[stop - 1]
                       and end[stop] - first[row] <= READ_TOKENS):
                    stop += 1
                if names[row] != opened:
                    opened, reader = names[row], PackedReader(files.open_input_file(f"{path}/{names[row]}"))
                values = reader.read(int(first[row]), int(end[stop - 1]))
                out += [values[a:b].tobytes() for a, b in
                        zip((first[row:stop] - first[row]).tolist(), (end[row:stop] - first[row]).tolist())]
                row = stop
            return [pa.array(out, pa.binary())]
        return read

    return with_batch_columns(index, f"{ids_col} binary", setup)


def document_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and report position, size and checksum per document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = scratch_path(spark, "token-files")
    index = write_token_files(read_table(spark, root, "documents"), folder, path, end_id=2)
    return read_token_files(index, folder).select(
        F.col("id").alias("doc_id"), "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
