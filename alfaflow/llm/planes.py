"""Token-id files stored as byte planes.

A file holds the token ids of many documents, one after another.  The ids are
cut into blocks of a fixed number; a block is transposed so that all lowest
bytes come first, then all second bytes and so on, and each such plane is
compressed with zstandard.  High bytes of token ids repeat a lot, so they
shrink to little on their own.

Layout: ``BPLANES1``, the planes of each block, the index, the index size as 8
little-endian bytes, ``BPLANES1``.  The index is a compressed JSON line with
the number of documents, of ids per block, and the sizes of each block's
planes, followed by the documents' ids and lengths as 64-bit integers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alfaflow.llm.staging import open_store, stage
from alfaflow.llm.tokens import SLICE_BYTES, encoder, slices

MAGIC = b"BPLANES1"
BLOCK_IDS = 1 << 16
NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id in the index


def pack_block(ids: np.ndarray) -> list[bytes]:
    """The four compressed byte planes of a block of ids."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.ZstdCompressor(level=1).compress(p.tobytes()) for p in planes]


def unpack_block(planes: list[bytes]) -> np.ndarray:
    """The ids of a block."""
    raw = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(raw, axis=1)).view("<u4").ravel()


class PlaneWriter:
    """Writes ids block by block, holding no more than one block and one batch."""

    def __init__(self, sink, block_ids: int = BLOCK_IDS):
        self.sink, self.block_ids = sink, block_ids
        self.rest = np.zeros(0, np.uint32)
        self.blocks, self.docs, self.lengths = [], [], []
        sink.write(MAGIC)

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose ids stand one after another in ``ids``."""
        self.docs.append(doc_ids)
        self.lengths.append(lengths)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) - len(ids) % self.block_ids
        for at in range(0, whole, self.block_ids):
            self._block(ids[at:at + self.block_ids])
        self.rest = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        planes = pack_block(ids)
        self.blocks.append(list(map(len, planes)))
        self.sink.write(b"".join(planes))

    def close(self) -> tuple[int, int]:
        """Write the index; return the numbers of documents and ids."""
        if len(self.rest):
            self._block(self.rest)
        docs, lengths = (np.concatenate([np.zeros(0, np.int64), *x]).astype("<i8") for x in (self.docs, self.lengths))
        head = json.dumps({"docs": len(docs), "block_ids": self.block_ids, "blocks": self.blocks}).encode()
        index = zstandard.ZstdCompressor().compress(head + b"\n" + docs.tobytes() + lengths.tobytes())
        self.sink.write(index + len(index).to_bytes(8, "little") + MAGIC)
        return len(docs), int(lengths.sum())


def read_planes(source, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (doc_ids, lengths, ids) for runs of whole documents.

    ``source`` is a seekable file of ``size`` bytes.  A run ends with the block
    in which its last document ends, so memory holds a block and the longest
    document.
    """
    source.seek(size - 16)
    tail = source.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a byte-plane file, or cut short")
    length = int.from_bytes(tail[:8], "little")
    source.seek(size - 16 - length)
    head, _, arrays = zstandard.ZstdDecompressor().decompress(source.read(length)).partition(b"\n")
    index = json.loads(head)
    docs, lengths = np.frombuffer(arrays, "<i8").reshape(2, index["docs"])
    ends = np.cumsum(lengths)
    source.seek(len(MAGIC))
    held, begin, done, seen = np.zeros(0, np.uint32), 0, 0, 0
    for sizes in index["blocks"]:
        held = np.concatenate([held, unpack_block([source.read(n) for n in sizes])])
        seen = done + len(held)
        end = int(np.searchsorted(ends, seen, "right"))
        if end > begin:
            used = int(ends[end - 1]) - done
            yield docs[begin:end], lengths[begin:end], held[:used]
            held, begin, done = held[used:], end, done + used


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the token ids of whole texts in ascending doc_id order.

    Each text is followed by ``end_id``; a null text is empty, a null doc_id
    comes first, and rows with one doc_id stand by text.  Returns the stored
    list of files (part, path, docs, ids), in which part numbers follow the
    order.  A repeated task writes a file under a new name and only the name
    that its successful attempt reports is listed.  ``folder`` must be one
    that all executors reach.
    """
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer, encoding="utf-8").read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        part = TaskContext.get().partitionId()
        writer = sink = None
        path = f"{folder}/ids-{part:06d}-{uuid.uuid4().hex}.planes"
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                if writer is None:
                    files, local = open_store(path)
                    files.create_dir(local.rpartition("/")[0])
                    sink = files.open_output_stream(local)
                    writer = PlaneWriter(sink)
                ids, sizes = encode(texts)
                own = batch.column("doc_id").slice(at, len(texts)).fill_null(NO_ID)
                writer.add(own.to_numpy(), sizes + 1, np.insert(ids, np.cumsum(sizes), end_id))
                at += len(texts)
        if writer:
            n_docs, n_ids = writer.close()
            sink.close()
            yield pa.record_batch([[part], [path], [n_docs], [n_ids]], ["part", "path", "docs", "ids"])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stage(ordered.mapInArrow(run, "part long, path string, docs long, ids long"), "token-files")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Documents of the listed files: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, local = open_store(row["path"])
                start = row["start"]
                with store.open_input_file(local) as source:
                    for docs, lengths, ids in read_planes(source, source.size()):
                        ends = np.concatenate([[0], np.cumsum(lengths)])
                        content = pa.Array.from_buffers(pa.binary(), len(docs), [
                            None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids))])
                        yield pa.record_batch([pa.array(docs, mask=docs == NO_ID), pa.array(start + ends[:-1]),
                                               pa.array(lengths), content], ["doc_id", "start", "n_tokens", "ids"])
                        start += int(ends[-1])
    # One task per file.
    return listed.repartition(max(1, files.count())).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
