"""Token-id files: every id in the fewest bits that its vocabulary needs.

A file holds whole documents in ascending id order::

    header   5 unsigned 64-bit numbers: MAGIC, bits per id, ids, documents, ids per block
    documents: doc_id (int64), whether it is set (uint8), start of its ids in the file (uint64, one more at the end)
    blocks:  byte offset of each block within the packed ids (uint64, one more at the end)
    ids      packed low bit first, eight ids to ``bits`` bytes

All numbers are little-endian.  Any block unpacks on its own with a few NumPy operations,
so one document is read without its neighbours.  An index table beside the files names those
that count, in order; files left by failed attempts are not in it.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kickstat.llm.spancodes import SpanCodes
from kickstat.llm.textblocks import Words, blocks, text_bytes
from kickstat.session import fresh_path

MAGIC = int.from_bytes(b"PACKEDID", "little")
BLOCK_IDS = 8192
FILE_IDS = 2 << 20


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids below 2**bits as bytes, padded to a multiple of eight ids."""
    groups = np.zeros(-(-len(ids) // 8) * 8, np.uint64)
    groups[: len(ids)] = ids
    groups = groups.reshape(-1, 8)
    out = np.zeros((len(groups), bits), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        moved = groups[:, k] << np.uint64(shift)
        for j in range(-(-(shift + bits) // 8)):
            out[:, byte + j] |= (moved >> np.uint64(8 * j)).astype(np.uint8)
    return out.ravel()


def unpack(packed: np.ndarray, bits: int) -> np.ndarray:
    """All ids in ``packed``, padding included."""
    groups = packed.reshape(-1, bits)
    out = np.zeros((len(groups), 8), np.uint64)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        for j in range(-(-(shift + bits) // 8)):
            out[:, k] |= groups[:, byte + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = out[:, k] >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return out.ravel().astype(np.uint32)


def to_file(doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.uint64)
    cuts = np.minimum(np.arange(-(-len(ids) // BLOCK_IDS) + 1) * BLOCK_IDS, -(-len(ids) // 8) * 8) // 8 * bits
    parts = [np.array([MAGIC, bits, len(ids), len(doc_ids), BLOCK_IDS], np.uint64), np.array([d or 0 for d in doc_ids], np.int64),
             np.array([d is not None for d in doc_ids], np.uint8), starts, cuts.astype(np.uint64), pack(ids, bits)]
    return b"".join(p.tobytes() for p in parts)


class IdFile:
    """Reads documents from the bytes of a token-id file."""

    def __init__(self, content: bytes):
        magic, self.bits, self.n_ids, n_docs, self.block = (int(x) for x in np.frombuffer(content, np.uint64, 5))
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        at = 40
        parts = []
        for kind, count in ((np.int64, n_docs), (np.uint8, n_docs), (np.uint64, n_docs + 1), (np.uint64, -(-self.n_ids // self.block) + 1)):
            parts.append(np.frombuffer(content, kind, count, at))
            at += parts[-1].nbytes
        self.doc_ids, self.known, self.starts, self.cuts = parts[0], parts[1].astype(bool), parts[2].astype(np.int64), parts[3].astype(np.int64)
        self.packed = np.frombuffer(content, np.uint8, offset=at)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids [first, last) of the file, unpacked from the blocks that hold them."""
        if first >= last:
            return np.zeros(0, np.uint32)
        a, b = first // self.block, -(-last // self.block)
        return unpack(self.packed[self.cuts[a] : self.cuts[b]], self.bits)[first - a * self.block : last - a * self.block]

    def document(self, k: int) -> np.ndarray:
        return self.ids(int(self.starts[k]), int(self.starts[k + 1]))


@lru_cache(maxsize=1)
def _word_codes(tokenizer: str) -> SpanCodes:
    library = Tokenizer.from_str(tokenizer)
    return SpanCodes(lambda words: [e.ids for e in library.encode_batch_fast(words, add_special_tokens=False)])


def write_token_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode ``text`` with a tokenizer (its JSON text) and write token-id files into the new folder ``folder``.

    The tokenizer must drop white space, so that a text's ids are those of its words one after the other.  ``end_id`` follows each document.
    Documents are written in ascending id order, null ids first, repeated ids by text checksum; null and empty texts hold only ``end_id``.
    ``folder`` may lie in any store that Spark and Arrow both reach by its address.
    """
    bits = max(1, (Tokenizer.from_str(tokenizer).get_vocab_size() - 1).bit_length())
    if folder.startswith("file:/") or "://" not in folder:
        folder = f"file://{os.path.abspath('/' + folder[5:].lstrip('/') if folder.startswith('file:/') else folder)}"
    index = pa.schema([("part", pa.int64()), ("name", pa.string()), ("n_ids", pa.int64())])

    def write(batches):
        codes, part, held, count = _word_codes(tokenizer), TaskContext.get().partitionId(), [], 0
        store, root = fs.FileSystem.from_uri(folder)
        made = 0

        def flush():
            name = f"{part:06d}-{made:04d}-{uuid.uuid4().hex}.ids"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(to_file([d for h in held for d in h[0]], np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]), bits))
            return pa.RecordBatch.from_pylist([{"part": part << 20 | made, "name": name, "n_ids": count}], index)

        store.create_dir(root, recursive=True)
        for batch in batches:
            data, starts = text_bytes(batch.column("text"))
            names = batch.column("doc_id").to_pylist()
            for a, b in blocks(starts):
                words = Words(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
                ids, size = codes(words)
                ends = np.concatenate([[0], np.cumsum(size)])[words.first[1:]]
                held.append((names[a:b], np.diff(np.concatenate([[0], ends])) + 1, np.insert(ids, ends, end_id)))
                count += len(held[-1][2])
                if count >= FILE_IDS:
                    yield flush()
                    held, count, made = [], 0, made + 1
        if held:
            yield flush()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = ["doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "part long, name string, n_ids long").write.parquet(f"{folder}/index")


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token-id folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``token_ids`` (binary, unsigned 32-bit little-endian)."""
    index = spark.read.parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    index = index.select("name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder)
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").join(index, "name").select("offset", "content")

    def read(batches):
        for batch in batches:
            for k in range(len(batch)):
                offset, file = batch.column("offset")[k].as_py(), IdFile(batch.column("content")[k].as_py())
                for a, b in blocks(file.starts):
                    first, cuts = int(file.starts[a]), file.starts[a : b + 1] - file.starts[a]
                    ids = file.ids(first, int(file.starts[b])).tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array(file.doc_ids[a:b], mask=~file.known[a:b]), pa.array(offset + file.starts[a:b]), pa.array(np.diff(cuts)),
                                                      pa.array([ids[4 * x : 4 * y] for x, y in zip(cuts[:-1], cuts[1:])], pa.binary())], ["doc_id", "start", "n_tokens", "token_ids"])

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")


def packed_token_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read the files back and return each document's place, length and checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = fresh_path(spark, "token-ids")
    write_token_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer, end_id=1)
    return read_token_ids(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
