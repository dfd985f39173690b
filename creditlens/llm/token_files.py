"""Token-id files with one small compressed frame for each document.

Ids are written in ascending order of doc_id, as shards of consecutive documents. All frames
of a run share one zstandard dictionary, trained on serialized id arrays, so that short
documents compress well and any document can be read alone.

Layout of a shard: 4 bytes ``TOKF``, the frames, then the index as 64-bit integers (all
doc_ids, the frame ends, the token counts), then the footer: number of documents, width of
an id in bytes, and the SHA-256 of the dictionary. The dictionary lies beside the shards.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlens.llm.components import stored
from creditlens.llm.vocabulary import ChunkedEncoder, Merges, byte_letters, read_tokenizer, tokenizer_path
from creditlens.llm.workers import ship_package
from creditlens.plans import storage
from creditlens.sources import tables

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Documents whose ids the dictionary is trained on, on average, and its size in bytes.
SAMPLE_DOCS = 1000
DICTIONARY_BYTES = 64 * 1024
_MAGIC = b"TOKF"
_FOOTER = "<qq32s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_TEXTS = 2000


@lru_cache(maxsize=1)
def text_encoder(content: str) -> ChunkedEncoder:
    """Encodes whole texts with the tokenizers library; chunks met before are remembered, also between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, merges = Tokenizer.from_str(content), Merges(content)
    space = byte_letters()[ord(" ")]
    opens = np.zeros(merges.size, bool)
    opens[[number for token, number in merges.ids.items() if token.startswith(space)]] = True

    def encode_each(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(texts: list[str], chunks: bool) -> list[bytes]:
        if not chunks or not texts:
            return encode_each(texts)
        # One call for all chunks: a chunk's only space is its first character, so a token that opens
        # with a space opens a chunk. A special token that takes in a space breaks the count.
        joined = encode_each(["".join(texts)])[0]
        starts = (np.flatnonzero(opens[np.frombuffer(joined, "<u4")]) * 4).tolist()
        if len(starts) != len(texts):
            return encode_each(texts)
        return [joined[a:b] for a, b in zip(starts, [*starts[1:], len(joined)])]

    return ChunkedEncoder(encode, merges.special)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _as_dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write shards to ``folder``; returns the stored list of shards.

    END_ID follows each document. A null text is an empty one. Rows that repeat a doc_id are
    all written, ordered by text; a null doc_id comes first and is stored as the smallest
    integer. An empty table gives no shards. A shard counts only if the list names it, so
    files of failed or repeated task attempts are never read.
    """
    ship_package(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = max(docs.count(), 1)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < SAMPLE_DOCS).limit(4 * SAMPLE_DOCS).collect()
    width = 2 if Merges(tokenizer).size <= 1 << 16 else 4
    encode = text_encoder(tokenizer)
    samples = [np.frombuffer(x, "<u4").astype(f"<u{width}").tobytes() for x in encode([row.text for row in sample])]
    dictionary = _dictionary([x for x in samples if x])
    digest = hashlib.sha256(dictionary).digest()
    storage.mkdirs(spark, folder)
    store, base = _filesystem(folder)
    with store.open_output_stream(f"{base}/dictionary-{digest.hex()[:16]}") as out:
        out.write(dictionary)
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, trained = shared.value
        encode = text_encoder(content)
        pack = zstandard.ZstdCompressor(dict_data=_as_dictionary(trained), write_content_size=True).compress
        store, base = _filesystem(folder)
        name, ids, ends, counts, end = f"shard-{uuid.uuid4().hex}", [], [], [], len(_MAGIC)
        out = None
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                if out is None:
                    out = store.open_output_stream(f"{base}/{name}")
                    out.write(_MAGIC)
                ids.extend(part.column(0).to_pylist())
                for tokens in encode(part.column(1).to_pylist()):
                    values = np.append(np.frombuffer(tokens, "<u4"), np.uint32(END_ID))
                    frame = pack(values.astype(f"<u{width}").tobytes())
                    out.write(frame)
                    end += len(frame)
                    ends.append(end)
                    counts.append(len(values))
        if out is not None:
            out.write(np.array([ids, ends, counts], "<i8").tobytes())
            out.write(struct.pack(_FOOTER, len(ids), width, digest))
            out.close()
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([TaskContext.get().partitionId()], pa.int64()), "file": [name],
                "documents": [len(ids)], "tokens": [sum(counts)],
            })

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    return stored(spark, ordered.mapInArrow(run, "shard long, file string, documents long, tokens long"), folder, "shards")


def read_token_files(spark: SparkSession, shards: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed shards: doc_id, start (ids of all documents before it), ids.

    ``ids`` are little-endian unsigned 32-bit integers. Each task reads whole shards.
    """
    ship_package(spark)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row a shard: small enough for one task to add up.
    placed = shards.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _filesystem(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{base}/{name}") as file:
                    yield from _read_shard(store, base, file, start)

    tasks = max(1, placed.count())
    return placed.select("file", "start").repartitionByRange(tasks, "start").mapInArrow(run, "doc_id long, start long, ids binary")


def _read_shard(store: fs.FileSystem, base: str, file: pa.NativeFile, start: int) -> Iterator[pa.RecordBatch]:
    size = file.size()
    documents, width, digest = struct.unpack(_FOOTER, file.read_at(_FOOTER_BYTES, size - _FOOTER_BYTES))
    index = np.frombuffer(file.read_at(24 * documents, size - _FOOTER_BYTES - 24 * documents), "<i8").reshape(3, -1)
    with store.open_input_stream(f"{base}/dictionary-{digest.hex()[:16]}") as source:
        dictionary = source.read()
    if hashlib.sha256(dictionary).digest() != digest:
        raise ValueError("the dictionary beside the shards is not the one they were written with")
    unpack = zstandard.ZstdDecompressor(dict_data=_as_dictionary(dictionary)).decompress
    starts = start + np.cumsum(index[2]) - index[2]
    ends = np.concatenate([[len(_MAGIC)], index[1]])
    for k in range(0, documents, _TEXTS):
        stop = min(documents, k + _TEXTS)
        data, first = file.read_at(int(ends[stop] - ends[k]), int(ends[k])), int(ends[k])
        frames = (data[ends[j] - first : ends[j + 1] - first] for j in range(k, stop))
        ids = [np.frombuffer(unpack(x), f"<u{width}").astype("<u4").tobytes() for x in frames]
        yield pa.RecordBatch.from_arrays([pa.array(index[0][k:stop]), pa.array(starts[k:stop]), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def document_token_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of each stored document's ids, read back from token files."""
    tokenizer = read_tokenizer(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    folder = storage.new_run_dir(spark, "token-files")
    shards = write_token_files(spark, tables.read_table(spark, root, "documents"), tokenizer, folder)
    return read_token_files(spark, shards, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
