"""Byte-pair encoding and decoding of whole texts: speculate, verify, and merge only where needed.

Greedy longest match proposes tokens for each word. A proposal is the true encoding exactly
when every token encodes to itself and every adjacent pair would stay apart; both are checked
for all words at once on arrays. Words with a pair that fails are merged pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.vocabulary import _NEVER, ChunkedEncoder, Merges, byte_letters, merge_words, read_tokenizer, tokenizer_path
from creditlens.llm.workers import ship_package
from creditlens.sources import tables

TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class WordEncoder:
    """Encodes words of a byte-level vocabulary."""

    def __init__(self, content: str) -> None:
        self.merges = merges = Merges(content)
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.bytes = [b""] * merges.size
        for token, number in merges.ids.items():
            self.bytes[number] = bytes(value[x] for x in token) if set(token) <= value.keys() else token.encode()
        for mark, number in merges.special.items():
            self.bytes[number] = mark.encode()
        self._single = np.array([merges.ids[x] for x in byte_letters()])
        merged = np.flatnonzero(merges.rank >= 0)
        sound = np.ones(merges.size, bool)
        sound[merged] = self.apart(merges.left[merged], merges.right[merged], merges.rank[merged] * 2)
        while True:
            both = sound & sound[merges.left] & sound[merges.right]
            if (both == sound).all():
                break
            sound = both
        usable = np.flatnonzero(sound & ((merges.rank >= 0) | np.isin(np.arange(merges.size), self._single)))
        steps, token_at = {}, [-1]
        for token in usable.tolist():
            node = 0
            for byte in self.bytes[token]:
                node = steps.setdefault(node << 8 | byte, len(token_at))
                if node == len(token_at):
                    token_at.append(-1)
            token_at[node] = token
        self._steps = np.array(sorted(steps), np.int64)
        self._nodes = np.array([steps[x] for x in self._steps.tolist()], np.int64)
        self._token_at = np.array(token_at, np.int64)

    def apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether the boundary between each pair of tokens survives merging.

        Merging is followed backwards: the token merged last is split again, and the symbols
        that then touch the boundary must not merge before that moment. Times are twice the
        rank; of equal ranks the left merge comes first.
        """
        m = self.merges
        kept = np.ones(len(left), bool)
        at = np.arange(len(left))
        until = np.full(len(left), _NEVER) if until is None else until.copy()
        while len(at):
            rank, _ = m.lookup(left, right)
            crossed = np.where(rank == _NEVER, _NEVER, np.minimum(rank, _NEVER // 4) * 2) < until
            kept[at[crossed]] = False
            go = ~crossed & ((m.rank[left] >= 0) | (m.rank[right] >= 0))
            at, left, right = at[go], left[go], right[go]
            newer_left = m.rank[left] > m.rank[right]
            until = np.where(newer_left, m.rank[left] * 2, m.rank[right] * 2 + 1)
            left, right = np.where(newer_left, m.right[left], left), np.where(newer_left, right, m.left[right])
        return kept

    def _longest_matches(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match from the start of every word at once: tokens, and their number in each word."""
        tokens, owners = [], []
        word, start = np.arange(len(first)), first.copy()
        while len(word):
            token, end = np.full(len(word), -1), start.copy()
            walking, node, at = np.arange(len(word)), np.zeros(len(word), np.int64), start
            while len(walking):
                step = node << 8 | data[at]
                found = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
                known = self._steps[found] == step
                walking, node, at = walking[known], self._nodes[found[known]], at[known] + 1
                hit = self._token_at[node] >= 0
                token[walking[hit]], end[walking[hit]] = self._token_at[node[hit]], at[hit]
                inside = at < last[word[walking]]
                walking, node, at = walking[inside], node[inside], at[inside]
            tokens.append(token)
            owners.append(word)
            more = end < last[word]
            word, start = word[more], end[more]
        owner = np.concatenate(owners)
        return np.concatenate(tokens)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(first))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        last = np.cumsum(sizes)
        ids, counts = self._longest_matches(data, last - sizes, last)
        owner = np.repeat(np.arange(len(words)), counts)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(ids[inner] * self.merges.size + ids[inner + 1], return_inverse=True)
        fails = np.zeros(len(words), bool)
        fails[owner[inner[~self.apart(pairs // self.merges.size, pairs % self.merges.size)[back]]]] = True
        redone, new_counts = merge_words(self.merges, self._single[data[np.repeat(fails, sizes)]], sizes[fails])
        kept = ~np.repeat(fails, counts)
        owner = np.concatenate([owner[kept], np.repeat(np.flatnonzero(fails), new_counts)])
        ids = np.concatenate([ids[kept], redone])[np.argsort(owner, kind="stable")]
        ends = (np.cumsum(np.bincount(owner, minlength=len(words))) * 4).tolist()
        packed = ids.astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str], chunks: bool = False) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers.

        ``chunks`` says that each text starts with a space and has none at its end, so that
        all of them can be cut into words in one go.
        """
        if chunks:
            found = WORDS.findall("".join(texts))
            ends = np.searchsorted(np.cumsum([len(x) for x in found]), np.cumsum([len(x) for x in texts]), "right").tolist()
        else:
            each = [WORDS.findall(text) for text in texts]
            found = [word for words in each for word in words]
            ends = np.cumsum([len(x) for x in each], dtype=np.int64).tolist()
        distinct = list(dict.fromkeys(found))
        if not distinct:
            return [b""] * len(texts)
        known = dict(zip(distinct, self._encode_words([x.encode() for x in distinct])))
        ids = list(map(known.__getitem__, found))
        return [ids[a] if b == a + 1 else b"".join(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def decode(self, ids: bytes) -> str:
        """Text of little-endian 32-bit ids; bytes that are not UTF-8 become the replacement character."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoders(content: str) -> tuple[WordEncoder, ChunkedEncoder]:
    """Kept between the tasks of a worker, with the chunks they have met."""
    words = WordEncoder(content)
    return words, ChunkedEncoder(words.encode, words.merges.special)


def encode_texts(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the column ``text`` of ``docs`` by ``ids``: its token ids as little-endian 32-bit integers.

    ``tokenizer`` is the content of a byte-level tokenizer file. A null text is an empty one,
    which has no ids. All other columns are kept as they are.
    """
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer)
    rest = [c for c in docs.columns if c != "text"]
    kept = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = _encoders(content.value)
        for batch in batches:
            for part in small_batches(batch):
                ids = pa.array(encoder(part.column(0).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([ids, *part.columns[1:]], ["ids", *rest])

    schema = kept.withColumn("text", F.lit(b"")).withColumnRenamed("text", "ids").schema
    return kept.mapInArrow(run, schema)


def decode_ids(spark: SparkSession, encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the column ``ids`` of ``encoded`` by ``text``, the inverse of encode_texts."""
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer)
    rest = [c for c in encoded.columns if c != "ids"]
    kept = encoded.select("ids", *rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, _ = _encoders(content.value)
        for batch in batches:
            for part in small_batches(batch):
                text = pa.array([words.decode(x or b"") for x in part.column(0).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([text, *part.columns[1:]], ["text", *rest])

    return kept.mapInArrow(run, kept.withColumn("ids", F.lit("")).withColumnRenamed("ids", "text").schema)


def small_batches(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, so that the Python objects of few texts exist at a time."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for each stored document."""
    tokenizer = read_tokenizer(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_texts(spark, docs, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    return decode_ids(spark, encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256")
    )
