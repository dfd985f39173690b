"""Exact token counts of whole texts, by merging all words of a batch in step.

The words of a batch lie one after another in a single array of symbols. Each pass merges
every word's lowest-ranked pair at the same time, until no pair is left; the number of
symbols that survive is the token count. Counts of words met before are remembered.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.vocabulary import CACHED_CHUNKS, Merges, byte_letters, merge_words, read_tokenizer, tokenizer_path
from creditlens.llm.workers import ship_package
from creditlens.sources import tables

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
_GROUP_TEXTS = 300


class WordCounter:
    """Counts tokens for vocabularies with an end-of-word suffix, lower case and dropped white space."""

    def __init__(self, content: str) -> None:
        self._merges = merges = Merges(content)
        data = json.loads(content)
        self._words = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        suffix = data["model"]["end_of_word_suffix"]
        self._inner = np.array([merges.ids[x] for x in byte_letters()])
        self._last = np.array([merges.ids[x + suffix] for x in byte_letters()])
        self._special = regex.compile("|".join(map(regex.escape, merges.special)))
        self._known: dict[str, int] = {}

    def _learn(self, chunks: list[str]) -> None:
        """Count the tokens of new chunks of text."""
        found = [self._words.findall(unicodedata.normalize("NFC", x).replace("Σ", "σ").lower()) for x in chunks]
        words = [x.encode() for part in found for x in part]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self._inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self._last[data[ends]]
        counts = np.concatenate([[0], np.cumsum(merge_words(self._merges, symbols, sizes)[1])])
        ends = np.cumsum([len(x) for x in found], dtype=np.int64)
        totals = counts[ends] - counts[np.concatenate([[0], ends[:-1]])] if chunks else []
        self._known.update(zip(chunks, map(int, totals)))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; the string of a special token inside a text counts as that one token."""
        if len(self._known) > CACHED_CHUNKS:
            self._known.clear()
        marks = [len(self._special.findall(x)) if "<|" in x else 0 for x in texts]
        chunks = [(self._special.sub(" ", x) if n else x).split(" ") for x, n in zip(texts, marks)]
        self._learn(list(set(chain.from_iterable(chunks)).difference(self._known)))
        return [n + sum(map(self._known.__getitem__, x)) for x, n in zip(chunks, marks)]


@lru_cache(maxsize=1)
def _counter(content: str) -> WordCounter:
    """Kept between the tasks of a worker, with the counts of the chunks they have met."""
    return WordCounter(content)


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens`` to ``docs``, replacing a column of that name; a null text has no tokens.

    ``tokenizer`` is the content of a tokenizer file with an end-of-word suffix.
    """
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer)
    rest = [c for c in docs.columns if c != "n_tokens"]
    kept = docs.select(*rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content.value)
        for batch in batches:
            text = batch.column(rest.index("text"))
            counts = [n for k in range(0, len(text), _GROUP_TEXTS) for n in counter.count([x or "" for x in text.slice(k, _GROUP_TEXTS).to_pylist()])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], [*rest, "n_tokens"])

    return kept.mapInArrow(run, kept.withColumn("n_tokens", F.lit(0).cast("long")).schema)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every stored document, and whether it exceeds a model's context."""
    tokenizer = read_tokenizer(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    docs = tables.read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return count_tokens(spark, docs, tokenizer).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
