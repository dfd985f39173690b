"""Prepares a text corpus for training, stage by stage.

Each stage of STAGES takes (spark, docs, tables_dir) and returns the documents it keeps, with
the columns of ``docs``; the last returns their token ids in place of the text. ``run``
applies all stages to the stored table ``documents``, writing each stage's result to the
shared checkpoint folder and reading it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import bpe, decontamination, jaccard_join, pii, toxicity
from creditlens.llm.components import stored
from creditlens.llm.vocabulary import read_tokenizer, tokenizer_path
from creditlens.plans import storage
from creditlens.sources import tables


def _packed(docs: DataFrame) -> DataFrame:
    """``text`` and, out of the operators' way, all other columns in one column ``row``."""
    return docs.select("text", F.struct(F.lit(0).alias("text"), *(c for c in docs.columns if c != "text")).alias("row"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic, by a model fitted on the stored labels."""
    model = toxicity.fit(spark, docs, tables.read_table(spark, root, "labels").where(~toxicity.held_out()))
    return _unpacked(toxicity.score(spark, _packed(docs), model).where(F.col("toxicity") < toxicity.TOXIC), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest doc_id.

    Rows that repeat a doc_id are compared like any others; of equal or similar texts with one
    doc_id the shortest stays, and texts that differ all stay. Rows without a doc_id are in no
    group and stay.
    """
    rows = _packed(docs).withColumn("number", F.monotonically_increasing_id())
    rows = stored(spark, rows, storage.new_run_dir(spark, "corpus-rows"), "numbered")
    known = rows.where("row.doc_id IS NOT NULL")
    groups = jaccard_join.link_documents(spark, known.select(F.col("number").alias("doc_id"), "text"))
    rank = F.struct(F.col("row.doc_id"), F.char_length("text").alias("length"), F.xxhash64("text").alias("hash"), "number")
    ranked = groups.join(known.select(F.col("number").alias("doc_id"), rank.alias("rank")), "doc_id")
    first = ranked.groupBy("component_id").agg(F.min("rank").alias("first")).select("first.number")
    kept = rows.join(first, "number", "left_semi").unionByName(rows.where("row.doc_id IS NULL"))
    return _unpacked(kept, docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop every row whose text contains an item of the stored benchmark, whatever its doc_id."""
    rows = _packed(docs).withColumn("doc_id", F.xxhash64("text"))
    leaks = decontamination.find_leaks(rows, tables.read_table(spark, root, "benchmark"))
    return _unpacked(rows.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti"), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind in brackets; n_chars follows the new text."""
    found = _unpacked(pii.redact(pii.find_personal_data(_packed(docs), pii.fit(spark, docs))), docs.columns)
    changed = {"n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return found.withColumns(changed)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace each text by its token ``ids`` and their number ``n_tokens``; columns of these names give way."""
    encoded = bpe.encode_texts(spark, _packed(docs), read_tokenizer(tokenizer_path(bpe.TOKENIZER_FILE)))
    others = [c for c in docs.columns if c not in ("text", "ids", "n_tokens")]
    return encoded.select("ids", *(F.col("row")[c].alias(c) for c in others), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_contaminated),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents after all stages."""
    folder = storage.new_run_dir(spark, "corpus")
    docs = tables.read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(spark, stage(spark, docs, root), folder, f"stage-{number}")
    return docs
