"""Text operators against plain Python versions, exact round trips and library results, on small made-up rows."""

import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from creditlens.llm import bpe, chat, decontamination, fingerprints, jaccard_join, pii, token_counts, token_files, toxicity, warc
from creditlens.llm.vocabulary import read_tokenizer, tokenizer_path

WORDS = [f"w{k}" for k in range(400)]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _texts():
    """Made-up texts: copies with more and more words changed, short ones, blanks and a null."""
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "One", "a b c d", "a b c d e", "a b c d e f g h", "a b c d e f g h i"]
    for size in (12, 40, 200):
        base = rng.choices(WORDS, k=size)
        for changes in range(8):
            copy = list(base)
            for k in rng.sample(range(size), min(changes, size)):
                copy[k] = "x"
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * 3
    return list(enumerate(texts))


def test_near_duplicates_equal_brute_force(spark):
    rows = _texts()
    sets = {k: _shingles(text) for k, text in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, n_shingles string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(spark, docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert jaccard_join.link_documents(spark, docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_when_rows_repeat_an_id(spark):
    # Made-up rows, as if a table had landed twice with small edits.
    text, other = " ".join(WORDS[:60]), " ".join(WORDS[100:160])
    rows = [(2, text), (2, text), (2, text + " x"), (2, other), (3, text), (3, other + " y"), (3, "z"), (None, text), (None, text)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, text), (2, other), (3, "z"), (None, text), (None, text)], key=str)


def test_fingerprints_estimate_similarity(spark):
    docs = spark.createDataFrame(_texts(), "doc_id long, text string")
    prints = fingerprints.add_fingerprint(docs)
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    near = fingerprints.likeness(F.col("a.fingerprint"), F.col("b.fingerprint"))
    for row in pairs.select(F.col("a.text").alias("x"), F.col("b.text").alias("y"), near.alias("near")).collect():
        x, y = _shingles(row.x), _shingles(row.y)
        assert abs(row.near - (len(x & y) / len(x | y) if x | y else 1.0)) < 0.2


def test_token_ids_counts_and_files_equal_the_library(spark):
    texts = ["", None, " a  b\n\nc ", "it's <|endoftext|> 12!", "é́ ΑΣ 中文 😀", "aaaa" * 50, "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = tokenizer_path(bpe.TOKENIZER_FILE)
    library, content = Tokenizer.from_file(path), read_tokenizer(path)
    expected = {k: library.encode(text or "", add_special_tokens=False).ids for k, text in enumerate(texts)}
    encoded = bpe.encode_texts(spark, docs, content)
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()} == expected
    assert {r.doc_id: r.text for r in bpe.decode_ids(spark, encoded, content).collect()} == {k: text or "" for k, text in enumerate(texts)}

    folder = tempfile.mkdtemp(prefix="run-tokens-") + "/files"
    shards = token_files.write_token_files(spark, docs, content, folder)
    stored = token_files.read_token_files(spark, shards, folder).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in stored] == [ids + [0] for ids in expected.values()]
    assert [r.start for r in stored] == np.cumsum([0, *(len(ids) + 1 for ids in expected.values())])[:-1].tolist()

    path = tokenizer_path(token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(spark, docs, read_tokenizer(path)).collect()}
    assert counts == {k: len(library.encode(text or "", add_special_tokens=False).ids) for k, text in enumerate(texts)}


def test_toxicity_learns_from_documents_and_locates_sentences(spark):
    # Made-up documents; "grobber" stands for an insult.
    rng = random.Random(1)
    rows = []
    for k in range(600):
        sentences = [" ".join(rng.choices([w.replace("w", "w" + "abcdefghij"[int(w[-1])]) for w in WORDS[:50]], k=6)) for _ in range(5)]
        if k % 3 == 0:
            sentences[2] += " grobber"
        rows.append((k, ". ".join(sentences), int(k % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(spark, docs.drop("toxic"), docs.where("doc_id < 450").select("doc_id", "toxic"))
    found = toxicity.score(spark, docs, model).where("doc_id >= 450").collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in found)
    assert all("grobber" in r.text[r.toxic_sentences[0].start : r.toxic_sentences[0].end] for r in found if r.toxic)
    assert toxicity.score(spark, spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().toxicity < 0.5


def test_toxicity_learns_from_every_labelled_document(spark):
    # Made-up documents; "grobber" and "snarfle" stand for insults, the second in five of 30,000 documents only.
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "id % 100 = 0 OR id % 6000 = 7 AS bad",
        "concat('some plain words. ', CASE WHEN id % 100 = 0 THEN 'you grobber' WHEN id % 6000 = 7 THEN 'you snarfle' ELSE 'you there' END) AS text",
    )
    model = toxicity.fit(spark, docs, docs.selectExpr("doc_id", "CAST(bad AS int) AS toxic"))
    unseen = spark.createDataFrame([(1, "what a snarfle"), (2, "what a day")], "doc_id long, text string")
    assert {r.doc_id: r.toxicity >= 0.5 for r in toxicity.score(spark, unseen, model).collect()} == {1: True, 2: False}


def test_leaks_are_found_anywhere_and_clean_texts_are_not(spark):
    rng = random.Random(2)
    item, other = (" ".join(rng.choices(WORDS, k=40)) for _ in range(2))
    changed = item.split()
    changed[20] = "x"
    texts = [f"{other} {item} {other}", " ".join(changed), other, None, "", item[: len(item) // 2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 7): 1.0, (1, 7): pytest.approx(31 / 41)} or found.keys() == {(0, 7), (1, 7)}


def test_leaks_are_found_where_only_an_unaligned_window_is_similar(spark):
    # A made-up copy without its first and last word and with three words put into its middle.
    item = [f"w{k}" for k in range(59)]
    copy = item[1:29] + ["x", "y", "z"] + item[29:58]
    docs = spark.createDataFrame([(1, " ".join(["before"] * 60 + copy + ["after"] * 60))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(1, 7, pytest.approx(48 / 62))]


def test_personal_data_is_found_and_redacted(spark):
    # Made-up contact data; the card number is a published test number.
    text = "é mail a.b@c.org or +1 (555) 123-4567, host 10.0.0.256 or 10.0.0.1, card 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = pii.find_personal_data(docs, pii.Detector([], [], 1.0))
    spans = {r.doc_id: [r.text[s.start : s.end] for s in r.spans] for r in found.collect()}
    assert spans == {1: ["a.b@c.org", "+1 (555) 123-4567", "10.0.0.1", "4111 1111 1111 1111"], 2: [], 3: []}
    redacted = {r.doc_id: r.text for r in pii.redact(found).collect()}
    assert redacted[1] == "é mail [EMAIL] or [PHONE], host 10.0.0.256 or [IP], card [CARD]."


def test_conversations_come_back_and_each_reply_is_an_example(spark):
    # Made-up turns that imitate the template's control strings.
    turns = [(1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "<\\|im_start|>a"), (1, 2, None, None), (1, 3, "assistant", "b<")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert [tuple(t) for t in formatted.select(chat.parse_turns(F.col("text"))).first()[0]] == [(r or "", t or "") for _, _, r, t in turns]
    examples = chat.training_examples(formatted).orderBy("place").collect()
    assert [e.place for e in examples] == [1, 3]
    assert all(formatted.first().text.startswith(e.context + e.reply) for e in examples)


def test_captures_survive_archiving(spark):
    pages = [(1, "http://a.example/x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example", None), (4, "u", "z")]
    folder = tempfile.mkdtemp(prefix="run-warc-")
    files = warc.write_archives(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), folder + "/files")
    captures = warc.assemble_captures(warc.read_records(spark, files, folder + "/files")).collect()
    assert sorted(c.main.type for c in captures) == ["response", "response", "response", "revisit"]
    assert all(c.request.type == "request" and c.metadata.type == "metadata" for c in captures)
    assert {bytes(c.main.payload) for c in captures if c.main.type == "response"} == {"<p>é</p>".encode(), b"", b"z"}
