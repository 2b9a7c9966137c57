"""Fingerprints, tokens, site quality and page languages."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from marketlake.llm import multiset_hash
from marketlake.llm.fusion import rate_of_others, shrunk_rates
from marketlake.llm.multiset_hash import compare_with_edits, deleted, fingerprint, inserted, likeness
from marketlake.llm.page_language import declared_language, identify_languages, letter_model, readable
from marketlake.llm.queries import SITE_LEVELS, model_file
from marketlake.llm.sentencepiece_codec import Codec, decode_documents, encode_documents
from marketlake.llm.site_quality import good_documents, score_documents

from .conftest import ODD_TEXTS


def test_fingerprints_are_homomorphic():
    text = "First one. And more.\nSecond part\nThird"
    assert np.array_equal(fingerprint(text), fingerprint("Third\nFirst one. And more.\nSecond part"))
    assert np.array_equal(inserted(fingerprint(text), "Fourth"), fingerprint(text + "\nFourth"))
    assert np.array_equal(deleted(fingerprint(text), "Third"), fingerprint("First one. And more.\nSecond part"))
    assert not np.array_equal(fingerprint("a\na"), fingerprint("a"))
    assert not np.array_equal(fingerprint("A one.\nB two."), fingerprint("A one. B two."))
    assert not np.array_equal(fingerprint("A one. B two."), fingerprint("B two. A one."))
    rng = random.Random(1)
    lines = [" ".join(rng.choices("abcdefgh", k=20)) for _ in range(200)]
    assert abs(likeness(fingerprint("\n".join(lines[:150])), fingerprint("\n".join(lines[50:]))) - 2 / 3) < 0.25


def test_blocks_of_paragraphs_add_up(monkeypatch):
    text = "\n".join(f"Line {i}. And {i * i}." for i in range(50))
    whole = fingerprint(text)
    monkeypatch.setattr(multiset_hash, "BLOCK", 7)
    assert np.array_equal(whole, fingerprint(text))


def test_long_repetitive_texts_stay_alike():
    lines = ["x" * 99 + "."] * 6554
    assert likeness(fingerprint("\n".join(lines)), fingerprint("\n".join(lines[:6500]))) > 0.9


def test_edits_take_text_from_the_next_document(table, copied_texts):
    texts = copied_texts + ODD_TEXTS
    ids = [7 * i for i in range(len(texts))]
    rows = {r.doc_id: r for r in compare_with_edits(table(texts, ids).repartition(5)).collect()}
    assert len(rows) == len(texts)
    for i, text in zip(ids, texts):
        own, after = text or "", texts[(i // 7 + 1) % len(texts)] or ""
        edited = own[:len(own) - len(own) // 4] + after[:len(own) // 4]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert rows[i].fingerprint == fingerprint(own).astype(">u4").tobytes().hex()
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
    assert compare_with_edits(table([])).collect() == []
    assert compare_with_edits(table(["a", "b", "b", None], [None, 1, 1, None])).count() == 4
    assert multiset_hash.LANES == 256


def test_tokens_equal_those_of_the_reference_encoder(table, copied_texts):
    texts = copied_texts + ODD_TEXTS + ["  two  spaces ", "▁", "😀 中 x▁y", "a\u0000b"]
    encoded = encode_documents(table(texts), model_file())
    reference = sentencepiece.SentencePieceProcessor(model_file=model_file())
    decoded = {r.doc_id: r.text for r in decode_documents(encoded, model_file()).collect()}
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == reference.encode(text) and row.n_tokens == len(row.token_ids)
        assert row.round_trip == (decoded[row.doc_id] == text)
    assert encode_documents(table([]), model_file()).collect() == []


def test_a_task_encodes_with_all_its_cores(table, spark, monkeypatch):
    documents, functions = table(["a b"]).select("doc_id", "text"), []
    monkeypatch.setenv("RAYON_NUM_THREADS", "")
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "")
    monkeypatch.setattr(spark.sparkContext, "getConf", lambda: {"spark.task.cpus": "3"})
    monkeypatch.setattr(type(documents), "mapInArrow", lambda self, function, schema: functions.append(function))
    encode_documents(documents, model_file())
    assert [b.num_rows for b in functions[0](iter(documents.toArrow().to_batches()))] == [1]
    assert (os.environ["RAYON_NUM_THREADS"], os.environ["TOKENIZERS_PARALLELISM"]) == ("3", "true")


def test_sparse_groups_stay_near_their_parent(spark):
    rows = [("a", "x", 1.0)] * 300 + [("a", "y", 1.0)] + [("b", "x", 0.0)] * 300 + [("b", None, 1.0), (None, "x", 0.0)]
    found = {(r.host, r.path): r.prior for r in shrunk_rates(spark.createDataFrame(rows, "host string, path string, p double"), ["host", "path"], "p").collect()}
    assert found["a", "x"] > 0.95 and found["b", "x"] < 0.05
    assert found["b", None] < 0.6 < found["a", "y"]


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    taught, held = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1").select("doc_id", "quality")
    scored = score_documents(docs, taught, SITE_LEVELS).select("rest.doc_id", "p_good").join(held, "doc_id").toPandas()
    assert len(scored) > 1000 and ((scored.p_good >= 0.5) == (scored.quality == 1)).mean() > 0.97


def test_quality_of_odd_documents(spark, table):
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 0), (None, 1), (2, None)], "doc_id bigint, quality int")
    docs = table(ODD_TEXTS).withColumnRenamed("n_chars", "p_good")
    assert score_documents(docs, labels, SITE_LEVELS).count() == len(ODD_TEXTS)
    assert good_documents(docs, labels.where("false"), SITE_LEVELS).columns == docs.columns
    assert good_documents(docs.where("false"), labels, SITE_LEVELS).collect() == []


@pytest.fixture(scope="module")
def taught(spark):
    rows = [(i, t, lang) for i, (lang, t) in enumerate([
        ("en", "the house and the garden with this and that thing "), ("de", "das haus und der garten mit einem schönen ding "),
        ("fr", "la maison et le jardin avec une chose très belle ")] * 10)]
    return spark.createDataFrame([(i, t * 5, lang) for i, t, lang in rows], "doc_id bigint, text string, lang string")


def test_page_languages(spark, taught):
    page = '<html lang="{}"><head><script>das und der</script></head><body><nav>la maison</nav><article><p>{}</article></body></html>'
    english = "this garden and that house with the thing " * 5
    rows = [(i, "http://a.example.org/x", page.format("en", english)) for i in range(20)]
    rows += [(20, "http://a.example.org/y", page.format("de", english)), (21, "http://a.example.org/z", page.format("en", "")),
             (22, None, None), (22, "http://b.net", "das haus mit dem garten und der schönen maus")]
    found = identify_languages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), taught).collect()
    languages = {(r.page_id, r.declared): r.language for r in found}
    assert len(found) == len(rows) and all(0 < r.probability <= 1 for r in found)
    assert languages[20, "de"] == languages[21, "en"] == "en" and "de" in {r.language for r in found if r.page_id == 22}


@pytest.mark.parametrize("page, words", [
    ("<nav>menu</nav><article>one</article> aside <ARTICLE class=x>two</ARTICLE >", "one two"),
    ("<main>one<article>two<article>three</article>four</article>five</main>aside", "one two three four five"),
    ("<article>one<article>two</article>three</article>aside<article>four</article>", "one two three four"),
    ("<article> <img> 12 &nbsp;</article><nav>menu</nav><p>one</p>", "12 one"),
    ("<main><article>one</main>aside<!-- <article>no</article> --></article>", "one"),
    ("aside<article>one<p>two", "one two"), ("one</article><p>two", "one two"), ("", "")])
def test_text_of_all_articles(page, words):
    assert readable(page).split() == words.split()


def test_rare_languages_are_learned(spark, taught):
    rare = spark.createDataFrame([(None, "talo ja puutarha ja kaunis asia " * 5, "fi")], taught.schema)
    documents = taught.where("lang = 'en'").crossJoin(spark.range(200)).selectExpr("id * 100 + doc_id AS doc_id", "text", "lang").union(rare)
    languages, logs = letter_model(documents, sample_rows=20)
    assert languages == ["en", "fi"] and np.allclose(np.exp(logs).sum(axis=1), 1, atol=1e-3)
    page = spark.createDataFrame([(1, "http://a.b", "<p>kaunis talo ja puutarha")], "page_id bigint, url string, html string")
    assert [r.language for r in identify_languages(page, documents, sample_rows=20).collect()] == ["fi"]


@pytest.mark.parametrize("before", ["", "<!-- " + "x" * 5000 + " -->", "\n" * 5000, '<!-- <html lang="fr"> -->', "<script>'<html lang=fr>'</script>"])
def test_declared_language_after_other_output(before):
    assert declared_language(before + '<HTML class="a" lang="De-at"><p lang="en">') == "de"
    assert declared_language(before + "<html><p lang=en>") == ""


def test_pages_without_languages_or_rows(spark, taught):
    pages = spark.createDataFrame([(1, "http://a.b", "<p>x")], "page_id bigint, url string, html string")
    assert [r.language for r in identify_languages(pages, taught.where("false")).collect()] == [None]
    assert identify_languages(pages.where("false"), taught).collect() == []


@pytest.mark.parametrize("piece", ["<!--", "<script", "<nav>", "<", "<html ", "<article", "</nav><nav"])
def test_pages_that_never_close_take_linear_time(piece):
    page = "one " + piece * (1_000_000 // len(piece))
    start = time.process_time()
    assert "one" in readable(page) and declared_language(page) == ""
    assert time.process_time() - start < 3


def test_user_defined_pieces(table):
    """A model with one more piece, which must never be split or merged."""
    with open(model_file(), "rb") as file:
        message = file.read()
    piece = b"\x0a\x05<sep>\x18\x04"                      # text, and the type of user-defined pieces
    message += b"\x0a" + bytes([len(piece)]) + piece
    reference = sentencepiece.SentencePieceProcessor(model_proto=message)
    texts = ["a<sep>b", "<sep>", " <sep> x<sep><sep>y", "a<se p>b", "no separator"]
    ids, exact = Codec(message).encode(texts)
    assert [i.tolist() for i in ids] == reference.encode(texts) and all(exact)


def test_a_row_is_left_out_of_its_own_prior(spark):
    rows = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 0.0), ("a", "y", 0.5), ("b", "z", 1.0)], "host string, path string, p double")
    priors = shrunk_rates(rows, ["host", "path"], "p").collect()
    mean = 2.5 / 4
    for r in priors:
        host, path = r.chain
        found = spark.createDataFrame([r], shrunk_rates(rows, ["host", "path"], "p").schema).select(rate_of_others(F.col("chain"), F.lit(0.25), mean)).first()[0]
        parent = (max(host.t - 0.25, 0) + host.strength * mean) / (host.n - 1 + host.strength)
        assert found == pytest.approx((max(path.t - 0.25, 0) + path.strength * parent) / (path.n - 1 + path.strength))
    alone = next(r for r in priors if r.host == "b")
    own = spark.createDataFrame([alone], shrunk_rates(rows, ["host", "path"], "p").schema).select(rate_of_others(F.col("chain"), F.lit(1.0), mean)).first()[0]
    assert own == pytest.approx(mean)                   # nothing but the row itself speaks for this site
