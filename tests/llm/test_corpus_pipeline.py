"""The whole corpus pipeline on a few documents that are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from marketlake.llm.queries import model_file
from marketlake.llm.sentencepiece_codec import decode_documents

from .conftest import DOCUMENTS

KEY = "AKIA" + "Q7" * 8                                 # an invented access key


def prose(rng, words, n=60):
    return " ".join(rng.choices(words, k=n))


def test_stages_take_effect_one_after_another(spark, tmp_path):
    rng = random.Random(3)
    good, bad = (["".join(rng.choices(letters, k=6)) for _ in range(400)] for letters in ("aeioulmnrst", "aeiou0123456789#$%&*"))
    texts = [prose(rng, good) for _ in range(120)] + [prose(rng, bad) for _ in range(120)]
    item = prose(rng, good, 25)
    texts += [texts[5], texts[6] + " more", f"{texts[7]} {item}", f"{prose(rng, good)} {KEY} {prose(rng, good)}", prose(rng, bad)]
    copy, near, benchmark, secret, junk = range(240, 245)
    sources = ["good.org/a" if i < 120 or i in (copy, near, benchmark, secret) else "bad.org/a" for i in range(len(texts))]
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", s, len(t)) for i, (t, s) in enumerate(zip(texts, sources))], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(240)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    tokens = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id: r.text for r in decode_documents(tokens, model_file()).collect()}
    assert set(kept) == {*range(120), secret}
    assert all(kept[i] == texts[i] for i in range(120))
    assert kept[secret] == texts[secret].replace(KEY, "[secret]")
