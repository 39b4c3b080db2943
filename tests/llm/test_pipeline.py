"""All stages from documents to packed tokens, over texts that the test makes up."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_documents import prose


def test_every_stage_takes_effect_and_clean_documents_stay(spark, scratch_dir):
    clean = {i: prose(300 + i, 60 + 20 * i) for i in range(1, 9)}
    near = clean[8].split()
    near[100] = "changed"
    passage = prose(400, 30)
    footer = "The same footer stands below many pages"
    texts = clean | {
        1: f"{clean[1]}\n{footer}", 2: f"{clean[2]}\n{footer}", 20: "too short", 21: " ".join(near),
        22: f"{prose(401, 50)} {passage} {prose(402, 50)}", 23: None, 24: prose(403, 3000)}
    rows = [(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in texts.items()]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{scratch_dir}/documents.parquet"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    pieces = {}
    for r in corpus_pipeline.run(spark, scratch_dir).orderBy("doc_id", "piece").collect():
        pieces.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = clean | {1: texts[1], 24: texts[24]}
    assert pieces == {i: tokenizer.encode(t, add_special_tokens=False).ids + [2] for i, t in want.items()}


def test_empty_documents_give_no_pieces(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
