"""All stages of the corpus preparation over one small invented table, whose extra columns have the operators' own names."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tablewash.llm import queries


def test_stages_keep_clean_documents_and_other_columns(spark, tmp_path):
    rng = random.Random(9)
    words = {"aa": ["the", "shell", "other", "think", "harbour"], "bb": ["und", "nicht", "schule", "zwischen", "auch"]}
    text = lambda lang, n=60: " ".join(rng.choice(words[lang]) + rng.choice(["", "en", "er", "s", "ly"]) for _ in range(n))
    texts = {i: text("aa" if i % 2 else "bb") for i in range(60)}
    passage = text("aa", 30)
    texts |= {60: texts[3] + " end", 61: "12 %", 62: None, 63: f"{text('aa', 40)} {passage}", 64: f"{text('aa', 40)} {passage} {text('aa', 5)}"}
    key = "password = Zk81" + "xW93Lq"  # made up for this test
    texts[65] = f"{text('bb', 40)} {key}"
    rows = [(i, t, "aa" if i % 2 else "bb", "made up", len(t or ""), 0.25, 7, "kept", i) for i, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars int, score double, n_words int, secrets string, bucket long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    docs = queries.read(spark, str(tmp_path), "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        found = docs.collect()
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
        assert all((r.score, r.n_words, r.secrets, r.bucket, r.n_chars) == (0.25, 7, "kept", r.doc_id, len(r.text)) for r in found)
        kept[name] = {r.doc_id: r.text for r in found}
    assert set(texts) - set(kept["language"]) == {61, 62}
    assert set(kept["language"]) - set(kept["near duplicates"]) == {60}
    repeats = kept["repeated passages"]
    assert passage in repeats[63] and passage not in repeats[64] and all(repeats[i] == texts[i] for i in range(60))
    assert "Zk81" not in kept["secrets"][65] and all(kept["secrets"][i] == texts[i] for i in range(60))
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc, pieces in packed.groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in pieces.ids])
        assert ids.tolist() == [*tokenizer.encode(kept["secrets"][doc], add_special_tokens=False).ids, 2]
    assert set(packed.doc_id) == set(kept["secrets"])
