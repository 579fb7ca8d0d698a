"""Token counts equal the tokenizer's own, text by text; the texts are made up."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from bookdepth.llm.token_counts import count_tokens


def test_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["The cat's mat", "", None, "a b c  <|endoftext|> x<|endoftext|>y", "Été é ΣΣ", "12 345 !!?", "word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path, most=2).collect()}
    sizes = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert got == {k: (len((t or "").encode()), n, n > 2048) for k, (t, n) in enumerate(zip(texts, sizes))}
    assert count_tokens(docs.limit(0), path).count() == 0
