"""Word BPE against the tokenizer file's own library, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import struct

from tokenizers import Tokenizer

from touchline.llm.common import tokenizer_file
from touchline.llm.word_bpe import VOCABULARY, Vocabulary, encoded_words, merge_long, merge_short


def test_ids_and_tokens_equal_the_library(spark, tmp_path):
    draw = random.Random(7)
    texts = [None, "", " \n", "Don't STOP 12½ now!!", "<|endoftext|>a <|startoftext|><|endoftext|", "ΣΑΣ İ é É ﬁ 漢字 🎉", "the" * 3000, "a\x00\x1c\u0085b"]
    texts += ["".join(draw.choice("aabcdeinth  'sÉé́漢<|>\t9²") for _ in range(draw.randrange(80))) for _ in range(300)]
    texts += [texts[-1]] * 3
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, token_ids string").write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_buffer(tokenizer_file(VOCABULARY))
    found = {r["doc_id"]: tuple(r)[1:] for r in encoded_words(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i] == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_scan_and_heap_merge_alike():
    ranks = Vocabulary.read(tokenizer_file(VOCABULARY)).ranks
    draw = random.Random(8)
    for size in [1, 2, 3, *range(4, 200, 7)]:
        word = "".join(draw.choice("inthea") for _ in range(size)) + "</w>"
        ends = [*range(1, size), size + 4]
        assert merge_short(word, ends, ranks) == merge_long(word, ends, ranks)
