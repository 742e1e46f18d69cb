import os
import random

import pytest
from tokenizers import Tokenizer

from marketlens.llm import bpe
from marketlens.llm.queries import vocabulary

ODD = ["", " ", "  \n\n  x", "aaaaaaaaaaaaaaaa", "<|endoftext|>a<|endoftext|>", "don't I'll we've'd", "é" * 50, "\x1c\x85\u2028 a",
       "日本語テキスト 12345 ½ ٣", "0" * 5000, "ab" * 4000, "🙂👩‍👩‍👧", "\t\tif x:\r\n\t\t\treturn", "a\u0301 ſ K <|endoftext", "  tail  "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_the_tokenizers_library(library):
    tool, rng = bpe.encoder(vocabulary()), random.Random(3)
    letters = "aaabcdeest THE in\n'0123 .,-éß🙂<|>"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(3000)]
    for text in texts:
        ids = bpe.np.frombuffer(tool.encode(text), "i4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text
        assert tool.decode(ids) == text


def test_frames_keep_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, token_ids string")
    rows = bpe.decode(bpe.encode(docs, vocabulary()), vocabulary()).collect()
    assert sorted(r.decoded for r in rows) == ["", "a b", "a b"]
    assert [len(r.token_ids) for r in rows if r.doc_id is None] == [0]
    assert bpe.encode(docs.limit(0), vocabulary()).count() == 0
