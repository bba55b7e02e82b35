import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyframe.llm.tokens import Counter, count_tokens, load_vocabulary


def exact(vocabulary):
    t = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    t.pre_tokenizer = pre_tokenizers.Metaspace()
    return lambda text: len(t.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


BYTES = [(f"<0x{i:02X}>", -9.0) for i in range(256)]
TIES = [("<unk>", 0.0), ("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("▁a", -2.0), *BYTES]


@settings(max_examples=300, deadline=None)
@given(st.text("ab c\né▁", max_size=25))
def test_ties_go_as_in_the_tokenizer(text):
    assert Counter(TIES).text(text) == exact(TIES)(text)


def test_counts_equal_the_tokenizers(spark, vocabulary):
    texts = ["", " ", "Hello world", "  two  spaces \n\n line", "naïve café 漢字 😀😀", "x" * 3000, "a\tb\r\n<s> <0x0A>", "The end.\n" * 400,
             "Die Straße und the quick brown fox", "1234567890 " * 50]
    want = exact(vocabulary)
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)] + [(None, None, None), (2, texts[2], "")], "doc_id long, text string, key string")
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens) for r in count_tokens(docs, vocabulary).collect())
    assert got == sorted([(i, want(t)) for i, t in enumerate(texts)] + [(-1, 0), (2, want(texts[2]))])
    assert count_tokens(docs.limit(0), vocabulary).count() == 0
