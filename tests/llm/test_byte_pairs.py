"""Byte pair encoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest

from settlekit.llm import byte_pairs as B


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    """Made-up texts: mixed scripts, long words, odd spaces, names of special tokens."""
    random.seed(1)
    ranges = [(32, 127), (32, 127), (0, 0x250), (0x300, 0x370), (0x2000, 0x2070), (0x4E00, 0x9FFF), (0x1F600, 0x1F640)]
    mixed = ["".join(chr(random.randrange(*random.choice(ranges))) for _ in range(random.randrange(60))) for _ in range(800)]
    return ["", " \n", "It's HeLLo<|endoftext|>x <|startoftext|>", "ΑΣ İ \x1c\x1d a\x85b", "a" * 3000, "ab" * 500 + "é" * 900,
            "".join(random.choice("abcdefgh'") for _ in range(4000)), *mixed]


def test_ids_and_texts_equal_the_library(path):
    from tokenizers import Tokenizer

    library, encoder = Tokenizer.from_file(path), B.Encoder(B.Vocabulary(path))
    made_up = texts()
    for text, ids in zip(made_up, encoder.encode(made_up)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert B.decode(ids, encoder.vocabulary) == library.decode(want, skip_special_tokens=False)


def test_odd_rows(spark, path):
    from tokenizers import Tokenizer

    long = "word " * 600_000
    rows = [(1, None, 0), (2, "", 0), (3, "twice", 1), (3, "twice", 1), (None, "no id", 2), (5, long, 3)]
    got = B.encoding_digests(spark.createDataFrame(rows, "doc_id long, text string, ids int"), path).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 2), (1, 0), (2, 0), (3, 1), (3, 1), (5, 600_000)]
    one = np.array(Tokenizer.from_file(path).encode("word", add_special_tokens=False).ids, "<u4").tobytes()
    digests = {r.doc_id: r for r in got}
    assert digests[5].ids_sha256 == hashlib.sha256(one * 600_000).hexdigest()
    assert digests[5].decoded_sha256 == hashlib.sha256(" ".join(["word</w>"] * 600_000).encode()).hexdigest()
    assert digests[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert B.encoding_digests(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_other_vocabularies_are_refused(path):
    with pytest.raises(ValueError):
        B.Vocabulary(path.replace("word_bpe_49k", "byte_bpe_50k"))
