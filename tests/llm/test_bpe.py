"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import os
import random
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import to_normalized_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, prose, write_corpus
from wardlake.llm.batches import Ragged
from wardlake.llm.bpe import BytePairEncoding, decode
from wardlake.llm.queries import VOCABULARY_FILE, token_digests, load_default_encoding

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|endof",
    "'s",
    "'LL",
    "'",
    " ",
    "   ",
    "\n",
    "aaaaa",
    "0000",
    "====",
    "the",
    "\xa0",
]


@pytest.fixture(scope="module")
def encoding() -> BytePairEncoding:
    return load_default_encoding()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def assert_encoding_matches_reference(encoding, library, texts):
    expected = [
        encoded.ids for encoded in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        encoding.encode(pa.array(texts, pa.string())).to_arrow().to_pylist() == expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=5)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_reference_for_arbitrary_text(encoding, library, texts):
    assert_encoding_matches_reference(encoding, library, texts)


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters, string.digits, string.punctuation, "ACGT", "東京都の人"],
)
def test_encode_matches_reference_for_very_long_words(encoding, library, alphabet):
    assert_encoding_matches_reference(
        encoding,
        library,
        ["", "".join(random.Random(0).choices(alphabet, k=30_000)), "short"],
    )


def test_pretokenization_matches_reference_across_unicode(encoding, library):
    characters = [
        chr(code)
        for code in [
            *range(0xD800),
            *range(0xE000, 0x20000),
            *range(0x20000, 0x40000, 7),
        ]
    ]
    assert_encoding_matches_reference(
        encoding, library, [f"{character}'s {character}" for character in characters]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(50_250, 50_260) | st.integers(0, 50_000))
)
def test_decode_matches_reference_for_arbitrary_ids(encoding, library, ids):
    actual = encoding.decode(Ragged.of_sizes(np.array(ids, np.int32), [len(ids)]))
    assert actual == [library.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_token_digests_match_reference(spark, small_sample, tmp_path, library, corpus):
    long_word = prose(1, 3000).replace(" ", "").replace(".", "")
    edge_cases = [
        *enumerate(
            [*EDGE_CASE_TEXTS, long_word, prose(2, 1000) * 500, "a<|endoftext|> b"]
        ),
        (0, None),
        (None, "x"),
    ]
    corpus_dir = (
        small_sample
        if corpus == "sample"
        else write_corpus(tmp_path, documents=edge_cases if corpus == "odd" else [])
    )

    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = to_normalized_rows(pq.read_table(f"{corpus_dir}/documents.parquet"))
    assert to_normalized_rows(token_digests(spark, corpus_dir)) == [
        compute_digests(doc_id, text or "") for doc_id, text, *_ in docs
    ]


def test_decode_skips_null_and_invalid_ids(spark, encoding):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 65],)], "ids array<int>"
    )
    assert to_normalized_rows(ids_df.select(decode("ids", encoding))) == [
        ("",),
        ("",),
        ("ab",),
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoding.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
