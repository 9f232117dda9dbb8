import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.llm import bpe, queries
from marquee.llm.kernels.pretokens import SPLIT_PATTERN, Split
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    sort_rows,
    collect_sorted_rows,
)
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.BpeVocabulary.load(queries.RANK_FILE)


@pytest.mark.parametrize("max_frequent_words", [0, 500])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, odd, vocabulary, max_frequent_words
):
    rng = random.Random(8)
    fragments = [
        "a",
        "aa",
        " ",
        "  ",
        "\n",
        "'ll",
        "'S",
        "7",
        "é",
        "😀",
        "中",
        "\x1f",
        "\x85",
        " ",
        "!",
        "ing",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(60)]
    texts += [
        "a" * 255,
        "a" * 50_000,
        " " * 999 + "x",
        "".join(rng.choices("etaoinsü", k=20_000)),
        "<|endoftext|>",
    ]
    texts += [
        "".join(
            chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)]))
            for _ in range(3000)
        )
    ]
    extra_rows = list(enumerate(texts, 100))
    encoded = bpe.encode(
        odd.unionByName(make_corpus(spark, extra_rows), True),
        vocabulary,
        max_frequent_words,
    )

    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    all_rows = [(row[0], row[1] or "") for row in EDGE_CASE_DOCUMENTS + extra_rows]
    expected = [
        (doc_id, reference_encoding.encode_ordinary(text), text.encode())
        for doc_id, text in all_rows
    ]
    assert collect_sorted_rows(
        encoded.withColumn("decoded", vocabulary.decode(F.col("ids")))
    ) == sort_rows(expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("as'l.,! \n\t7é中\x1c\x85\xa0\u1680\u2003\u3000’"),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_pretokenization_matches_split_pattern(texts):
    chunks, chunk_words, words = (
        part.to_pylist() for part in Split.of(pa.array(texts, pa.binary()))
    )
    actual = [
        [
            words[word_id].decode()
            for chunk_id in chunk_ids
            for word_id in chunk_words[chunk_id]
        ]
        for chunk_ids in chunks
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(("lead", "kind"), [("a", r"\p{L}"), ("7", r"\p{N}")])
def test_unicode_letter_and_number_classes_match_tiktoken(lead, kind):
    characters = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = set(
        reference_encoding.decode(reference_encoding.encode_ordinary(characters))
    )

    pairs = [
        lead + character
        for character in expected.union(regex.findall(kind, characters))
    ]
    words = Split.of(pa.array(pairs, pa.binary())).words.cast(pa.string()).to_pylist()
    assert {word[1] for word in words if len(word) == 2} == expected


def test_decode_preserves_invalid_utf8_and_rejects_unknown_ids(spark, vocabulary):
    ids = F.lit([vocabulary.ranks[b"\xff"], vocabulary.ranks[b"\xc3"]])
    assert spark.range(1).select(vocabulary.decode(ids)).first()[0] == b"\xff\xc3"
    with pytest.raises(PySparkException, match="No token 99999"):
        spark.range(1).select(vocabulary.decode(F.lit([99_999]))).collect()


def test_plan_has_no_ranks_column_and_empty_corpus_returns_no_rows(empty, vocabulary):
    encoded = bpe.encode(empty, vocabulary)
    assert "AS ranks" not in get_executed_plan(encoded)
    assert encoded.collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        bpe.BpeVocabulary({b"a": 0})
