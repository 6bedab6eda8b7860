from __future__ import annotations

import os
import random
from pathlib import Path
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.queries import TOKENIZER_FILE, document_token_counts
from skyledger.llm.tables import read_table
from skyledger.llm.token_counts import TokenCounter, read_vocabulary, with_token_counts
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *" \n\t\r'!.1é\u00a0\x1c\x85\u0558😀",
    "  ",
    *"s t re ll ve a aaa The <|endoftext|> <|".split(),
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path) -> TokenCounter:
    return TokenCounter(read_vocabulary(path))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_counts_match_reference_tokenizer(counter, library_count, texts):
    assert counter.count(texts).tolist() == list(map(library_count, texts))


def test_corpus_counts_match_reference_tokenizer(spark, data_dir, library_count):
    folder = str(data_dir / "sf0.01")
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    expected_counts = {doc_id: library_count(text) for doc_id, text in texts.items()}
    assert sorted(map(tuple, document_token_counts(spark, folder).collect())) == [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in sorted(expected_counts.items())
    ]


def test_million_character_word_count_matches_reference_tokenizer(
    counter, library_count
):
    word = "".join(random.Random(22).choices(ascii_lowercase, k=1_000_000))
    assert counter.count([word]).tolist() == [library_count(word)]


def test_handles_edge_case_rows(spark, path, library_count):
    long_word = corpus.generate_text(random.Random(11), 5000).replace(" ", "")
    texts = [*corpus.EDGE_CASE_TEXTS, "a" * 100_001, " " * 9999, long_word]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, texts))
    token_counts_df = with_token_counts(docs_df.union(docs_df), read_vocabulary(path))
    rows = token_counts_df.collect()
    assert len(rows) == 2 * docs_df.count()
    assert [row.n_tokens for row in rows] == [library_count(row.text) for row in rows]
    corpus.assert_clashing_columns_preserved(token_counts_df)


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(path.with_name("word_bpe_49k.json"))
