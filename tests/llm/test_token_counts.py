import os
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_prose
from tests.support import assert_rows_equal, get_physical_plan
from tillsight.llm.arrays import sizes_to_offsets, mix64
from tillsight.llm.pretokens import CachingEncoder, read_tokenizer
from tillsight.llm.token_counts import TokenCountTable, count_tokens

FRAGMENTS = [
    *"aZ7.'- \n\t\r\v\f\x1c\x85\xa0 　᠎é×²漢\0",
    "'s",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|",
]
MORE_FRAGMENTS = [
    *FRAGMENTS,
    *"   ▁▁ÁΣİﬁ\N{COMBINING ACUTE ACCENT}",
    "<s>",
    "<|ENDOFTEXT|>",
    " the",
    "a Z",
]


def encode_by_pretoken(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    pretokens, offsets = encoder.split(pa.array(texts, pa.string()))
    ids, lengths = encoder.encode(pretokens.dictionary)
    ids_by_pretoken = np.split(ids, sizes_to_offsets(lengths)[1:-1])
    indices = pretokens.indices.to_pylist()
    return [
        [token for index in indices[start:stop] for token in ids_by_pretoken[index]]
        for start, stop in pairwise(offsets)
    ]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def forgetful() -> CachingEncoder:
    return CachingEncoder(read_tokenizer(), cache_bytes=2000)


@settings(database=None, deadline=None, max_examples=1500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=8),
        max_size=5,
    )
)
def test_pretoken_encoding_matches_reference_ids(library, forgetful, texts):
    assert encode_by_pretoken(forgetful, texts) == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("table_size", [0, 50, 2**17])
def test_token_counts_match_reference_for_every_cache_tier(spark, library, table_size):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "It's  over. <|endoftext|> Or not"),
        (2, generate_prose(2, 900)),
    ]
    counts_df = count_tokens(
        create_documents_df(spark, rows), table_size=table_size
    ).drop("text")
    assert_rows_equal(
        counts_df,
        [
            (n, len((text or "").encode()), len(library.encode(text or "")))
            for n, text in rows
        ],
    )


def test_count_tokens_does_not_shuffle(spark, sample):
    assert "Exchange" not in get_physical_plan(
        count_tokens(spark.read.parquet(f"{sample}/documents.parquet"))
    )


def test_lookup_table_matches_only_stored_keys_despite_collisions():
    keys = np.concatenate(
        [mix64(np.arange(500)), np.arange(50, dtype=np.uint64) * 1101]
    )
    lengths = np.arange(len(keys)) + 1
    table = TokenCountTable(*TokenCountTable.slots_for(keys, lengths))
    assert list(table.lengths(keys)) == list(lengths)
    assert not table.lengths(mix64(np.arange(500, 2000))).any()


@pytest.fixture(
    scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model", "spanning.json"]
)
def other_file(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the path of each alternative tokenizer, including a synthetic one that merges across spaces."""
    if request.param != "spanning.json":
        return f"{os.environ['TOKENIZER_DIR']}/{request.param}"
    path = str(tmp_path_factory.mktemp("tokenizer") / request.param)
    vocab = {
        token: token_id
        for token_id, token in enumerate(["?", "a", " ", "Z", "a ", "a Z"])
    }
    Tokenizer(models.BPE(vocab, [("a", " "), ("a ", "Z")], unk_token="?")).save(path)
    return path


@pytest.fixture(scope="module")
def other_library(other_file: str) -> Callable[[str], list[int]]:
    if other_file.endswith(".model"):
        return SentencePieceProcessor(model_file=other_file).encode
    tokenizer = Tokenizer.from_file(other_file)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def other_encoder(other_file: str) -> CachingEncoder:
    return CachingEncoder(read_tokenizer(other_file), cache_bytes=2000)


@settings(database=None, deadline=None, max_examples=700)
@given(
    st.lists(
        st.lists(st.sampled_from(MORE_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=8),
        max_size=5,
    )
)
def test_alternative_tokenizers_match_reference_ids(
    other_library, other_encoder, texts
):
    assert encode_by_pretoken(other_encoder, texts) == list(map(other_library, texts))


def test_splits_into_words_unless_tokenizer_merges_across_spaces(
    other_file, other_encoder
):
    pretokens, _ = other_encoder.split(pa.array(["a Z a Z"]))
    assert len(pretokens) == (1 if other_file.endswith("spanning.json") else 4)


def test_alternative_tokenizers_match_reference_counts(
    spark, other_file, other_library
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, f" a Z  <s>   {generate_prose(n, 40)}  ") for n in range(20)],
        (20, "It's <|endoftext|> over"),
    ]
    counts_df = count_tokens(create_documents_df(spark, rows), other_file).select(
        "doc_id", "n_tokens"
    )
    assert_rows_equal(
        counts_df, [(doc_id, len(other_library(text or ""))) for doc_id, text in rows]
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither a .json nor a .model"):
        read_tokenizer("ranks.txt")
