import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tenorlake.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [*" \n\t\r  　\u0085́aZé語9.'", "\x01", "'s", "the", "<|endoftext|>"]


def assert_same_ids(encoder: TextEncoder, tokenizer: Tokenizer, texts: list[str]):
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def pair(request, spark):
    path = resolve_tokenizer_path(request.param)
    return TextEncoder(spark, path, end_id=7), Tokenizer.from_file(path)


def test_encoder_matches_tokenizer_on_edge_case_texts(pair):
    assert_same_ids(*pair, EDGE_CASE_TEXTS[1:])


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=4
    )
)
def test_splitting_at_word_boundaries_preserves_token_ids(pair, texts):
    assert_same_ids(*pair, texts)


def test_texts_are_not_split_when_tokenizer_adds_prefix_space(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    assert_same_ids(
        TextEncoder(spark, path, end_id=7),
        tokenizer,
        ["one\ntwo", *EDGE_CASE_TEXTS[1:]],
    )


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    encoder = TextEncoder(spark, path, end_id=70_000, specials_as_text=True)
    ids, _ = encoder.encode(pa.array(["<|endoftext|>"]))
    assert 50256 not in ids and ids[-1] == 70_000
