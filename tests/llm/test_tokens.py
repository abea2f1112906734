"""Word-by-word encoding gives the ids that the library gives for whole texts."""

from struct import pack

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylake.llm.tokens import WordEncoder, read_vocabulary, vocabulary_path

VOCABULARY = read_vocabulary(vocabulary_path())
LIBRARY = Tokenizer.from_buffer(VOCABULARY)
ENCODER = WordEncoder(VOCABULARY)
FORGETFUL = WordEncoder(VOCABULARY, remember=3)


def check(text: str) -> None:
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    for encoder in (ENCODER, FORGETFUL):
        assert encoder.encode(text.encode()) == pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("text", [
    "", " \n", "It's we'll 'TIS.", "Élan, ÀÉ!!! x×. 3÷4 a²½ªº", "word.%%% (255) a_b", "J̌ é İI ΣΣ",
    "<|endoftext|> a <|ENDOFTEXT|> ½<|STARTOFTEXT|>", "中文 한글 ёЖ", "a\x1cb\x85c\xa0d\x00", "long" * 5000])
def test_odd_texts(text):
    check(text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aAbstTm drevl'’19½²×÷ÀÿßİΣς.,!<|>\n\x1c\x85\xa0́̌ë中-%_"), max_size=40))
def test_any_text(text):
    check(text)
