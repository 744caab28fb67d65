import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltwork.llm.frames import iter_text_blocks
from smeltwork.llm.words import ALPHANUMERIC, NOT_SPACE, TokenizedTexts
from tests.llm.corpora import words_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB9 _\n\0é\u212a😀", max_size=30), max_size=8))
def test_tokenization_matches_reference_regex_across_blocks(texts):
    tokens, counts = [], []
    for block in iter_text_blocks(pa.array(texts, pa.string()), 40):
        tokenized = TokenizedTexts.of(block, ALPHANUMERIC)
        tokens += [word.decode() for word in tokenized.spellings().to_pylist()]
        counts += tokenized.counts.tolist()
    assert tokens == [word for text in texts for word in words_of(text)]
    assert counts == [len(words_of(text)) for text in texts]


def test_word_hash_depends_on_every_byte():
    words = [
        "x" * prefix_len + "y" + "x" * suffix_len
        for prefix_len in range(60)
        for suffix_len in range(60)
    ]
    hashes = (
        TokenizedTexts.of(pa.array([" ".join(words), *words]), NOT_SPACE)
        .hashes()
        .tolist()
    )
    assert len(set(hashes)) == len(words)
    assert hashes[: len(words)] == hashes[len(words) :]
