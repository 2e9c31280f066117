"""Test vectorized tokenization against a regex-based reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from paxwatch.llm.words import Words, iter_text_chunks
from tests.llm.corpus import lower_ascii, split_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x00 \N{AIRPLANE DEPARTURE}", max_size=14),
    max_size=6,
)


@given(TEXTS, st.integers(0, 2))
@settings(deadline=None)
def test_tokenization_matches_reference_on_sliced_batches(texts, offset):
    words = Words.split(pa.array(texts, pa.string())[offset:])
    expected = [split_words(lower_ascii(text)) for text in texts[offset:]]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.vocabulary.take(words.ids).to_pylist() == sum(expected, [])


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_hashes_match_iff_shingles_are_equal(texts, size):
    hashes = [
        h
        for text in texts
        for h in Words.split(pa.array([text], pa.string()))
        .shingle_hashes(size)
        .tolist()
    ]
    shingles = [
        tuple(w[i : i + size])
        for w in (split_words(lower_ascii(text)) for text in texts)
        for i in range(len(w))
    ]
    assert (
        Words.split(pa.array(texts, pa.string())).shingle_hashes(size).tolist()
        == hashes
    )
    assert len(set(hashes)) == len(set(shingles)) == len(set(zip(hashes, shingles)))


def test_chunks_contain_each_text_exactly_once():
    texts = pa.array([None, "a" * 3_000_000, "b", *["c" * 400_000] * 6, ""])
    assert len(list(iter_text_chunks(texts))) > 2
    assert pa.concat_arrays(list(iter_text_chunks(texts))) == texts
