import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import alphanumeric, blank_separated
from trendspark.llm.arrays import mix64, hash_sequences
from trendspark.llm.tasks import iter_text_batches
from trendspark.llm.words import ALPHANUMERIC, NON_WHITESPACE, TokenizedTexts

TEXTS_STRATEGY = st.lists(st.text("aAbÉ😀1 \t\n\x0b\x00- ", max_size=60), max_size=6)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokenization_matches_reference_patterns(texts):
    for word_bytes, lowercase, tokenize in (
        (NON_WHITESPACE, False, blank_separated),
        (ALPHANUMERIC, True, alphanumeric),
    ):
        tokenized = TokenizedTexts.of(
            [text.encode() for text in texts], word_bytes, lowercase
        )
        expected = [word.encode() for text in texts for word in tokenize(text)]
        assert tokenized.strings().to_pylist() == expected
        assert tokenized.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert tokenized.spaced()[0] == b"".join(word + b" " for word in expected)
        hashes = tokenized.hashes().tolist()
        assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_sequence_hashes_depend_on_order_but_not_on_offset():
    first_hash, repeated_hash, swapped_hash = hash_sequences(
        mix64(np.array([1, 2, 7, 1, 2, 1])), np.array([0, 3, 4]), 2
    )
    assert first_hash == repeated_hash != swapped_hash


def test_text_batches_are_bounded_and_preserve_all_texts():
    texts = ["a" * 40, None, "b" * 500, "", *["c" * 30] * 20]
    batches = [batch for _, batch in iter_text_batches(pa.array(texts), limit=100)]
    assert [text for batch in batches for text in batch] == [
        (text or "").encode() for text in texts
    ]
    assert all(sum(map(len, batch[:-1])) <= 100 for batch in batches)
    assert not list(iter_text_batches(pa.array([], pa.string())))
