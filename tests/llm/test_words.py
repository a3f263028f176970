import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewarden.llm.arrays import flatten_spans, group_spans_by_row
from edgewarden.llm.batches import SLICE_BYTES, iter_slices
from edgewarden.llm.words import split_words
from tests.llm.corpora import split


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB \n\v\x00é", max_size=40), min_size=1))
def test_split_words_matches_reference_and_hashes_by_content(texts):
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [word for text in texts for word in split(text, lower=True)]
    assert actual.spellings.to_bytes().to_pylist() == expected
    assert actual.counts.tolist() == [len(split(text)) for text in texts]
    word_hash_pairs = set(zip(expected, actual.hashes().tolist()))
    assert (
        len(word_hash_pairs)
        == len(set(expected))
        == len({word_hash for _, word_hash in word_hash_pairs})
    )


def test_spans_merge_within_a_row_but_not_across_rows():
    offsets = np.array([0, 5, 5, 9])
    spans, covered_counts = group_spans_by_row(
        np.array([5, 0, 2, 8]), np.array([7, 2, 5, 9]), offsets
    )
    assert covered_counts.tolist() == [5, 0, 3]
    assert [bounds.tolist() for bounds in flatten_spans(spans, offsets)] == [
        [0, 5, 8],
        [5, 7, 9],
    ]


def test_slices_respect_size_limit_and_preserve_all_rows():
    texts = ["a" * 1000] * 5000 + ["b" * 2 * SLICE_BYTES, None]
    slices = list(iter_slices([pa.record_batch({"text": texts})]))
    assert all(batch.nbytes <= SLICE_BYTES or batch.num_rows == 1 for batch in slices)
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
