import hashlib
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from edgewarden.llm import jobs
from edgewarden.llm.arrays import Ragged
from edgewarden.llm.bpe import decode_documents, encode_documents
from edgewarden.llm.merges import MergeTable
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_docs_df, make_prose


def apply_merges(word, merges):
    parts = [bytes([byte]) for byte in word]
    while matches := [
        (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
    ]:
        _, i = min(matches)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(12))
def test_verify_accepts_proposals_iff_they_match_reference(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 6:
            tokens.append(left + right)
            merges.append((left, right))
    vocab = [*(bytes([byte]) for byte in range(256)), *tokens[2:]]
    table = MergeTable(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    words = [
        bytes(word) for length in range(9) for word in product(b"ab", repeat=length)
    ]
    words.append(bytes(rng.choices(b"ab", k=300)))
    expected = [
        [vocab.index(part) for part in apply_merges(word, merges)] for word in words
    ]
    rows = Ragged.of_bytes(pa.array(words))
    proposed = table.propose(rows)
    assert table.verify(proposed).tolist() == [
        a.tolist() == b for a, b in zip(proposed, expected)
    ]
    assert [ids.tolist() for ids in table.encode(rows)] == expected


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    spark, byte_tokenizer
):
    rng = random.Random(0)
    alphabet = [*"ab sS't.1\n\t é  　\x85\x1c汉ж", "  ", "'ll", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(3000)
    ]
    all_characters = " ".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000, 7)]))
    long_word = "".join(rng.choices("etaoinshr", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        all_characters,
        long_word,
        make_prose(50_000, 1),
    ]
    docs = make_docs_df(
        spark, [(None, text) for text in texts], "token_ids", "decoded_text"
    )
    rows = decode_documents(
        encode_documents(docs, byte_tokenizer), byte_tokenizer
    ).collect()
    reference = Tokenizer.from_file(byte_tokenizer)
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.decoded_text) == (len(row.token_ids), row.text or "")


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, byte_tokenizer):
    id_lists = [[162, 109], [64, 99_999, 50_256], [-1, None, 64], None]
    encoded = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids ARRAY<INT>"
    )
    decode = Tokenizer.from_file(byte_tokenizer).decode
    expected = [
        *(decode(ids, skip_special_tokens=False) for ids in id_lists[:2]),
        "a",
        "",
    ]
    decoded = decode_documents(encoded, byte_tokenizer).collect()
    assert [row.decoded_text for row in decoded] == expected


def test_empty_input_binary_output_and_unsupported_tokenizer(
    spark, byte_tokenizer, word_tokenizer
):
    assert encode_documents(make_docs_df(spark, []), byte_tokenizer).count() == 0
    assert (
        encode_documents(make_docs_df(spark, [(1, None)]), byte_tokenizer)
        .first()
        .token_ids
        == []
    )
    packed = encode_documents(
        make_docs_df(spark, [(1, "a é")]), byte_tokenizer, binary=True
    )
    assert decode_documents(packed, byte_tokenizer).first().decoded_text == "a é"
    with pytest.raises(ValueError):
        encode_documents(make_docs_df(spark, []), word_tokenizer)


def test_round_trip_job_matches_reference_tokenizer(
    spark, small_dir, sample_texts, byte_tokenizer
):
    rows = collect_by_id(jobs.bpe_round_trip(spark, small_dir))
    reference = Tokenizer.from_file(byte_tokenizer)
    for doc_id, text in sample_texts.items():
        ids = np.array(reference.encode(text, add_special_tokens=False).ids, "<u4")
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        assert rows[doc_id][1:] == (len(ids), *digests)
