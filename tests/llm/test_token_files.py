import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from edgewarden.llm import jobs
from edgewarden.llm.arrays import Ragged
from edgewarden.llm.bit_packing import (
    TokenFile,
    TokenFileWriter,
    min_bit_width,
    pack,
    unpack,
)
from edgewarden.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_docs_df, make_prose


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_least_significant_bit_first(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 21)
    packed = pack(ids, bits)
    assert int.from_bytes(packed, "little") == sum(
        int(x) << i * bits for i, x in enumerate(ids)
    )
    assert unpack(packed, bits).tolist() == [*ids, 0, 0, 0]
    assert (min_bit_width(2**bits), min_bit_width(2**bits + 1)) == (bits, bits + 1)
    with pytest.raises(ValueError):
        pack(np.array([2**bits]), bits)


def test_token_file_supports_arbitrary_range_reads():
    ids = np.arange(40) * 50
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, 11)
    for block in np.split(ids, [3, 19]):
        writer.add_block(pa.array([1]), Ragged(block, np.array([0, len(block)])))
    writer.finish()
    data = stream.getvalue()
    token_file = TokenFile(pa.BufferReader(data))
    for start in range(41):
        assert all(
            (token_file.tokens(start, end) == ids[start:end]).all()
            for end in range(start, 41)
        )
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(data[:-1]))


@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, word_tokenizer, by_word):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "last"),
        (3, "one"),
        (-4, "first " + " " * 3_000_000),
    ]
    output_dir = str(tmp_path / "token files")
    docs = make_docs_df(spark, rows, "start", "file")
    write_token_files(
        docs, output_dir, word_tokenizer, end_id=2, by_word=by_word, file_tokens=1
    )
    # Simulate a partial file from a lost executor. It is not in the manifest, so reads ignore it.
    (tmp_path / "token files" / "tokens" / "000000-0000-lost.bin").write_bytes(
        b"half a file"
    )
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    encode = Tokenizer.from_file(word_tokenizer).encode
    expected = [
        [*encode(text or "", add_special_tokens=False).ids, 2] for _, text in rows
    ]
    starts = accumulate(map(len, expected), initial=0)
    assert sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    ) == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]
    assert (
        read_token_range(spark, output_dir, 1, 10**9).tolist() == sum(expected, [])[1:]
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, word_tokenizer, end_id=2)


def test_empty_table_and_long_text(spark, tmp_path, word_tokenizer):
    write_token_files(
        make_docs_df(spark, []), str(tmp_path / "empty"), word_tokenizer, end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "empty")).count() == 0
    text = make_prose(50_000, 1)
    output_dir = str(tmp_path / "long")
    write_token_files(
        make_docs_df(spark, [(1, text)]),
        output_dir,
        word_tokenizer,
        end_id=2,
        by_word=True,
    )
    expected = (
        Tokenizer.from_file(word_tokenizer).encode(text, add_special_tokens=False).ids
    )
    assert read_token_files(spark, output_dir).first().token_ids == [*expected, 2]


def test_job_matches_reference_tokenizer(
    spark, small_dir, sample_texts, word_tokenizer
):
    rows = collect_by_id(jobs.packed_token_files(spark, small_dir))
    start = 0
    encode = Tokenizer.from_file(word_tokenizer).encode
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert rows[doc_id][1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
