"""Token files round-trip tokenizer output exactly, and reads decompress only the needed frames."""

import io
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callsift.llm import queries
from callsift.llm.token_store import TokenStore, read_file, write_file
from callsift.llm.tokenizing import shared_encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import dataset_path, collect_sorted_tuples

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aAJIàíéÉßİΣ.,!'-<|7 \n\t \x85\x1č̸",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoded = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encoded]


def test_word_by_word_encoding_matches_tokenizer(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))

    @settings(max_examples=1_000, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
        )
    )
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == expected

    with shared_encoder(spark, tokenizer_path(WORD_BPE), 2) as encoder:
        assert encoder.word_by_word
        assert_ids_match()


@pytest.mark.parametrize(
    ("name", "end_id", "dtype", "odd"),
    [
        (WORD_BPE, 2, "<u2", EDGE_CASE_TEXTS),
        (BYTE_BPE, 70_000, "<u4", EDGE_CASE_TEXTS[:-1]),
    ],
)
def test_round_trip(documents, frame, tmp_path, name, end_id, dtype, odd):
    texts = [*odd, *(generate_text(300, seed) for seed in range(60))]
    rows = [(7 * index - 20, text) for index, text in enumerate(texts)]
    docs = documents([*reversed(rows), rows[9], (None, "no id")])
    store = TokenStore.write(
        docs, str(tmp_path / "store"), tokenizer_path(name), end_id, 4_096
    )
    expected_ids = reference_token_ids(name, texts, end_id)
    offsets = np.cumsum([0, *map(len, expected_ids)])
    expected_rows = [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(rows, offsets, expected_ids)
    ]
    assert collect_sorted_tuples(store.read()) == expected_rows

    requested_ids = frame(
        [(-99,), (-20,), (-20,), (-19,), (None,), (rows[-1][0],)], "doc_id bigint"
    )
    assert collect_sorted_tuples(store.read(requested_ids)) == [
        expected_rows[0],
        expected_rows[-1],
    ]

    files = sorted(Path(tmp_path, "store").glob("*.zst"))
    compressed = b"".join(file.read_bytes() for file in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert (
        len(files) > 1
        and decompressed == np.concatenate(expected_ids).astype(dtype).tobytes()
    )


def test_write_rolls_over_to_new_file_at_size_limit(documents, folder):
    texts = [generate_text(3_000 if n == 20 else 100, n) for n in range(40)]
    docs = documents(enumerate(texts))
    store = TokenStore.write(
        docs, folder, tokenizer_path(WORD_BPE), 2, file_bytes=2_000
    )
    expected_ids = reference_token_ids(WORD_BPE, texts, 2)
    offsets = np.cumsum([0, *map(len, expected_ids)])
    expected_rows = [
        (n, offsets[n], np.array(ids, "<u4").tobytes())
        for n, ids in enumerate(expected_ids)
    ]
    assert (
        collect_sorted_tuples(store.read(), "doc_id", "start", "ids") == expected_rows
    )
    assert (
        collect_sorted_tuples(
            store.read(docs.filter("doc_id % 5 = 0")), "doc_id", "start", "ids"
        )
        == expected_rows[::5]
    )
    assert max(collect_sorted_tuples(store.manifest(), "n_docs")) <= (4,)


def test_large_id_lookups_are_batched(spark, documents, folder, monkeypatch):
    monkeypatch.setattr("callsift.llm.token_store.IDS_PER_READ", 100)
    docs = documents((n, generate_text(20, n)) for n in range(40))
    store = TokenStore.write(docs, folder, tokenizer_path(WORD_BPE), 2)
    requested_ids = spark.range(20_000).selectExpr("id % 5000 AS doc_id")
    assert collect_sorted_tuples(store.read(requested_ids)) == collect_sorted_tuples(
        store.read()
    )
    assert max(len(row.wanted) for row in store._by_file(requested_ids).collect()) < 200


def test_corruption_is_isolated_to_affected_frame():
    stream = io.BytesIO()
    write_file(
        stream, [(n, bytes([n, 0]) * 50) for n in range(3)], id_bytes=2, frame_bytes=1
    )
    content = stream.getvalue()
    # Corrupt a byte of the first frame, then its checksum in the seek table.
    for offset in (12, len(content) - 9 - 3 * 12 - 1):
        corrupted = io.BytesIO(
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
        [(doc_id, start, ids)] = read_file(corrupted, [2])
        assert (doc_id, start, ids.tolist()) == (2, 100, [2] * 50)
        with pytest.raises(OSError, match="frame 0"):
            list(read_file(corrupted, [0]))
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(OSError):
            list(read_file(io.BytesIO(truncated)))


def test_write_handles_empty_input_and_rejects_overwrite(documents, folder):
    store = TokenStore.write(documents([]), folder, tokenizer_path(WORD_BPE), 2)
    assert (
        collect_sorted_tuples(store.read())
        == collect_sorted_tuples(store.read(documents([(1, "a")])))
        == []
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(documents([]), folder, tokenizer_path(WORD_BPE), 2)


def test_token_files_query_reads_back_every_document(spark):
    docs = (
        pq.read_table(f"{dataset_path('sf0.01')}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected_ids = reference_token_ids(WORD_BPE, docs["text"], 2)
    lengths = list(map(len, expected_ids))
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected_ids]
    expected_rows = list(
        zip(docs["doc_id"], np.cumsum([0, *lengths]), lengths, checksums)
    )
    assert (
        collect_sorted_tuples(queries.token_files(spark, dataset_path("sf0.01")))
        == expected_rows
    )
