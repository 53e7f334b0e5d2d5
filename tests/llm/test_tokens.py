"""Token files and packed sequences hold exactly the ids that the tokenizer gives."""
from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskline.llm import packing, token_files
from riskline.llm.tokens import vocabulary_path

TEXTS = ["Plain words, plain words.", None, "", "ΑΣ İstanbul é   naïve 漢字 🙂", "<|endoftext|> it's 1234", "many words " * 3000, "x" * 5000]
ROWS = [(7 * k % 31, t, "s", 1) for k, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, part string, start long")


def true_ids(end: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for i, t, *_ in ROWS}


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, docs, tmp_path):
    ids, want, start = true_ids(2), set(), 0
    for i in sorted(ids):
        want.add((i, start, len(ids[i]), checksum(ids[i])))
        start += len(ids[i])
    assert {tuple(r) for r in token_files.token_file_round_trip(spark, docs).collect()} == want
    folder = str(tmp_path / "files")
    token_files.write_token_files(docs, folder)
    assert all(token_files.read_document(spark, folder, i).tolist() == x for i, x in ids.items())
    assert token_files.read_document(spark, folder, 30) is None


def test_token_files_of_an_empty_table(spark, docs):
    assert token_files.token_file_round_trip(spark, docs.limit(0)).count() == 0


def test_packed_pieces_cover_all_ids_without_gaps(spark, docs):
    want = {(i, k, at, len(x[at:at + 2048]), checksum(x[at:at + 2048])) for i, x in true_ids(0).items() for k, at in enumerate(range(0, len(x), 2048))}
    rows, sequences = packing.pack_documents(spark, docs).collect(), defaultdict(list)
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    for r in rows:
        sequences[r.sequence_id].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack_documents(spark, docs.limit(0)).count() == 0


def test_packing_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 2049, 4000)
    sequence, offset = packing.pack(lengths)
    assert np.bincount(sequence, lengths).max() <= 2048 and (offset + lengths).max() <= 2048
    # Items above half a sequence can't share one, which bounds any packing from below.
    assert sequence.max() + 1 <= 1.02 * max(-(-lengths.sum() // 2048), (lengths > 1024).sum())


def test_two_documents_replace_the_smallest():
    sequence, _ = packing.pack(np.array([6, 3, 2, 2]), room=10)  # 6 + 3 leaves a gap that 6 + 2 + 2 fills
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_sequences_hold_every_small_group_of_lengths():
    rng = np.random.default_rng(2)
    for _ in range(2000):
        room = int(rng.integers(1, 30))
        lengths = rng.integers(1, room + 1, rng.integers(1, 12))
        sequence, offset = packing.pack(lengths, room)
        for own in range(sequence.max() + 1):
            items = np.flatnonzero(sequence == own)
            items = items[np.argsort(offset[items])]
            assert lengths[items].sum() <= room and (offset[items] == np.cumsum(lengths[items]) - lengths[items]).all()
