"""Tests for sum-of-squares bin packing and per-word tokenisation."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from forecourt.llm.tables import resolve_tokenizer_path
from forecourt.llm.token_ids import TokenizerFile
from tests.llm.corpus import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    generate_text,
)
from tests.support import table_rows


def tokenise_whole_texts(tokenizer_name, rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (row[0], np.array([*encoding.ids, 1], "<u4"))
        for row, encoding in zip(rows, encodings)
    ]


def reference_chunks(tokenizer_name, rows, window):
    return [
        (doc_id, start, len(ids), ids[start : start + window].tobytes())
        for doc_id, ids in tokenise_whole_texts(tokenizer_name, rows)
        for start in range(0, len(ids), window)
    ]


def packed_lengths(pieces, window):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


def test_each_placement_minimises_sum_of_squares():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(30)
    fill_levels = defaultdict(int)

    def placement_cost(window, length):
        new_levels = {**fill_levels, window: fill_levels.get(window, 0) + length}
        return sum(
            n * n for level, n in Counter(new_levels.values()).items() if level < 30
        )

    for _ in range(400):
        length = rng.randint(1, 30)
        candidates = [
            window for window in fill_levels if fill_levels[window] + length <= 30
        ] + [len(fill_levels)]
        window, offset = packer.place(length)
        assert placement_cost(window, length) == min(
            placement_cost(w, length) for w in candidates
        )
        assert offset == fill_levels[window]
        fill_levels[window] += length
    with pytest.raises(ValueError):
        packer.place(31)


def test_packer_avoids_best_fit_fragmentation():
    # Best-fit packing fills many 9-token windows to 8 tokens, leaving a gap no piece fits.
    lengths = random.Random(2).choices([2, 3], k=20_000)
    packer = SumOfSquaresPacker(9)
    assert 9 * len({packer.place(length)[0] for length in lengths}) < 1.002 * sum(
        lengths
    )


@pytest.mark.parametrize("name", [queries.BPE_FILE, "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenisation(spark, name):
    fragments = [
        *" \n\t\r'\u00a0\u2028\u3000\x85\x1f1é漢.",
        "  ",
        "s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(1000)
    ] + make_edge_case_rows()
    rows += [
        (-code, "a{0}1{0} {0}{0}.{0}  {0}".format(chr(code)))
        for code in range(1, 0x600)
    ]
    pieces = chunk_documents(
        frame(spark, rows), resolve_tokenizer_path(name), end_id=1, window=64
    )
    expected = Counter(reference_chunks(name, rows, 64))
    assert (
        collect_row_counts(pieces, "doc_id", "start", "doc_tokens", "ids") == expected
    )


def test_fast_paths_apply_only_to_plain_byte_level_bpe():
    byte_level_bpe = TokenizerFile.read(resolve_tokenizer_path(queries.BPE_FILE))
    word_bpe = TokenizerFile.read(resolve_tokenizer_path("word_bpe_49k.json"))
    assert (
        byte_level_bpe.separators
        and byte_level_bpe.ranks
        and not word_bpe.separators
        and not word_bpe.ranks
    )


def test_multiple_streams_assemble_into_sequences_regardless_of_partitioning(
    spark, no_shortcuts
):
    rows = [(n, generate_text(n, n % 70)) for n in range(300)] + make_edge_case_rows()
    pieces = chunk_documents(
        frame(spark, rows),
        resolve_tokenizer_path(queries.BPE_FILE),
        end_id=1,
        window=128,
    )
    packed, repacked = (
        pack_pieces(pieces.repartition(n), 128, stream_pieces=200) for n in (2, 5)
    )
    assert collect_row_counts(packed, "*") == collect_row_counts(repacked, "*")
    assert collect_row_counts(packed, *pieces.columns) == collect_row_counts(
        pieces, "*"
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 7, 128).collect()
    }
    assert len(sequences) == len(packed_lengths(packed.collect(), 128))
    for piece in packed.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[sum(row.lengths) :]
        assert padding.tolist() == [7] * (128 - sum(row.lengths))


def test_training_sequences_follow_manifest_and_reject_mismatched_documents(
    spark, no_shortcuts
):
    rows = [
        *make_edge_case_rows(),
        (1, "one text"),
        (1, "its twin"),
        (None, "no id either"),
    ]
    manifest = queries.build_packing_manifest(frame(spark, rows))
    sequences = queries.build_training_sequences(frame(spark, rows), manifest)
    ids = dict(sequences.select("sequence_id", "ids").collect())
    actual = [
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            ids[p.sequence_id][4 * p.offset :][: 4 * p.length],
        )
        for p in manifest.collect()
    ]
    assert Counter(actual) == Counter(reference_chunks(queries.BPE_FILE, rows, 2048))
    with pytest.raises(PySparkException, match="differ from the plan"):
        queries.build_training_sequences(frame(spark, rows[:-1]), manifest).collect()


def test_conflicting_columns_are_preserved_or_overwritten(spark):
    packed = pack_pieces(frame(spark, [(5,), (3,)], "length long"), window=8)
    assert collect_row_counts(packed, "stream", "sequence_id") == {("mine", 0): 2}


def test_empty_table(spark):
    assert queries.build_packing_manifest(frame(spark, [])).collect() == []


def test_packing_manifest_matches_reference_on_corpus(spark, corpus_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in table_rows(corpus_dir, "documents")]
    manifest = queries.packed_documents(spark, corpus_dir)
    assert collect_row_counts(
        manifest, "doc_id", "start", "doc_tokens", "length", "ids_crc32"
    ) == Counter(
        (*piece, len(ids) // 4, zlib.crc32(ids))
        for *piece, ids in reference_chunks(queries.BPE_FILE, rows, 2048)
    )
    assert np.mean(packed_lengths(manifest.collect(), 2048)) > 0.95 * 2048
