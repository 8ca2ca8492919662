import random

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import queries
from blotter.llm.byte_pairs import BytePairEncoder, BytePairVocabulary
from blotter.llm.feistel import FeistelPermutation
from blotter.llm.token_shards import TokenShards
from blotter.session import settings
from tests.llm.support import documents, make_documents, with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, rows_of


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary.load(queries.get_tokenizer_path(queries.BYTE_PAIR_FILE))


def decode_token_stream(sequences_df, vocabulary):
    """Decode the sequences in stream order, replacing each end-of-text token with NUL."""
    packed = b"".join(
        ids for _, ids in rows_of(sequences_df, "sequence_no", "token_ids")
    )
    stream = np.frombuffer(packed, vocabulary.id_type)
    encoding = BytePairEncoder(vocabulary).encoding
    tokens_by_doc = np.split(
        stream, np.flatnonzero(stream == vocabulary.end_of_text) + 1
    )
    return "\0".join(encoding.decode(tokens[:-1].tolist()) for tokens in tokens_by_doc)


def read_shard_bytes(output_dir):
    return {
        file.parent.name: file.read_bytes() for file in output_dir.glob("*/*/part-*")
    }


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(20_000)
    slots, other_key_slots = (
        FeistelPermutation(len(indices), key).forward(indices)
        for key in ("one", "other")
    )
    assert all(
        abs(np.corrcoef(slots, baseline)[0, 1]) < 0.03
        for baseline in (indices, other_key_slots, np.roll(slots, 1))
    )
    large_permutation = FeistelPermutation(10**15, "key")
    assert list(large_permutation.backward(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError, match="only the numbers"):
        large_permutation.forward(np.array([-1]))


def test_encoding_distinct_words_matches_full_text_encoding(vocabulary):
    rng = random.Random(0)
    encoder = BytePairEncoder(vocabulary)
    symbols = [*"    \n\t\x1c\x85\xa0\u2003\u3000\u1680'.1éя語—", "the", "s", "re"]
    random_texts = [
        "".join(rng.choices(symbols, k=rng.randrange(30))) for _ in range(20_000)
    ]
    for texts in ([*random_texts, " " + "x" * 3000], [""], [" "], ["a ", "b"]):
        actual = [
            ids
            for batch in encoder.encode(pa.array(texts))
            for ids in batch.to_pylist()
        ]
        assert actual == list(map(encoder.encoding.encode_ordinary, texts))


def test_long_text_encoding_matches_tokenizer_for_any_separator(vocabulary):
    encoder = BytePairEncoder(vocabulary)
    fragments = [
        "It's  a\n \nlong, long   text. ",
        "international\n",
        "information\t",
        '{"quantity":[12345,null]},',
        "ab",
    ]
    whitespace_runs = [
        " " * 5000,
        "\n" * 1025,
        "\n" * 1024,
        "\n\u3000 " * 700,
        "\n" * 2000 + "\x1c" + " " * 2000,
    ]
    texts = [fragment * (350_000 // len(fragment)) for fragment in fragments]
    texts += [
        prefix + run + suffix
        for prefix in ("", "it")
        for run in whitespace_runs
        for suffix in ("", "'s", "word", " word")
    ]
    actual = [
        ids for batch in encoder.encode(pa.array(texts)) for ids in batch.to_pylist()
    ]
    assert actual == list(map(encoder.encoding.encode_ordinary, texts))


def test_query_matches_single_process_reference(spark, corpus_dir, vocabulary):
    encoding = BytePairEncoder(vocabulary).encoding
    eot_id = vocabulary.end_of_text
    rows = rows_of(queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    stream = [
        token for _, text in rows for token in [*encoding.encode_ordinary(text), eot_id]
    ]
    sequences = np.array(stream + [eot_id] * (-len(stream) % 2048), "<u2").reshape(
        -1, 2048
    )
    slots = FeistelPermutation(len(sequences), "epoch 1").forward(
        np.arange(len(sequences))
    )
    actual = rows_of(queries.training_sequences(spark, corpus_dir), "slot", "token_ids")
    assert actual == sorted(
        (slot, ids.tobytes()) for slot, ids in zip(slots.tolist(), sequences)
    )


def test_query_includes_all_documents_in_id_order(spark, corpus_dir, vocabulary):
    texts = [
        text
        for _, text in rows_of(
            queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    ]
    assert decode_token_stream(
        queries.training_sequences(spark, corpus_dir), vocabulary
    ).rstrip("\0") == "\0".join(texts)


def test_shards_have_fixed_stride_and_resume_from_any_slot(spark, tmp_path, vocabulary):
    docs_df = documents(
        spark, [(i + i // 3, f"text {i}\r\n" * (i % 7)) for i in range(150)]
    )
    shards = TokenShards.write(docs_df, str(tmp_path / "a"), vocabulary, "key", 16, 10)
    layout = shards.layout
    rows_by_slot = rows_of(shards.table(), "slot", "shard", "byte_offset", "token_ids")
    assert [row[0] for row in rows_by_slot] == list(
        range(layout.sequences)
    ) and layout.shards > 8

    shard_bytes = read_shard_bytes(tmp_path / "a")
    assert sum(map(len, shard_bytes.values())) == layout.sequences * 34
    for _, shard, offset, ids in rows_by_slot:
        assert (
            np.frombuffer(shard_bytes[f"shard={shard}"], "<u2", 16, offset).tobytes()
            == ids
        )
    for slot in (0, 10, 37, layout.sequences - 1, layout.sequences):
        assert [ids.tobytes() for ids in shards.stream(slot)] == [
            row[3] for row in rows_by_slot[slot:]
        ]

    with settings(spark, NO_BROADCAST_CONF):
        TokenShards.write(
            docs_df.repartition(3, "text"),
            str(tmp_path / "b"),
            vocabulary,
            "key",
            16,
            10,
            waves=1,
        )
    assert read_shard_bytes(tmp_path / "b") == shard_bytes
    with pytest.raises(FileExistsError):
        TokenShards.write(docs_df, str(tmp_path / "a"), vocabulary, "key")
    with pytest.raises(ValueError, match="damaged"):
        layout.parse(shard_bytes["shard=0"][2:36])


def test_handles_nulls_duplicates_conflicting_columns_and_long_texts(
    spark, tmp_path, vocabulary
):
    long_texts = ["é word " * 200_000, "x" * 1_200_000, " " * 1_200_000 + "end"]
    rows = [
        (None, "first"),
        (-5, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
        *enumerate(long_texts, 9),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, reversed(rows)), "ids run length start slot"
    )
    shards = TokenShards.write(docs_df, str(tmp_path), vocabulary, "key")
    assert decode_token_stream(shards.table(), vocabulary).rstrip("\0") == "\0".join(
        text or "" for _, text in rows
    )


def test_handles_empty_input(spark, tmp_path, vocabulary):
    shards = TokenShards.write(
        make_documents(spark, []), str(tmp_path), vocabulary, "key"
    )
    assert shards.table().count() == 0 and not list(shards.stream())
