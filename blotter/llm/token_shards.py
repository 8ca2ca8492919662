"""Write a corpus as shards of token sequences in training order.

Documents are ordered by id, terminated with an end-of-text token and concatenated into one stream,
which is split into fixed-length sequences. A keyed permutation assigns each sequence a slot (its
position in the training order), and each shard holds a contiguous range of slots:

    <folder>/manifest.json
    <folder>/wave=0/shard=17/part-*

A shard is a flat file of fixed-width records: the little-endian token ids of one sequence, then a
guard of line feeds as wide as one id. A trainer reads the shards sequentially and can resume from
any slot with a single seek.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    sizes_to_offsets,
    run_ids_and_positions,
    release_memory,
    row_slices,
)
from blotter.llm.byte_pairs import BytePairEncoder, BytePairVocabulary
from blotter.llm.feistel import FeistelPermutation
from blotter.llm.text import null_to_empty
from blotter.operators.joins import lookup_join
from blotter.session import settings, get_shuffle_partitions
from blotter.sources.files import Location
from blotter.sources.scratch import materialise

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 2048

_MANIFEST = "manifest.json"
_GUARD = "\n"
_SLICE_BYTES = 2**24
_RECORDS_PER_BATCH = 128
_WRITE_SETTINGS = {
    # Delete each wave's shuffle files before the next wave starts, to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A row holds the tokens of many documents, so the default batch of 4,096 rows would take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**23),
}


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read the shards, stored as the manifest. `tokens` excludes padding."""

    tokens: int
    id_type: str
    end_of_text: int
    sequence_length: int
    sequences_per_shard: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    @property
    def stride(self) -> int:
        """The record size in bytes, including the guard."""
        return (self.sequence_length + 1) * self.id_bytes

    @property
    def order(self) -> FeistelPermutation:
        """The invertible mapping from a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def parse(self, records: bytes) -> np.ndarray:
        """Decode complete records into one row of token ids each, validating the guards."""
        rows = np.frombuffer(records, self.id_type).reshape(
            -1, self.sequence_length + 1
        )
        if rows[:, -1].tobytes().strip(_GUARD.encode()):
            raise ValueError(
                "a shard is damaged: its records do not end where they should"
            )
        return rows[:, :-1]


class TokenShards:
    """A complete set of token shards in a folder on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)
        self.layout = ShardLayout(**json.loads((self._folder / _MANIFEST).read_text()))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        vocabulary: BytePairVocabulary,
        key: str,
        sequence_length: int = SEQUENCE_LENGTH,
        sequences_per_shard: int = SEQUENCES_PER_SHARD,
        waves: int = 4,
    ) -> TokenShards:
        """Tokenize the `text` of all `docs` and write the sequences to a new folder, permuted by `key`.

        The output depends on the rows and the key, not on the partitioning. Null and empty texts produce
        only an end-of-text token, which also pads the last sequence. Every row is written, including
        duplicates. Rows with a null `doc_id` come first, and rows that share an id have no guaranteed order.
        Token ids match the tokenizer's exactly for texts of any length, and other columns are not read.
        Empty input produces no shards. The manifest is written last and serves as the success marker.

        Shards are written in `waves`, so the shuffle needs disk space for only one wave at a time.
        """
        spark = docs.sparkSession
        target = Location(docs.sparkSession, folder)
        if target.count("*"):
            raise FileExistsError(f"{folder} is not empty")
        runs = materialise(_tokenize_runs(docs, vocabulary), compression="zstd")
        run_offsets = materialise(_compute_run_offsets(runs))
        num_tokens = runs.agg(F.sum("length")).first()[0] or 0
        id_type = vocabulary.id_type.str
        end_of_text = vocabulary.end_of_text
        layout = ShardLayout(
            num_tokens, id_type, end_of_text, sequence_length, sequences_per_shard, key
        )

        with_offsets = lookup_join(runs, run_offsets, ["run"], "inner").select(
            "start", "ids"
        )
        shards_per_wave = max(1, math.ceil(layout.shards / waves))
        with settings(spark, _WRITE_SETTINGS):
            for wave, first_shard in enumerate(
                range(0, layout.shards, shards_per_wave)
            ):
                shards = range(
                    first_shard, min(first_shard + shards_per_wave, layout.shards)
                )
                _write_shards(
                    _split_runs_by_sequence(with_offsets, layout, shards),
                    f"{target.path}/wave={wave}",
                    layout,
                    shards,
                )
        (target / _MANIFEST).create_text(json.dumps(asdict(layout), indent=1))
        return cls(spark, folder)

    def stream(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield the token ids of each sequence in training order, resuming from `first_slot`."""
        layout = self.layout
        for shard in range(first_slot // layout.sequences_per_shard, layout.shards):
            (file,) = self._folder.glob(f"wave=*/shard={shard}/part-*")
            skipped = max(0, first_slot - shard * layout.sequences_per_shard)
            for block in (self._folder / file).read_blocks(
                skipped * layout.stride, _RECORDS_PER_BATCH * layout.stride
            ):
                yield from layout.parse(block)

    def table(self) -> DataFrame:
        """Read the shards as one row per sequence: `slot`, `shard`, `byte_offset`, `sequence_no` and `token_ids`.

        `token_ids` keeps the shard's packed binary encoding, using the layout's `id_type`.
        """
        layout = self.layout
        schema = "slot long, shard long, byte_offset long, sequence_no long, token_ids binary"

        def parse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                    records = layout.parse(content.as_buffer())
                    for start in range(0, len(records), _RECORDS_PER_BATCH):
                        yield _to_record_batch(
                            layout,
                            shard,
                            start,
                            records[start : start + _RECORDS_PER_BATCH],
                        )

        if not layout.shards:
            return self._spark.createDataFrame([], schema)
        reader = self._spark.read.format("binaryFile").option(
            "basePath", self._folder.path
        )
        return (
            reader.load(f"{self._folder.path}/wave=*")
            .select("shard", "content")
            .mapInArrow(parse_shards, schema)
        )


def _tokenize_runs(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Return the token `ids` of each `run` of documents, with its first `doc_id` and its `length` in tokens.

    A run is a group of adjacent rows with consecutive ids. It is contiguous in the stream, so it needs one offset.
    """

    def pack_runs(doc_ids: np.ndarray, token_ids: pa.Array) -> pa.RecordBatch:
        lengths = token_ids.value_lengths().to_numpy()
        terminated = np.insert(
            token_ids.flatten().to_numpy(), np.cumsum(lengths), vocabulary.end_of_text
        )
        starts = np.flatnonzero(np.diff(doc_ids, prepend=doc_ids[0]) != 1)
        offsets = sizes_to_offsets(lengths + 1)[np.append(starts, len(lengths))]
        packed = from_flat_bytes(
            terminated.astype(vocabulary.id_type), offsets * vocabulary.id_type.itemsize
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids[starts],
                "length": np.diff(offsets),
                "ids": packed.cast("binary"),
            }
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(vocabulary)
        for rows in row_slices(batches, "text", _SLICE_BYTES):
            remaining_doc_ids = (
                rows["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            )
            for token_ids in encoder.encode(rows["text"]):
                doc_ids, remaining_doc_ids = np.split(
                    remaining_doc_ids, [len(token_ids)]
                )
                yield pack_runs(doc_ids, token_ids)
            release_memory()

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    runs = texts.mapInArrow(tokenize_batches, "doc_id long, length long, ids binary")
    return runs.withColumn("run", F.monotonically_increasing_id())


def _compute_run_offsets(runs: DataFrame) -> DataFrame:
    """Compute each `run`'s token offset: the total of preceding range partitions plus a prefix sum within its own."""
    partitioned = runs.select("doc_id", "run", "length").repartitionByRange(
        "doc_id", "run"
    )
    partitioned = materialise(partitioned.withColumn("range", F.spark_partition_id()))
    totals = partitioned.groupBy("range").agg(F.sum("length").alias("total"))
    offsets = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias(
            "earlier"
        ),
    )
    running_total = F.sum("length").over(
        Window.partitionBy("range").orderBy("doc_id", "run")
    )
    start = F.col("earlier") + running_total - F.col("length")
    return lookup_join(partitioned, materialise(offsets), ["range"], "inner").select(
        "run", start.alias("start")
    )


def _split_runs_by_sequence(
    runs: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Split runs at sequence boundaries. Return the segments in `shards` with their `slot` and `offset` within it."""

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = to_flat_bytes(batch["ids"])
            starts = batch["start"].to_numpy()
            first_seq = starts // layout.sequence_length
            last_seq = (
                starts + np.diff(bounds) // layout.id_bytes - 1
            ) // layout.sequence_length
            run, position = run_ids_and_positions(last_seq - first_seq + 1)
            offsets = np.maximum(
                (first_seq[run] + position) * layout.sequence_length, starts[run]
            )
            ids = from_flat_bytes(
                data,
                np.append(
                    bounds[run] + (offsets - starts[run]) * layout.id_bytes, len(data)
                ),
            )
            slot = layout.order.forward(first_seq[run] + position)
            shard = slot // layout.sequences_per_shard
            columns = {
                "shard": shard,
                "slot": slot,
                "offset": offsets % layout.sequence_length,
            }
            segments = pa.record_batch({**columns, "ids": ids.cast("binary")})
            yield segments.filter((shards.start <= shard) & (shard < shards.stop))

    return runs.mapInArrow(split_runs, "shard long, slot long, offset long, ids binary")


def _write_shards(
    segments: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> None:
    """Assemble segments into records and write one file per shard.

    Slots are contiguous, so they can be range-partitioned evenly without sampling or skew.
    Spark's text writer passes the bytes through unchanged and commits each file exactly once, even if tasks fail.
    """
    num_tasks = min(len(shards), get_shuffle_partitions(segments.sparkSession))
    with_range = segments.withColumn(
        "range",
        F.expr(f"int((shard - {shards.start}) * {num_tasks} div {len(shards)})"),
    )
    token_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    padding = F.lit(layout.end_of_text.to_bytes(layout.id_bytes, "little"))
    record = (
        F.rpad(token_ids, layout.sequence_length * layout.id_bytes, padding)
        .cast("string")
        .alias("record")
    )
    records = (
        with_range.repartitionById(num_tasks, "range")
        .groupBy("range", "shard", "slot")
        .agg(record)
    )
    sorted_records = records.sortWithinPartitions("shard", "slot").select(
        "shard", "record"
    )
    sorted_records.write.partitionBy("shard").text(
        folder, compression="none", lineSep=_GUARD * layout.id_bytes
    )


def _to_record_batch(
    layout: ShardLayout, shard: int, start: int, records: np.ndarray
) -> pa.RecordBatch:
    record_indices = start + np.arange(len(records))
    slots = shard * layout.sequences_per_shard + record_indices
    return pa.record_batch(
        {
            "slot": slots,
            "shard": np.full(len(records), shard),
            "byte_offset": record_indices * layout.stride,
            "sequence_no": layout.order.backward(slots),
            "token_ids": [ids.tobytes() for ids in records],
        }
    )
