"""Bit-packed storage for token ids, using the minimum bit width for the vocabulary.

A token folder holds two Parquet tables, so it works on any file system that Spark can write to and
task retries are safe.

- `blocks` stores the ids of whole documents in `payload`: id `i` starts at bit `i * bits`, least
  significant bit first. `offset` is the block's token offset within its `shard`, and `doc_ids` and
  `ends` give each document's end offset within the block. Shards, blocks and documents are sorted
  by `doc_id`, and there is one file per shard.
- `shards` stores each shard's global token offset. Only this table needs a corpus-wide prefix sum.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from perigee.llm.documents import normalized_text
from perigee.llm.texts import chunk_slices, split_buffer
from perigee.llm.tokenizing import TOKEN_ID_DTYPE, TEXT_BYTES_PER_CALL, Encoder
from perigee.operators.joins import size_aware_lookup
from perigee.operators.skew import get_shuffle_partitions
from perigee.runtime.folders import Folder
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

IDS_PER_BLOCK = 16_384
ROW_GROUP_BYTES = 4 << 20

_BLOCKS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "end_offset": pa.int64(),
        "bits": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "ends": pa.list_(pa.int64()),
        "payload": pa.binary(),
    }
)
_SHARDS_SCHEMA = "shard int, shard_start long, shard_end long"
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack the lowest `bits` bits (at most 32) of each id, with no padding between ids."""
    id_bytes = (
        ids.astype(TOKEN_ID_DTYPE).view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize)
    )
    id_bits = np.unpackbits(id_bytes, axis=1, count=bits, bitorder="little")
    return np.packbits(id_bits, bitorder="little").tobytes()


def unpack_ids(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack only the ids at positions `[start, stop)`."""
    sliding_words = np.ndarray(len(payload) + 1, "<u8", payload + bytes(8), strides=1)
    bit_offsets = np.arange(start, stop) * bits
    shifted = sliding_words[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint8)
    return shifted.astype(TOKEN_ID_DTYPE) & TOKEN_ID_DTYPE.type((1 << bits) - 1)


@dataclass(frozen=True)
class TokenFolder:
    """A corpus stored as a single sequence of token ids."""

    folder: Folder

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shards: int | None = None,
    ) -> None:
        """Tokenize each row's text, append `end_id`, and write the ids in ascending `doc_id` order.

        The folder must be new. `tokenizer_path` is read only on the driver. `shards` defaults to
        the number of shuffle partitions. A null or empty text produces only `end_id`. Null doc ids
        sort last, and rows with duplicate doc ids are all written, ordered by text hash.
        """
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        bits = max(Encoder(definition).largest_id, end_id, 1).bit_length()
        if end_id < 0 or bits > 32:
            raise ValueError("ids must fit 32 unsigned bits")

        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        encode = partial(_encode_shard, definition=definition, end_id=end_id, bits=bits)
        blocks = (
            docs.select(
                col("doc_id").cast("long"),
                normalized_text().cast("binary").alias("text"),
            )
            .repartitionByRange(
                shards or get_shuffle_partitions(docs.sparkSession), *sort_keys
            )
            .sortWithinPartitions(*sort_keys)
            .withColumn("shard", spark_partition_id())
            .mapInArrow(encode, from_arrow_schema(_BLOCKS_SCHEMA))
        )
        writer = blocks.write.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet((self.folder / "blocks").path, compression="none")

        # An unpartitioned window is safe here because there is only one row per shard.
        shard_end = F.sum("size").over(Window.orderBy("shard"))
        sizes = self._blocks().groupBy("shard").agg(F.max("end_offset").alias("size"))
        index = sizes.select("shard", shard_end - col("size"), shard_end)
        index.toDF("shard", "shard_start", "shard_end").write.parquet(
            (self.folder / "shards").path
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, global `start` offset, `n_tokens` and `ids`.

        `ids` holds little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`.
        """
        return self._decode(self._blocks(), self._shards(), 0, np.iinfo(np.int64).max)

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the output of `documents`, clipped to the token range `[start, stop)`.

        Only overlapping row groups are read, and only the ids in the range are unpacked.
        """
        shards = self._shards().where(
            (col("shard_end") > start) & (col("shard_start") < stop)
        )
        shard_position = struct("shard", "shard_start")
        first, last = shards.agg(F.min(shard_position), F.max(shard_position)).first()
        block_filter = lit(False)
        if first and start < stop:
            shard = col("shard")
            after_start = (shard > first.shard) | (
                col("end_offset") > start - first.shard_start
            )
            before_stop = (shard < last.shard) | (
                col("offset") < stop - last.shard_start
            )
            block_filter = (
                shard.between(first.shard, last.shard) & after_start & before_stop
            )
        return self._decode(self._blocks().where(block_filter), shards, start, stop)

    def _decode(
        self, blocks: DataFrame, shards: DataFrame, start: int, stop: int
    ) -> DataFrame:
        decode = partial(_decode_blocks, start=start, stop=stop)
        joined = size_aware_lookup(blocks, shards, ["shard"])
        return joined.mapInArrow(decode, from_arrow_schema(_DOCUMENTS_SCHEMA))

    def _blocks(self) -> DataFrame:
        reader = self.folder.spark.read.schema(from_arrow_schema(_BLOCKS_SCHEMA))
        return reader.parquet((self.folder / "blocks").path)

    def _shards(self) -> DataFrame:
        return self.folder.spark.read.schema(_SHARDS_SCHEMA).parquet(
            (self.folder / "shards").path
        )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, bits: int
) -> Iterator[pa.RecordBatch]:
    encoder, offset = Encoder(definition), 0
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), TEXT_BYTES_PER_CALL
        ):
            ids, ends = encoder.encode(batch["text"][chunk].to_pylist())
            ids = np.insert(ids, ends, end_id)
            bounds = np.append(0, ends + np.arange(1, len(ends) + 1))
            shard = batch["shard"][0].as_py()
            doc_ids = batch["doc_id"][chunk].to_pylist()

            blocks = []
            for block in chunk_slices(np.diff(bounds), IDS_PER_BLOCK):
                start = bounds[block.start]
                stop = bounds[block.stop]
                doc_ends = bounds[1:][block] - start
                header = shard, offset + start, offset + stop, bits
                blocks.append(
                    (*header, doc_ids[block], doc_ends, pack_ids(ids[start:stop], bits))
                )
            offset += len(ids)
            yield pa.record_batch(list(map(list, zip(*blocks))), schema=_BLOCKS_SCHEMA)


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            [block] = batch.slice(row_index, 1).to_pylist()
            offset = block["shard_start"] + block["offset"]
            bounds = np.clip(offset + np.array([0, *block["ends"]]), start, stop)
            ids = unpack_ids(
                block["payload"], block["bits"], bounds[0] - offset, bounds[-1] - offset
            )
            ids_per_doc = split_buffer(
                ids.tobytes(), (bounds - bounds[0]) * TOKEN_ID_DTYPE.itemsize
            ).cast(pa.binary())
            columns = [block["doc_ids"], bounds[:-1], np.diff(bounds), ids_per_doc]
            yield pa.record_batch(columns, schema=_DOCUMENTS_SCHEMA).filter(
                pa.array(np.diff(bounds) > 0)
            )
