"""Filter a table to selected rows using bitmaps, without shuffling the table.

A join would shuffle the text of every row. Instead, the selection is stored as one bit per row,
with one bitmap per block of rows in a file. Each task reads only the bitmaps for the blocks it
scans, so the bitmaps are neither collected to the driver nor broadcast.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import filesets
from cartlake.llm.columns import record
from cartlake.llm.tasks import prepare_session
from cartlake.sources import files
from cartlake.sources.scratch import materialize, scratch_path

# The number of bits in a Spark bitmap.
_BLOCK_ROWS = 1 << 15
_PARQUET_SCAN = re.compile(
    r"(?:[ +-]*(?:Filter|Project) .*\n)*[ +-]*Relation .* parquet\n"
)


class AddressedRows:
    """A table whose ``rows`` each have an ``address`` that is stable across reads.

    A scan of distinct Parquet files, even if filtered or projected, is read in place. Any other
    DataFrame is materialized to scratch space first.
    """

    def __init__(self, df: DataFrame):
        if not _PARQUET_SCAN.fullmatch(
            df._jdf.queryExecution().analyzed().treeString()
        ):
            positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
            df = materialize(positional_df).toDF(*df.columns)
        metadata = df.metadataColumn("_metadata")
        bit = metadata["row_index"] % _BLOCK_ROWS
        block = F.xxhash64(metadata["file_path"], metadata["row_index"] - bit)
        self.rows: DataFrame = df
        self.address: Column = record(block=block, bit=bit)

    def keep(self, addresses: DataFrame, shelf_blocks: int = 256) -> DataFrame:
        """Return the rows at ``addresses``, a single-column DataFrame whose duplicates are ignored.

        Args:
            shelf_blocks: Target number of 4 KiB bitmaps per ``shelf``, a hash bucket that is
                written and read as a unit.
        """
        shelves = _write_bitmaps(
            addresses.toDF("address").select("address.*"), shelf_blocks
        )

        def is_selected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            get_mask = lru_cache(maxsize=4)(partial(_read_mask, shelves))
            for batch in batches:
                blocks, bits = (field.to_numpy() for field in batch.flatten())
                selected = np.zeros(len(batch), bool)
                for block in np.unique(blocks):
                    selected[blocks == block] = get_mask(int(block))[
                        bits[blocks == block]
                    ]
                yield pa.array(selected)

        prepare_session(self.rows.sparkSession)
        return self.rows.filter(F.arrow_udf(is_selected, "boolean")(self.address))


def _write_bitmaps(addresses: DataFrame, shelf_blocks: int) -> list[list[str]]:
    """Write bitmaps bucketed by block id modulo the bucket count and return each bucket's files."""
    spark = addresses.sparkSession
    # Repartition first: a block's addresses are sparse and spread across partitions, so map-side
    # aggregation would shuffle a full bitmap per address.
    blocks = addresses.repartition("block").groupBy("block")
    bitmaps = materialize(blocks.agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    n_buckets = max(1, math.ceil(bitmaps.count() / shelf_blocks))
    folder = scratch_path(spark, "masks")
    bucketed_df = bitmaps.withColumn("shelf", F.pmod("block", F.lit(n_buckets)))
    bucketed_df.repartition("shelf").write.parquet(folder, partitionBy="shelf")

    bucket_files: list[list[str]] = [[] for _ in range(n_buckets)]
    for file in files.glob(spark, f"{folder}/shelf=*/*.parquet"):
        bucket_files[int(file.split("/")[-2].removeprefix("shelf="))].append(file)
    return bucket_files


def _read_mask(shelves: list[list[str]], block: int) -> np.ndarray:
    """Read a block's boolean row mask from its bucket. It is all false if there is no bitmap."""
    for file in shelves[block % len(shelves)]:
        with filesets.open_file(file) as source:
            table = pq.ParquetFile(source).read(use_threads=False)
        if (index := table["block"].index(block).as_py()) >= 0:
            bitmap = np.frombuffer(table["bitmap"][index].as_py(), np.uint8)
            return np.unpackbits(bitmap, bitorder="little").view(bool)
    return np.zeros(_BLOCK_ROWS, bool)
