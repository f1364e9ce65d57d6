"""The landing zone: a folder tree that stores incoming batches as files for loading."""

import datetime as dt
import itertools
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    instr,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from lotbook.functions.dates import utc_wall_time
from lotbook.functions.parsing import strip_byte_order_mark
from lotbook.schemas import BAR, BIGINT, STRING, build_schema
from lotbook.sources.frames import create_empty_df, create_small_df
from lotbook.sources.scratch import checkpoint_to_parquet
from lotbook.sources.storage import Folder, literal_path

FILES_PER_LISTING = 200_000

# Temporary folders for in-progress writes by this package, Spark and Hadoop.
INCOMING = "_incoming"
UNFINISHED = (INCOMING, "_temporary")


def is_hidden_from_spark(file_path: str) -> bool:
    """Return whether Spark's file listing skips the path because of a '_' or '.' prefix on a file or folder."""
    return any(
        name.startswith(".") or name.startswith("_") and "=" not in name
        for name in file_path.split("/")
    )


class LandingZone:
    """Landed files, identified by `file_path` relative to the root so that moving the zone triggers no reloads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    @cached_property
    def file_path(self) -> Column:
        """The URL-decoded relative path of each row's source file, for use in a scan of this zone."""
        uri = col("_metadata.file_path")
        prefix = self.folder.uri_prefix()
        relative_path = substr(uri, instr(uri, prefix) + len(prefix))
        original_path = regexp_replace(
            relative_path, rf"\A{INCOMING}/\w+/(.*/)?copy", "$1"
        )
        return url_decode(replace(original_path, lit("+"), lit("%2B"))).alias(
            "file_path"
        )

    def readable_address(self, file_path: str) -> str:
        """Return a path that Spark can read. Spark skips hidden files, so they are copied to a temporary path."""
        parent, name = posixpath.split(file_path)
        if is_hidden_from_spark(name):
            copy_path = posixpath.join(
                INCOMING, uuid.uuid4().hex, parent, f"copy{name}"
            )
            self.folder.copy(file_path, copy_path)
            return self.folder.path(copy_path)
        return self.folder.path(file_path)

    def files(self, subfolder: str, extension: str) -> Iterator[str]:
        """Recursively list `*.<extension>` files, including hidden and empty ones but not in-progress writes."""
        if self.folder.exists(subfolder):
            paths = self.folder.walk(
                subfolder,
                lambda name: name in UNFINISHED or name.startswith(".spark-staging"),
            )
            yield from (
                file_path for file_path in paths if file_path.endswith(f".{extension}")
            )

    def discover(self, subfolder: str, extension: str) -> DataFrame:
        """Return `files` as a `file_path` DataFrame, checkpointing each page after the first to shared storage."""
        pages = itertools.batched(self.files(subfolder, extension), FILES_PER_LISTING)
        listing = create_small_df(self.spark, zip(next(pages, ())), "file_path string")
        for page in pages:
            listing = listing.union(
                checkpoint_to_parquet(
                    create_small_df(self.spark, zip(page), "file_path string")
                )
            )
        return listing

    def lines(self, uris: Sequence[str], whole_files: bool = False) -> DataFrame:
        """Read text files as (file_path, block_start, line), one row per line, or per file if `whole_files` is set."""
        if not uris:
            return create_empty_df(
                self.spark,
                build_schema(file_path=STRING, block_start=BIGINT, line=STRING),
            )
        scan = self.spark.read.text(
            [*map(literal_path, uris)], wholetext=whole_files, recursiveFileLookup=True
        )
        line = expr(
            f"{strip_byte_order_mark('value') if whole_files else 'value'} AS line"
        )
        return scan.select(
            self.file_path, expr("_metadata.file_block_start AS block_start"), line
        )

    def bars(self, subfolder: str) -> DataFrame:
        """Read all bars from the Parquet files under `subfolder`."""
        if not self.folder.exists(subfolder):
            return create_empty_df(self.spark, BAR)
        reader = self.spark.read.schema(BAR).options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.parquet(literal_path(self.folder.path(subfolder)))

    def land_bars(
        self, bars: DataFrame, subfolder: str, run_time: dt.datetime, label: str
    ) -> str:
        """Write a batch as Snappy Parquet under the partition for its UTC run date, and return its folder.

        The write is atomic and idempotent: it is skipped if the run's batch folder already exists.
        Rows are globally sorted, so file name order matches bar order and versions rank as if the batch
        were a single file. The source partition ID salts the sort key to avoid skew from duplicate bars.
        """
        utc_time = utc_wall_time(run_time).replace(tzinfo=dt.UTC)
        batch_path = posixpath.join(
            subfolder,
            f"{utc_time:year=%Y/month=%m/day=%d}",
            f"{int(utc_time.timestamp())}-{label}",
        )
        if not self.folder.exists(batch_path):
            temp_path = f"{INCOMING}/{uuid.uuid4().hex}"
            sorted_bars = bars.selectExpr(
                *BAR.names, "spark_partition_id() AS source"
            ).orderBy(*BAR.names, "source")
            sorted_bars.drop("source").write.parquet(
                self.folder.path(temp_path), compression="snappy"
            )
            self.folder.rename(temp_path, batch_path)
        return batch_path
