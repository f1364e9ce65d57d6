"""Reader for a folder of input tables, each a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotbook import schemas
from lotbook.sources.storage import literal_path

INPUT_TABLES = {
    "raw_prices": schemas.RAW_PRICE,
    "raw_positions": schemas.LOT,
    "edited_positions": schemas.EDITED_LOT,
    "delisted": schemas.EXCLUSION,
    "load_ledger": schemas.LEDGER,
    "landed_bars": schemas.LANDED_BAR,
    "landed_lines": schemas.LANDED_LINE,
    "wide_quotes": schemas.WIDE_REPLY,
    "eod_payloads": schemas.EOD_REPLY,
    "listing_payloads": schemas.LISTING_DOCUMENT,
    "company_info": schemas.COMPANY_PROFILE,
    "fetch_configs": schemas.FETCH_CONFIG,
}


@dataclass(frozen=True)
class Dataset:
    """The input tables stored in `folder`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(
            literal_path(self.path(table))
        )
