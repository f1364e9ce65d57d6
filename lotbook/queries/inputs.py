"""Shared input preparation and default run dates for the queries."""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from lotbook.operators.joins import lookup
from lotbook.operators.ledger import get_loaded_files, with_load_time
from lotbook.operators.prices import get_latest_bars, positive_closes
from lotbook.operators.staging import stage_lots, stage_opens_and_closes, stage_prices
from lotbook.operators.tickers import company_profiles
from lotbook.operators.valuation import value_lots
from lotbook.relations import EXCLUSIONS, LOAD_LEDGER, RAW_LOTS, RAW_PRICES
from lotbook.sources.dataset import INPUT_TABLES, Dataset
from lotbook.sources.landing import LandingZone
from lotbook.sources.providers import parse_provider_bars
from lotbook.sources.scratch import new_scratch_path, checkpoint_to_parquet
from lotbook.sources.seeds import write_exclusions
from lotbook.sources.storage import Folder
from lotbook.sources.warehouse import Table, Warehouse

RUN_TIME = dt.datetime(2024, 6, 29, 1, tzinfo=dt.UTC)
AS_OF = RUN_TIME.date()

# Default date range for calendar reports.
FIRST_DAY = dt.date(2023, 1, 2)
LAST_DAY = dt.date(2024, 6, 28)

# Maps warehouse tables to the input tables that can initialize them.
INITIAL_TABLES = {
    RAW_PRICES: "raw_prices",
    RAW_LOTS: "raw_positions",
    EXCLUSIONS: "delisted",
    LOAD_LEDGER: "load_ledger",
}


class Inputs(Dataset):
    """A dataset with common derived DataFrames, plus a scratch warehouse and landing zone."""

    @cached_property
    def lots(self) -> DataFrame:
        """The staged lots with a non-null ticker."""
        return stage_lots(
            self.read("raw_positions").filter("sym IS NOT NULL"), self.read("delisted")
        )

    @cached_property
    def prices(self) -> DataFrame:
        """The staged bars."""
        return stage_prices(self.read("raw_prices"))

    @cached_property
    def opens_and_closes(self) -> DataFrame:
        """The staged open and close prices, checkpointed because history queries read them several times."""
        return checkpoint_to_parquet(stage_opens_and_closes(self.read("raw_prices")))

    @cached_property
    def closes(self) -> DataFrame:
        """The positive closes with a non-null date."""
        return positive_closes(self.prices)

    @cached_property
    def lot_values(self) -> DataFrame:
        """The staged lots valued at the latest prices."""
        return value_lots(self.lots, get_latest_bars(self.read("raw_prices")))

    @cached_property
    def profiles(self) -> DataFrame:
        """Each company's sector, industry and size."""
        return company_profiles(self.read("company_info"))

    @cached_property
    def offered(self) -> DataFrame:
        """The parsed bars from both providers."""
        return parse_provider_bars(self.read("wide_quotes"), self.read("eod_payloads"))

    @cached_property
    def zone(self) -> LandingZone:
        """An initially empty landing zone."""
        return LandingZone(self.spark, new_scratch_path(self.spark, "landing"))

    def warehouse(self, *initial_tables: str, at: str | None = None) -> Warehouse:
        """Open a warehouse in `at` or a new scratch path, registering `initial_tables` without copying their inputs."""
        warehouse = Warehouse(
            self.spark, at or new_scratch_path(self.spark, "warehouse")
        )
        for name in initial_tables:
            source = INITIAL_TABLES[name]
            source_path = Folder(self.spark, self.path(source)).root
            warehouse.create_if_absent(
                Table(name, INPUT_TABLES[source], inherited=source_path)
            )
        return warehouse

    def exclusion_csv(self) -> str:
        """Export the exclusion list as CSV, the format the build job expects, and return its path."""
        path = new_scratch_path(self.spark, "exclusions")
        write_exclusions(self.read("delisted"), path)
        return path

    def unloaded_prices(self, load_time: dt.datetime) -> DataFrame:
        """Return bars from landed files not yet in the ledger, as raw rows stamped with `load_time`."""
        landed_bars = self.read("landed_bars").filter("endswith(file_path, '.parquet')")
        unloaded_bars = lookup(
            landed_bars,
            get_loaded_files(self.read("load_ledger"), RAW_PRICES),
            ["file_path"],
            "left_anti",
        )
        return with_load_time(
            unloaded_bars.withColumnRenamed("file_path", "metafile_name"), load_time
        )
