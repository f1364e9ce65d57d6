"""Read and write the manually maintained exclusion list, a single-column CSV file with a header."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.schemas import EXCLUSION
from lotbook.sources.storage import literal_path

# Symbols are matched exactly, so whitespace and quotes must survive a CSV round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_exclusions(spark: SparkSession, path: str) -> DataFrame:
    """Read the excluded symbols, failing on a wrong header or malformed line. Empty cells become empty strings."""
    reader = spark.read.schema(EXCLUSION).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(literal_path(path)).fillna("")


def write_exclusions(exclusions_df: DataFrame, path: str) -> None:
    """Export the exclusion list for editing, in the format that `read_exclusions` expects."""
    exclusions_df.write.options(**CSV_OPTIONS, quoteAll=True).csv(path)
