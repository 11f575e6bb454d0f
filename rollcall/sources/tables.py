"""Crawl tables, stored as ``<name>.parquet`` in a single data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall import schemas

# End of the crawl, 2023-12-15 00:00 UTC. The named queries evaluate inactivity as of this
# timestamp, so their results do not depend on when they run.
CRAWL_END = 1702598400


@dataclass(frozen=True)
class Tables:
    """Reads each table with its declared schema."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    @property
    def users(self) -> DataFrame:
        """Stored profiles, one row per fetch of an account."""
        return self._read("users", schemas.STORED_PROFILE)

    @property
    def responses(self) -> DataFrame:
        """Recorded service calls; rows with the same ``response_id`` are duplicates."""
        return self._read("responses", schemas.RESPONSE)

    @property
    def crawl_runs(self) -> DataFrame:
        """The operator-supplied configuration of each run."""
        return self._read("crawl_runs", schemas.CRAWL_RUN)

    @property
    def pending_runs(self) -> DataFrame:
        """Runs whose profiles have not been stored yet."""
        return self.crawl_runs.where("state = 'pending'")

    @property
    def stored_runs(self) -> DataFrame:
        """Runs whose profiles are in ``users``."""
        return self.crawl_runs.where("state = 'stored'")

    @property
    def id_lines(self) -> DataFrame:
        """The lines of each list run's id file."""
        return self._read("id_lines", schemas.ID_LINE)

    @property
    def name_searches(self) -> DataFrame:
        """Names that users entered in the namesake search."""
        return self._read("name_searches", schemas.NAME_SEARCH)

    @property
    def cities(self) -> DataFrame:
        """Lookup table from city code to title and country."""
        return self._read("cities", schemas.CITY)

    @property
    def countries(self) -> DataFrame:
        """Lookup table from country code to title."""
        return self._read("countries", schemas.COUNTRY)
