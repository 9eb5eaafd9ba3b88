"""Written tables that are replaced all at once.

Each table has two places, ``a`` and ``b``.  A job writes new versions beside
those in use and then publishes them together, by one small file that says
which place holds which table.  Readers see all old or all new tables, a run
that stopped half-way has changed nothing, and disk use stays at two versions.
One job at a time may write below a folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLACES = ("a", "b")


class TableVersions:
    """The tables below ``root``: ``read`` those in use, ``write`` new ones, then ``publish`` them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/published"
        self._written: dict[str, str] = {}
        self._version, self._used = self._published()

    def _published(self) -> tuple[int, dict[str, str]]:
        try:
            log = self.spark.read.schema("version long, places map<string,string>").json(self._log)
            row = log.orderBy(F.desc("version")).first()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        return (row["version"], row["places"]) if row else (0, {})

    def __contains__(self, name: str) -> bool:
        """Whether a table is published, whatever the case of its name."""
        return name.lower() in self._used

    def read(self, name: str) -> DataFrame:
        """The published table."""
        if name not in self:
            raise FileNotFoundError(f"no table '{name}' below {self.root}")
        return self.spark.read.parquet(f"{self.root}/{self._used[name.lower()]}/{name.lower()}")

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a new version beside the published one, and return what was written."""
        place = PLACES[self._used.get(name) == PLACES[0]]
        path = f"{self.root}/{place}/{name}"
        df.write.mode("overwrite").parquet(path)
        self._written[name] = place
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self) -> None:
        """Put all tables written since the last time in use; the others stay as they are."""
        self._used = {**self._used, **self._written}
        self._version += 1
        self._written = {}
        row = self.spark.createDataFrame([(self._version, self._used)], "version long, places map<string,string>")
        row.coalesce(1).write.mode("append").json(self._log)
