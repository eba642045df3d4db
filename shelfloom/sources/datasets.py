"""Read and write Parquet datasets."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shelfloom.schemas import TABLES
from shelfloom.sources.files import glob, contains_only_matching_entries

# Spark's marker file for a completed write, and a glob for every entry that a write can create.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_DATASET_ENTRY_GLOB = (
    "{part-*.parquet,_SUCCESS,_temporary,__magic*,.*.crc,.spark-staging-*}"
)


def get_table_path(directory: str, name: str) -> str:
    """Return the path of an export table, which may be a single file or a directory."""
    return f"{directory}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read an export table using its schema from ``schemas.TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(get_table_path(directory, name))


def write_dataset(df: DataFrame, path: str, max_files: int | None = None) -> DataFrame:
    """Overwrite the dataset at ``path`` and return a DataFrame that reads it back.

    Only a complete or partially written dataset is overwritten; any other content raises
    ``FileExistsError``. ``max_files`` adds a shuffle, so upstream stages keep full parallelism.
    """
    if not contains_only_matching_entries(df.sparkSession, path, _DATASET_ENTRY_GLOB):
        raise FileExistsError(f"{path} holds something other than a Parquet dataset")
    output_df = df.repartition(max_files) if max_files else df
    output_df.write.options(**SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the success marker of a completed write."""
    return bool(glob(spark, f"{path}/{SUCCESS_MARKER}"))


class RowCounter:
    """Counts rows at one point in a query plan without an extra pass over the data."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach an observation that counts the rows of ``df`` during its first action."""
        return df.observe(self._observation, count("*").alias("n_rows"))

    @property
    def n_rows(self) -> int:
        """The observed row count. Blocks until the first action completes."""
        return self._observation.get["n_rows"]
