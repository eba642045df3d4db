"""Ingest raw JSON Lines files into cleaned Parquet datasets in a single pass over each input."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfloom.operators.cleaning import clean_catalog, clean_reviews
from shelfloom.operators.parsing import load_catalog, load_reviews
from shelfloom.settings import DEFAULTS, Settings
from shelfloom.sources.datasets import RowCounter, write_dataset
from shelfloom.sources.files import require_inputs
from shelfloom.sources.json_lines import read_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """A DataFrame over the written dataset, with counts of loaded and valid records."""

    rows: DataFrame
    n_loaded: int
    n_kept: int

    @property
    def n_removed(self) -> int:
        """The number of loaded records that failed validation."""
        return self.n_loaded - self.n_kept


def ingest_reviews(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings = DEFAULTS,
    max_files: int | None = None,
) -> IngestResult:
    """Load and validate ``source`` reviews, add dates, and overwrite ``reviews`` in ``output``."""
    require_inputs(spark, source)
    raw_df = load_reviews(read_lines(spark, source))
    return _clean_and_write(
        raw_df, clean_reviews, settings, f"{output}/reviews", max_files
    )


def ingest_catalog(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings = DEFAULTS,
    max_files: int | None = None,
) -> IngestResult:
    """Load and clean the catalog in ``source``, and overwrite ``metadata`` in ``output``."""
    require_inputs(spark, source)
    raw_df = load_catalog(read_lines(spark, source))
    return _clean_and_write(
        raw_df, clean_catalog, settings, f"{output}/metadata", max_files
    )


def _clean_and_write(
    raw_df: DataFrame,
    clean: Callable[[DataFrame, Settings], DataFrame],
    settings: Settings,
    path: str,
    max_files: int | None,
) -> IngestResult:
    loaded, valid = RowCounter(), RowCounter()
    written_df = write_dataset(
        valid.watch(clean(loaded.watch(raw_df), settings)), path, max_files
    )
    result = IngestResult(written_df, loaded.n_rows, valid.n_rows)
    counts = (result.n_loaded, result.n_kept, result.n_removed)
    log.info("%s: loaded %d, kept %d, removed %d", path, *counts)
    return result
