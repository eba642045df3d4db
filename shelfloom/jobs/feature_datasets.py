"""Build the five input datasets for ranking from the two raw files.

``reviews`` and ``metadata`` are the cleaned inputs. ``product_features``, ``user_stats`` and
``sample_reviews`` are built from those two datasets, so each raw file is parsed once and every
downstream step reads only the columns it needs.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfloom.jobs.ingest import ingest_catalog, ingest_reviews
from shelfloom.operators.features import product_features
from shelfloom.operators.review_stats import user_stats
from shelfloom.operators.sampling import sample_rows
from shelfloom.settings import DEFAULTS, Settings
from shelfloom.sources.datasets import RowCounter, write_dataset
from shelfloom.sources.files import require_inputs, write_text

log = logging.getLogger(__name__)

DATASETS = ("reviews", "metadata", "product_features", "user_stats", "sample_reviews")
REPORT_FILE = "_run.json"


@dataclass
class RunReport:
    """A run's status ('running', 'succeeded' or 'failed') and per-stage row counts."""

    status: str = "running"
    row_counts: dict[str, int] = field(default_factory=dict)
    error: str | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the row counts as a DataFrame with ``stage`` and ``n_rows`` columns."""
        stages = pa.array(self.row_counts.keys(), pa.string())
        counts = pa.array(self.row_counts.values(), pa.int64())
        return spark.createDataFrame(pa.table({"stage": stages, "n_rows": counts}))

    def save(self, spark: SparkSession, output: str) -> None:
        """Write the report as JSON alongside the datasets."""
        write_text(spark, f"{output}/{REPORT_FILE}", json.dumps(asdict(self), indent=2))


class RunFailed(RuntimeError):
    """Raised when a run fails after it starts writing. ``report`` lists the completed stages."""

    def __init__(self, report: RunReport) -> None:
        super().__init__(report.error)
        self.report = report


def build_feature_datasets(
    spark: SparkSession,
    review_source: str,
    catalog_source: str,
    output: str,
    settings: Settings = DEFAULTS,
    max_files: Mapping[str, int] | None = None,
    on_stage: Callable[[str, int], None] | None = None,
) -> RunReport:
    """Write all ``DATASETS`` under ``output``, overwriting any previous or interrupted run.

    Nothing is written if an input is missing. The datasets are overwritten sequentially, so they
    are mutually consistent only when the status in ``_run.json`` is 'succeeded'. ``max_files``
    maps dataset names to file count limits. ``on_stage`` is called with each completed stage's
    name and row count, and can abort the run by raising.
    """
    require_inputs(spark, review_source, catalog_source)
    report = RunReport()
    report.save(spark, output)
    stages = _run_stages(
        spark, review_source, catalog_source, output, settings, max_files or {}
    )
    try:
        for stage, n_rows in stages:
            report.row_counts[stage] = n_rows
            if on_stage:
                on_stage(stage, n_rows)
    except Exception as error:
        report.status, report.error = "failed", f"{type(error).__name__}: {error}"
        log.error("%s: failed after %s", output, report.row_counts)
        report.save(spark, output)
        raise RunFailed(report) from error
    report.status = "succeeded"
    report.save(spark, output)
    log.info("%s: succeeded with %s", output, report.row_counts)
    return report


def _run_stages(
    spark: SparkSession,
    review_source: str,
    catalog_source: str,
    output: str,
    settings: Settings,
    max_files: Mapping[str, int],
) -> Iterator[tuple[str, int]]:
    """Write the datasets sequentially, yielding each stage's name and row count."""

    def write_stage(name: str, df: DataFrame) -> tuple[str, int]:
        counter = RowCounter()
        write_dataset(counter.watch(df), f"{output}/{name}", max_files.get(name))
        return name, counter.n_rows

    reviews = ingest_reviews(
        spark, review_source, output, settings, max_files.get("reviews")
    )
    yield "reviews_loaded", reviews.n_loaded
    yield "reviews", reviews.n_kept

    catalog = ingest_catalog(
        spark, catalog_source, output, settings, max_files.get("metadata")
    )
    yield "metadata_loaded", catalog.n_loaded
    yield "metadata", catalog.n_kept

    yield write_stage(
        "product_features", product_features(catalog.rows, reviews.rows, settings)
    )
    yield write_stage("user_stats", user_stats(reviews.rows))
    sample = sample_rows(
        reviews.rows,
        settings.sample_fraction,
        settings.sample_size,
        settings.sample_seed,
    )
    yield write_stage("sample_reviews", sample)
