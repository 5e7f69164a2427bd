"""Entry points for running streaming jobs against a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from pingloom.registry import job
from pingloom.sources.arrivals import stream_lines, stream_results
from pingloom.sources.locations import read_ranges
from pingloom.streaming.closed_hours import FinalizedHourlyLoss
from pingloom.streaming.confirmations import ConfirmedFailures
from pingloom.streaming.deduplication import DeduplicationJob
from pingloom.streaming.ingest import IngestJob
from pingloom.streaming.live_totals import (
    CountryAlerts,
    HourlyFailureCounts,
    OriginHourlyLoss,
)
from pingloom.streaming.sessions import ProbeSessions
from pingloom.streaming.status import ProbeStatus

LIVE_TABLES = {
    "origin_hourly_loss": OriginHourlyLoss,
    "failure_counts": HourlyFailureCounts,
    "country_alerts": CountryAlerts,
    "closed_hour_loss": FinalizedHourlyLoss,
    "deduplicated_results": DeduplicationJob,
    "probe_sessions": ProbeSessions,
    "probe_status": ProbeStatus,
    "confirmed_failures": ConfirmedFailures,
}


@job
def run_live_ingest(
    spark: SparkSession,
    downloads: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest result files added since the last run into a typed table; run continuously if ``interval`` is set."""
    ingest_job = IngestJob(spark, output)
    ingest_job.run(stream_lines(spark, downloads, files_per_batch), interval)
    return ingest_job.result()


@job
def run_live_table(
    spark: SparkSession,
    name: str,
    results: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    ranges: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Update a live table from new result or archive files; run continuously if ``interval`` is set.

    ``country_alerts`` also requires the geolocation ``ranges``. Set ``finish`` to signal the end of
    the input and flush pending output.
    """
    if name not in LIVE_TABLES:
        raise ValueError(
            f"Unknown live table {name!r}; choose one of {', '.join(LIVE_TABLES)}"
        )
    if (LIVE_TABLES[name] is CountryAlerts) != (ranges is not None):
        raise ValueError(
            "Location ranges are needed for country_alerts, and for no other table"
        )
    static_inputs = {} if ranges is None else {"ranges": read_ranges(spark, ranges)}
    stream_job = LIVE_TABLES[name](spark, output, **static_inputs)
    stream_job.run(stream_results(spark, results, files_per_batch), interval)
    if finish:
        stream_job.finish()
    return stream_job.result()
