"""Statistics derived from summaries: results per key, address families, and origin multiplicity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    zeroifnull,
)

from pingloom import scratch
from pingloom.functions.addresses import class_by_length, class_by_syntax
from pingloom.functions.results import MAIN_TYPES
from pingloom.operators.histograms import equal_width_histogram
from pingloom.operators.ranking import top_n_per_group
from pingloom.plans.summaries.facets import ORIGIN, build_wide_summary
from pingloom.plans.summaries.saved import (
    read_summary_chunks,
    read_summary,
    explode_origin_counts,
)
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sources.archive import read_archive
from pingloom.sources.catalog import read_catalog
from pingloom.sources.tables import load, require_one_source

HISTOGRAM_BINS = 50
TOP_COUNTS = 3

_GROUP_COLUMNS = ("msm_type", "n_origins")
_ADDRESS_CLASSIFIERS = {"length": class_by_length, "syntax": class_by_syntax}


def describe_summary(summary: DataFrame) -> DataFrame:
    """Compute the key count and the total, mean, minimum and maximum results per key for each measurement type."""
    rows = (
        struct(
            lit(msm_type).alias("msm_type"),
            count("*").alias("num_keys"),
            zeroifnull(F.sum(msm_type)).alias("total"),
            avg(msm_type).alias("avg_count"),
            F.min(msm_type).alias("min_count"),
            F.max(msm_type).alias("max_count"),
        )
        for msm_type in MAIN_TYPES
    )
    return summary.agg(array(*rows).alias("rows")).select(inline("rows"))


def count_address_families(probe_origins: DataFrame) -> DataFrame:
    """Count probes (``prb_id``) by their ``origin`` address families, with one row per classification method.

    The length method misclassifies short IPv6 addresses as IPv4; the syntax row shows the difference.
    """
    distinct_pairs = (
        probe_origins.filter(col("prb_id").isNotNull())
        .select("prb_id", "origin")
        .distinct()
    )
    per_probe = distinct_pairs.groupBy("prb_id").agg(
        *(
            count_if(classify(col("origin")) == label).alias(f"{method}_{label}")
            for method, classify in _ADDRESS_CLASSIFIERS.items()
            for label in ("ipv4", "ipv6", "shorter", "longer")
        )
    )
    rows = []
    for method in _ADDRESS_CLASSIFIERS:
        has_ipv4 = col(f"{method}_ipv4") > 0
        has_ipv6 = col(f"{method}_ipv6") > 0
        rows.append(
            struct(
                lit(method).alias("method"),
                count_if(has_ipv4 & ~has_ipv6).alias("ipv4_only"),
                count_if(~has_ipv4 & has_ipv6).alias("ipv6_only"),
                count_if(has_ipv4 & has_ipv6).alias("both_families"),
                count_if(~has_ipv4 & ~has_ipv6).alias("neither"),
                *(
                    zeroifnull(F.sum(f"{method}_{label}")).alias(f"total_{label}")
                    for label in ("shorter", "longer")
                ),
            )
        )
    return per_probe.agg(array(*rows).alias("rows")).select(inline("rows"))


def get_counts_by_multiplicity(summary: DataFrame) -> DataFrame:
    """Unpivot to one ``result_count`` per key and measurement type, for keys with one or two origins."""
    filtered_summary = summary.filter(col("num_origins").isin(1, 2))
    return filtered_summary.unpivot(
        col("num_origins").cast("int").alias("n_origins"),
        MAIN_TYPES,
        "msm_type",
        "result_count",
    )


def build_multiplicity_histograms(
    counts: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build an equal-width histogram of ``result_count`` per measurement type and origin count."""
    return equal_width_histogram(
        counts, _GROUP_COLUMNS, "result_count", num_bins
    ).withColumnRenamed("count", "pairs")


def find_most_frequent_counts(counts: DataFrame, top_n: int = TOP_COUNTS) -> DataFrame:
    """Return the most frequent result counts per type and origin count, breaking ties by the smaller value."""
    frequencies = counts.groupBy(*_GROUP_COLUMNS, "result_count").agg(
        count("*").alias("pairs")
    )
    ranked = top_n_per_group(
        frequencies, _GROUP_COLUMNS, [desc("pairs"), asc("result_count")], top_n
    )
    return ranked.select(*_GROUP_COLUMNS, "place", "result_count", "pairs")


def _summarise_by_probe_and_target(results: DataFrame, catalog: DataFrame) -> DataFrame:
    return build_wide_summary(results, catalog, ["probe_id", "target"], [ORIGIN])


@job
def run_summary_statistics(
    spark: SparkSession,
    output: str,
    archive: str | None = None,
    catalog: str | None = None,
    summary: str | None = None,
) -> DataFrame:
    """Write ``summary_statistics`` for the probes of an archive, or for a saved summary with any key."""
    require_one_source(archive=archive, summary=summary)
    if summary is not None:
        counts_by_key = read_summary(spark, summary)
    else:
        results = read_archive(spark, archive, "msm_id", "prb_id", "msm_type")
        counts_by_key = build_wide_summary(
            results, read_catalog(spark, catalog), ["probe_id"], facets=[]
        )
    return write_dataset(describe_summary(counts_by_key), output, "summary_statistics")


@job
def run_address_census(
    spark: SparkSession,
    output: str,
    archive: str | None = None,
    summary: str | None = None,
) -> DataFrame:
    """Write ``address_census`` for an archive, or for a saved per-probe summary."""
    require_one_source(archive=archive, summary=summary)
    if summary is not None:
        chunks = read_summary_chunks(spark, summary, "probe_id", needs=["origins"])
        probe_origins = explode_origin_counts(chunks).withColumnRenamed(
            "probe_id", "prb_id"
        )
    else:
        probe_origins = read_archive(spark, archive, "prb_id", "origin")
    return write_dataset(
        count_address_families(probe_origins), output, "address_census"
    )


@job
def run_origin_multiplicity(
    spark: SparkSession,
    output: str,
    archive: str | None = None,
    catalog: str | None = None,
    summary: str | None = None,
) -> DataFrame:
    """Write ``result_counts``, ``top_counts`` and ``histograms`` for an archive or a saved probe-target summary."""
    require_one_source(archive=archive, summary=summary)
    if summary is not None:
        pair_summary = read_summary(spark, summary, needs=[*MAIN_TYPES, "num_origins"])
    else:
        results = read_archive(spark, archive, "msm_id", "prb_id", "msm_type", "origin")
        pair_summary = _summarise_by_probe_and_target(
            results, read_catalog(spark, catalog)
        )
    counts = write_dataset(
        get_counts_by_multiplicity(pair_summary), output, "result_counts"
    )
    write_dataset(find_most_frequent_counts(counts), output, "top_counts")
    return write_dataset(build_multiplicity_histograms(counts), output, "histograms")


def _load_archive_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "probe_results"), load(spark, data_dir, "msm_catalog")


@query
def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, mean, minimum and maximum results per probe for each measurement type."""
    return describe_summary(
        build_wide_summary(
            *_load_archive_and_catalog(spark, data_dir), ["probe_id"], facets=[]
        )
    )


@query
def address_family_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count probes whose origin addresses are IPv4 only, IPv6 only, both or neither."""
    return count_address_families(load(spark, data_dir, "probe_results"))


@query
def origin_multiplicity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of results per probe-target pair, by measurement type and origin count (one or two)."""
    counts = get_counts_by_multiplicity(
        _summarise_by_probe_and_target(*_load_archive_and_catalog(spark, data_dir))
    )
    return build_multiplicity_histograms(
        write_dataset(counts, scratch.create_scratch_dir(spark), "result_counts")
    )


@query
def origin_multiplicity_top_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent result counts of probe-target pairs, by measurement type and origin count."""
    return find_most_frequent_counts(
        get_counts_by_multiplicity(
            _summarise_by_probe_and_target(*_load_archive_and_catalog(spark, data_dir))
        )
    )
