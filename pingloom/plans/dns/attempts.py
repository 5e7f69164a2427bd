"""Flatten DNS results into attempts, one per resolver queried by the probe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lower,
    posexplode,
    size,
    struct,
    when,
)

from pingloom import scratch
from pingloom.functions.results import DNS, is_type
from pingloom.operators.joins import with_group_aggregates
from pingloom.registry import query
from pingloom.sources.tables import load

ATTEMPT_FIELDS = ("dst_addr", "src_addr", "qbuf", "dns_result", "dns_error")


def explode_attempts(results: DataFrame) -> DataFrame:
    """Explode each DNS ``resultset`` into one row per ``attempt``. A result without one is a single attempt.

    Attempt fields override the result's fields, but null addresses fall back to the result's addresses.
    """
    attempts = coalesce("resultset", array(struct(*ATTEMPT_FIELDS)))
    dns_results = results.filter(is_type(DNS)).withColumn("attempts", size(attempts))
    exploded = dns_results.select("*", posexplode(attempts).alias("attempt", "own"))
    attempt_cols = {field: col("own")[field] for field in ATTEMPT_FIELDS}
    address_cols = {
        field: coalesce(attempt_cols[field], field)
        for field in ("dst_addr", "src_addr")
    }
    return exploded.withColumns(attempt_cols | address_cols).drop("own", "resultset")


def flatten_responses(results: DataFrame) -> DataFrame:
    """Return each attempt's resolver, outcome, response time and response size."""
    outcome = (
        when(col("dns_result").isNotNull(), "answered")
        .when(col("dns_error.timeout").isNotNull(), "timeout")
        .when(col("dns_error.socket").isNotNull(), "socket")
        .otherwise("unknown")
    )
    return explode_attempts(results).select(
        "result_id",
        "attempt",
        "attempts",
        col("dst_addr").alias("destination_address"),
        col("src_addr").alias("source_address"),
        outcome.alias("outcome"),
        col("dns_result.rt").alias("response_time"),
        col("dns_result.size").alias("response_size"),
    )


def count_server_identities(results: DataFrame) -> DataFrame:
    """Compute each TXT answer's probe count, mean response time and response ``share`` per server and query name."""
    txt_answers = F.filter(
        "dns_result.answers",
        lambda answer: (answer["type"] == "TXT") & answer["rdata"].isNotNull(),
    )
    identities = (
        explode_attempts(results)
        .withColumn("answer", explode(F.slice(txt_answers, 1, 1)))
        .groupBy(
            col("dst_addr").alias("server_addr"),
            lower("answer.name").alias("query_name"),
            col("answer.rdata").alias("identity_text"),
        )
        .agg(
            count("*").alias("responses"),
            count_distinct("prb_id").alias("probes"),
            avg("dns_result.rt").alias("mean_rt"),
        )
    )
    with_totals = with_group_aggregates(
        scratch.materialize(identities),
        ["server_addr", "query_name"],
        "identity_text",
        {"total": (F.sum, "responses")},
    )
    return with_totals.withColumn("share", col("responses") / col("total")).drop(
        "total"
    )


@query
def dns_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived DNS attempt with its resolver, response time and outcome."""
    return flatten_responses(load(spark, data_dir, "probe_results"))


@query
def dns_server_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the software versions and site names that each DNS server reports in TXT answers."""
    return count_server_identities(load(spark, data_dir, "probe_results"))
