"""Packet loss rate and failure threshold expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide

# Minimum packet loss rate at which a ping, or one hour on a home line, counts as a failure.
FAILURE_THRESHOLD = 0.1


def loss_rate(sent: Column | str = "sent", received: Column | str = "rcvd") -> Column:
    """Compute the fraction of packets with no reply; null if either count is missing or no packets were sent."""
    sent, received = (
        col(count) if isinstance(count, str) else count for count in (sent, received)
    )
    return try_divide(sent - received, sent)


def is_failure(rate: Column) -> Column:
    """Check whether a loss rate reaches the failure threshold; null if the rate is null."""
    return rate >= FAILURE_THRESHOLD


def has_packet_counts() -> Column:
    """Check whether both the sent and received packet counts are non-null."""
    return col("sent").isNotNull() & col("rcvd").isNotNull()


def is_valid_ping() -> Column:
    """Check whether a result is a ping with at least one packet sent and a non-null received count."""
    return (col("msm_type") == "ping") & (col("sent") > 0) & col("rcvd").isNotNull()


def is_failed_ping() -> Column:
    """Check whether a result is a valid ping whose loss rate reaches the failure threshold."""
    return is_valid_ping() & is_failure(loss_rate())
