"""The nine attributes available as grouping keys for result summaries."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from pingloom.functions.loss import loss_rate
from pingloom.functions.results import null_if_negative

# Loss rates and RTTs used as keys are rounded to three decimal places, with ties away from zero.
_THREE_DECIMALS = "decimal(38,3)"


class Attribute(NamedTuple):
    """A named grouping key with its source columns and an optional formula; defaults to the first source column."""

    name: str
    sql_type: str
    sources: tuple[str, ...]
    formula: Callable[[], Column] | None = None

    def column(self) -> Column:
        """Return the attribute's column expression, for results already joined with the catalog."""
        value = self.formula() if self.formula else col(self.sources[0])
        return value.try_cast(self.sql_type)


ATTRIBUTES = (
    Attribute("filename", "string", ("file_name",)),
    Attribute("measurement_id", "bigint", ("msm_id",)),
    Attribute("probe_id", "bigint", ("prb_id",)),
    Attribute("timestamp", "bigint", ("ts",)),
    Attribute("target", "string", ("msm_id",), lambda: col("target")),
    Attribute("loss_rate", _THREE_DECIMALS, ("sent", "rcvd"), loss_rate),
    Attribute("packets_sent", "bigint", ("sent",)),
    Attribute("packets_received", "bigint", ("rcvd",)),
    Attribute(
        "rtt_avg",
        _THREE_DECIMALS,
        ("rtt_avg",),
        lambda: null_if_negative(col("rtt_avg")),
    ),
)


def attribute(name: str) -> Attribute:
    """Look up an attribute by name (case-insensitive)."""
    for candidate in ATTRIBUTES:
        if candidate.name == name.lower():
            return candidate
    raise ValueError(
        f"Unknown attribute {name!r}; choose one of {', '.join(attr.name for attr in ATTRIBUTES)}"
    )
