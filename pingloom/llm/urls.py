"""Extract the host and path from a URL. Both are empty if the URL is null or does not contain ``://``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract

from pingloom.llm.frames import ascii_lower

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to ``?``, ``#`` or the end."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)
