"""Parse and classify endpoints as logged, without URL decoding or normalisation."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    left,
    length,
    regexp_extract,
    split,
    substring_index,
)

from hitledger.functions.text import after_first, ascii_lower, before_first

PAGE_SUFFIXES = ("/", ".html")
DOWNLOAD_SUFFIXES = (".pdf", ".zip", ".mp4")
# Static assets that browsers fetch automatically: images, stylesheets, scripts and fonts.
ASSET_EXTENSIONS = "gif ico jpeg jpg png svg webp css js ttf woff woff2".split()


def path(endpoint: Column | str = "endpoint") -> Column:
    """Return the endpoint without its query string."""
    return before_first(endpoint, "?")


def query_params(endpoint: Column | str = "endpoint") -> Column:
    """Split the query string into its non-empty ``name=value`` parameters."""
    return array_remove(split(after_first(endpoint, "?"), "&"), "")


def file_name(endpoint: Column | str = "endpoint") -> Column:
    """Return the last segment of the path."""
    return substring_index(path(endpoint), "/", -1)


def directory(endpoint: Column | str = "endpoint") -> Column:
    """Return the path up to and including its last slash."""
    return left(path(endpoint), length(path(endpoint)) - length(file_name(endpoint)))


def file_extension(endpoint: Column | str = "endpoint") -> Column:
    """Return the lowercased file extension (up to eight alphanumeric characters), or ``''``."""
    return ascii_lower(
        regexp_extract(file_name(endpoint), r"\.([A-Za-z0-9]{1,8})\z", 1)
    )


def ends_with_any(*suffixes: str) -> Column:
    """Check whether the endpoint ends with any of the suffixes."""
    return reduce(or_, (col("endpoint").endswith(suffix) for suffix in suffixes))


def is_page() -> Column:
    """Check whether the endpoint is a page rather than an asset or a script."""
    return ends_with_any(*PAGE_SUFFIXES)


def is_asset() -> Column:
    """Check whether the endpoint is a static asset loaded as part of a page."""
    return file_extension().isin(*ASSET_EXTENSIONS)


def is_download() -> Column:
    """Check whether the endpoint is a downloadable document, archive or media file."""
    return ends_with_any(*DOWNLOAD_SUFFIXES)
