"""Column expressions for parsing URLs and host names."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes. Any top-level domain is also treated as a suffix.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.id",
    "co.il",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.hk",
    "com.mx",
    "com.pl",
    "com.sg",
    "com.tr",
    "com.tw",
    "com.ua",
    "edu.au",
    "github.io",
    "gov.au",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if the URL is null or has no ``://``.
    """
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column) -> Column:
    """Extract the path without query or fragment, or an empty string if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def extract_domain_and_suffix(
    host: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> list[Column]:
    """Return the registrable ``domain`` (suffix plus one label) and the longest public ``suffix``.

    User info, port and any trailing dot are stripped. An IP address is returned as the domain,
    with an empty suffix.
    """
    hostname = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    n_labels = F.lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        n_labels = F.when(
            F.substring_index(hostname, ".", -n).isin(*suffixes), n
        ).otherwise(n_labels)

    def last_labels(n: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -n)

    is_ip_address = hostname.rlike(r"^[\d.]+$|^\[")
    return [
        F.when(is_ip_address, hostname)
        .otherwise(last_labels(n_labels + 1))
        .alias("domain"),
        F.when(is_ip_address, "").otherwise(last_labels(n_labels)).alias("suffix"),
    ]


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url.cast("string"), _HOST_AND_PATH, group), F.lit("")
    )
