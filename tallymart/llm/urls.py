"""URL parsing, and allow/block rules that match on host and path."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
IP_ADDRESS_PATTERN = r"^([0-9.]+|\[.*\])\z"

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMMON_SUFFIXES = (
    "ac.uk",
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
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching ``host`` and its subdomains under the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The concatenated host and path, such as ``example.org/news/``."""
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _extract_url_part(url, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties go to the rule listed first.
    """
    candidates = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )


def host_levels(
    host: Column, suffixes: Collection[str] = COMMON_SUFFIXES
) -> dict[str, Column]:
    """Parse a host into ``site`` (no userinfo or port), registered ``domain`` and ``suffix``.

    For an IP address, the domain is the address itself and the suffix is empty.
    """
    site = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    domain = when(site.rlike(IP_ADDRESS_PATTERN), site)
    suffix = when(site.rlike(IP_ADDRESS_PATTERN), "")
    for num_labels in sorted({name.count(".") + 1 for name in suffixes}, reverse=True):
        candidate = substring_index(site, ".", -num_labels)
        domain = domain.when(
            candidate.isin(*suffixes), substring_index(site, ".", -num_labels - 1)
        )
        suffix = suffix.when(candidate.isin(*suffixes), candidate)
    return {
        "site": site,
        "domain": domain.otherwise(substring_index(site, ".", -2)),
        "suffix": suffix.otherwise(substring_index(site, ".", -1)),
    }


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, group)
