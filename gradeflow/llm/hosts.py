"""Host names and their levels: host, registered domain, public suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Second-level labels under which country domains register names, as in example.co.uk.
SHARED_LABELS = "ac|co|com|edu|gov|net|org"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The last label of a host, or two where a country shares the second one; empty for an empty host."""
    return F.regexp_extract(host, rf"((?:(?<=\.)(?:{SHARED_LABELS})\.[a-z]{{2}}|[^.]+)?)\.?$", 1)


def domain_of(host: Column) -> Column:
    """The label before the suffix with it, the part that one owner registers; the host itself if it has no more."""
    found = F.regexp_extract(host, rf"([^.]+\.(?:(?:{SHARED_LABELS})\.[a-z]{{2}}|[^.]+))\.?$", 1)
    return F.when(found == "", host).otherwise(found)
