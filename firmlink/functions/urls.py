"""URL parsing expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    substring_index,
    when,
)


def extract_raw_host(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the next ``/`` or ``://``; empty without ``://``.

    Ports, usernames and invalid characters are preserved so that validation can detect them.
    """
    scheme_end = instr(url, "://")
    after_scheme = substr(url, scheme_end + 3)
    return when(scheme_end == 0, "").otherwise(
        substring_index(substring_index(after_scheme, "://", 1), "/", 1)
    )


def host(url: Column | str) -> Column:
    """Return the lowercase host, which identifies a site."""
    return lower(extract_raw_host(url))


def host_label(host_name: Column | str) -> Column:
    """Return the host's first label after any ``www.`` prefix, with hyphens removed."""
    host_without_www = regexp_replace(host_name, r"^www\.", "")
    return replace(substring_index(host_without_www, ".", 1), lit("-"))
