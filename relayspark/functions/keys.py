"""Match keys of catalogue codes, inventory item numbers and node hostnames.

The source systems pad keys differently: catalogue codes carry spaces, tabs
or no-break spaces on either side; the inventory system right-pads item
numbers with spaces; node hostnames are compared upper-cased.  Spark's
``trim`` removes only the space character, so Unicode white space is
removed with a regular expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (space, tab, no-break space, ...).
_UNICODE_EDGES = r"(?U)^\s+|\s+$"


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(c, _UNICODE_EDGES, "")


def rtrim_spaces(c: Column) -> Column:
    """Remove trailing space characters only (a leading space stays part of the key)."""
    return F.regexp_replace(c, r" +$", "")


def host_key(c: Column) -> Column:
    """Hostnames are matched upper-cased, nothing trimmed."""
    return F.upper(c)


def host_key_loose(c: Column) -> Column:
    """Hostname match ignoring case and trailing spaces."""
    return F.upper(rtrim_spaces(c))
