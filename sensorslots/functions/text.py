"""Text normalisation for typed codes and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: spaces, tabs, no-break and
# other Unicode space separators.
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_unicode_space(c: Column | str) -> Column:
    """Remove surrounding white space, Unicode spaces and tabs included."""
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(x, _EDGE_SPACE, "")
