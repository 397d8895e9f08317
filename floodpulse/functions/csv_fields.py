"""Field parsing for delimited files whose schema is not known at planning time."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from floodpulse.functions import ColumnOrName, as_column

# Matches the contents of a quoted field, where quotes are escaped by doubling.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a line on separators outside quotes. Fields keep their quotes."""
    line = as_column(line)
    escaped_sep = re.escape(separator)
    pattern = rf'((?:"{_QUOTED_TEXT}")?[^{escaped_sep}]*+){escaped_sep}'
    return when(
        line.contains('"'),
        regexp_extract_all(concat(line, lit(separator)), lit(pattern)),
    ).otherwise(split(line, escaped_sep))


def unquote(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
