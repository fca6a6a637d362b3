"""Date parsing for the results feed's mixed-format date text.

The feed writes dates in several layouts.  The separator is the first of
``.``, ``/`` or ``-`` in the text, and the layout is picked by two lengths:

* first field 2 characters and text 8 long: day, month, two-digit year;
* first field 4 characters and text 10 long: year, month, day;
* anything else: day, month, four-digit year (day and month may be unpadded).

Two-digit years 69 to 99 mean 1969 to 1999 and 00 to 68 mean 2000 to 2068.
Text that does not fit its layout, or names an impossible day, gives null.
Everything is a native column expression, so parsing stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "[./-]"


def parse_feed_date(text: Column) -> Column:
    """Date column from the results feed's date text, following the layout rules; text is never trimmed."""
    fields = F.split(text, SEPARATORS)
    first, second, third = (F.get(fields, F.lit(i)) for i in range(3))
    separator = F.regexp_extract(text, SEPARATORS, 0)
    same = F.array_join(fields, ",") == F.replace(text, separator, F.lit(","))
    regular = (F.size(fields) == 3) & same & F.forall(fields, lambda field: field.rlike("^[0-9]+$"))
    sizes = [F.length(field) for field in (first, second, third)]

    short = (F.length(text) == 8) & (sizes[0] == 2)
    year_first = (F.length(text) == 10) & (sizes[0] == 4)
    fits = F.when(short | year_first, (sizes[1] == 2) & (sizes[2] == 2)).otherwise((sizes[0] <= 2) & (sizes[1] <= 2) & (sizes[2] == 4))

    year = F.when(year_first, first).otherwise(third).try_cast("int")
    year = F.when(short, year + F.when(year >= 69, 1900).otherwise(2000)).otherwise(year)
    month, day = second.try_cast("int"), F.when(year_first, third).otherwise(first).try_cast("int")
    # Year 0 does not exist in the calendar the feed uses.
    return F.when(regular & fits & (year >= 1), F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd"))


def parse_iso_date(text: Column) -> Column:
    """Date from ``YYYY-MM-DD`` text; anything else gives null."""
    return F.try_to_date(text, "yyyy-MM-dd")
