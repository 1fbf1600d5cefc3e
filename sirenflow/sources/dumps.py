"""Rows of a relational table from its plain-text dump, one line per row.

Fields are separated by tabs. A field that is only ``\\N`` is NULL; in others ``\\t``, ``\\n`` and
``\\\\`` stand for a tab, a line feed and a backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unescaped(field: Column) -> Column:
    """The text of a dumped field."""
    # Doubled backslashes are set apart first, so that the rest of an escape is never read as the start of another.
    parts = F.transform(F.split(field, r"\\\\", -1), lambda part: F.replace(F.replace(part, F.lit(r"\t"), F.lit("\t")), F.lit(r"\n"), F.lit("\n")))
    return F.when(field != r"\N", F.array_join(parts, "\\"))


def rows_from_dump(lines: DataFrame, columns: StructType, line_col: str = "line") -> DataFrame:
    """``lines`` with the typed ``columns`` of the dumped table in place of the line.

    Texts stay as they are; a number that can't be read is NULL. Fields beyond the columns are
    ignored, and missing ones are NULL, as are all fields of a NULL line.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    read = [unescaped(F.get(fields, F.lit(n))).try_cast(column.dataType).alias(column.name) for n, column in enumerate(columns)]
    return lines.select(*[F.col(name) for name in lines.columns if name != line_col], *read)
