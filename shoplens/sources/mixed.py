"""Loading sources whose columns come in different types into one table of the agreed types.

One supplier stores counts as decimals, another sends everything as text. Each source is read in
its own types, and each value is cast to the agreed type only if that changes nothing. A row with a
value that would be rounded, cut off or lost is set aside with the reason and its values as they came.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import materialized

DAY_MICROS = 86_400_000_000

# Texts that state a value in full; others could lose digits in a cast.
NUMBER_TEXT = r"^[+-]?\d+(\.\d{1,18}0*)?$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6}0*)?(Z|[+-]\d{2}:\d{2})?$"

NUMBERS = (T.LongType, T.DecimalType)


def exact_cast(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """``value`` as ``target``, or NULL where that type can't hold it unchanged.

    A timestamp is a date when it is midnight UTC, and a date is that timestamp.
    """
    if source == target:
        return value
    if isinstance(target, T.StringType):
        return value.cast(target)
    if isinstance(source, T.StringType):
        if isinstance(target, NUMBERS):
            wide = F.when(value.rlike(NUMBER_TEXT), value).try_cast("decimal(38,18)")
            return exact_cast(wide, T.DecimalType(38, 18), target)
        pattern = DATE_TEXT if isinstance(target, T.DateType) else TIMESTAMP_TEXT
        return F.when(value.rlike(pattern), value).try_cast(target)
    if isinstance(source, T.TimestampType) and isinstance(target, T.DateType):
        micros = F.unix_micros(value)
        return F.when(micros % DAY_MICROS == 0, F.date_from_unix_date(F.floor(micros / DAY_MICROS).cast("int")))
    if isinstance(source, T.DateType) and isinstance(target, T.TimestampType):
        return F.timestamp_micros(F.unix_date(value).cast("long") * DAY_MICROS)
    found = value.try_cast(target)
    return F.when(found.try_cast(source) == value, found)


def _checked(source: DataFrame, schema: T.StructType) -> DataFrame:
    """The source's rows in the agreed types, as they came, and why a row can't be used."""
    kinds = {f.name: f.dataType for f in source.schema}
    if missing := [f.name for f in schema if f.name not in kinds]:
        raise ValueError(f"the source has no column {', '.join(missing)}")
    cast = {f.name: exact_cast(F.col(f"`{f.name}`"), kinds[f.name], f.dataType) for f in schema}
    lost = [
        F.when(F.col(f"`{f.name}`").isNotNull() & cast[f.name].isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}"))
        for f in schema
    ]
    return source.select(
        F.struct(*[c.alias(name) for name, c in cast.items()]).alias("row"),
        F.struct(*[F.col(f"`{f.name}`").cast("string").alias(f.name) for f in schema]).alias("given"),
        F.nullif(F.concat_ws("; ", *lost), F.lit("")).alias("reason"),
    )


def load_mixed(sources: list[DataFrame], schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows in the types of ``schema``, rows set aside as text with a ``reason``).

    The sources need the columns of ``schema`` in any order and any type; others are ignored. Repeated
    rows stay. All sources are read once; an empty one adds nothing.
    """
    rows = materialized(reduce(DataFrame.union, [_checked(s, schema) for s in sources]))
    return rows.where("reason IS NULL").select("row.*"), rows.where("reason IS NOT NULL").select("given.*", "reason")
