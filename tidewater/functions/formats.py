"""Text encodings of values used on the feeds' wire formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Click times on the wire: day-month-year, 12-hour clock with no AM/PM marker.
CLICK_TIME_PATTERN = "dd-MM-yyyy hh:mm:ss:SSS"
# Payment times in CSV bodies.
PAYMENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(ts: str | Column) -> Column:
    """ISO-8601 UTC text with a 'Z'.

    Seconds are always shown; a fraction only when non-zero, in groups of three
    digits (2026-03-02T00:00:04.014Z, 1970-01-01T00:00:00Z).
    """
    ts = _col(ts)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("Z"))


def shortest_decimal(x: str | Column) -> Column:
    """Shortest decimal text that reads back as the same FLOAT or DOUBLE.

    Always has a digit after the point (12.5, 7.0, -1.0); NaN stays NaN.
    Spark's cast already gives the shortest digits; outside 1e-3 to 1e7 it
    writes an exponent, which is expanded to plain decimal digits here.
    """
    text = _col(x).cast("string")

    def expanded(text: Column) -> Column:
        parts = F.split(F.ltrim(text, F.lit("-")), "E")
        digits, exponent = F.regexp_replace(parts[0], "\\.0?\\z|\\.", ""), parts[1].cast("int")
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
        whole = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), "0")
        after = F.substring(whole, exponent + 2, F.length(whole))
        large = F.concat(F.substring(whole, F.lit(1), exponent + 1), F.lit("."), F.when(after == "", "0").otherwise(after))
        return F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))

    # Nearly all numbers have no exponent, and their text is ready.  As a lambda the rest stays out of the code for these.
    return F.when(~text.contains("E"), text).otherwise(F.transform(F.array(text), expanded)[0])


def computed_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that filters and later columns read, where they would else each compute it again.

    The optimiser copies a column's expression into whatever uses it, but not through a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_json_object(df: DataFrame, body: str, schema: str, name: str) -> DataFrame:
    """Add the fields of a text that is exactly one JSON object, else null; the text is parsed once.

    The text is read as the first of two elements of an array, and the second holds a hash of the text.  Only if nothing
    comes before or after the object in the text are there these two.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    text_hash = F.xxhash64(body)
    array = F.concat(F.lit("["), body, F.lit(',{"text_hash":'), text_hash.cast("string"), F.lit("}]"))
    elements = F.from_json(array, f"array<struct<{schema}, text_hash: long>>", options)
    parsed = computed_once(df, elements, name)
    whole = (F.size(name) == 2) & (F.get(name, F.lit(1))["text_hash"] == text_hash) & F.col(body).rlike("^\\s*\\{")
    return parsed.withColumn(name, F.when(whole, F.get(name, F.lit(0))))


def null_text(c: Column) -> Column:
    """The literal text 'null' for a null value."""
    return F.coalesce(c, F.lit("null"))


def long_be_bytes(x: str | Column) -> Column:
    """A BIGINT as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(_col(x)), 16, "0"))
