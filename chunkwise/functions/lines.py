"""Column expressions that clean and parse headerless ``id,x1,...,xd`` lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Tokens that name a non-finite value, any case, optional sign.
NON_FINITE_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"
# A whole line of an id and decimal numbers, told at once; lines it misses are judged field by field.
PLAIN_LINE_PATTERN = (r"^[^,]*+(?:,[ \t]*+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t]*+)++\z")
# Outer white space around a line: blanks, tabs, carriage returns and newlines.
OUTER_SPACE = " \t\r\n"
# Blanks around one field.
FIELD_SPACE_PATTERN = r"^[ \t]+|[ \t]+$"
BYTE_ORDER_MARK = "﻿"


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark, then strip outer white space."""
    no_bom = F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(line)
    return F.btrim(no_bom, F.lit(OUTER_SPACE))


def trim_field(v: Column) -> Column:
    return F.regexp_replace(v, FIELD_SPACE_PATTERN, "")


def value_fields(fields: Column) -> Column:
    """The fields after the id, blanks trimmed."""
    return F.transform(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))), trim_field)


def all_decimal(values: Column) -> Column:
    return F.forall(values, lambda v: v.rlike(DECIMAL_PATTERN))


def parse_line(cleaned: Column, dims: Column) -> Column:
    """``struct<point_id, features, good, width, reason>`` for a cleaned, non-blank line.

    ``good`` lines have at least one value, every value a decimal number and
    exactly ``dims`` values; their features are the values as doubles, else
    null.  ``reason`` is the first failing rule for lines that are not good:
    no_fields, bad_number, not_finite or wrong_dimension.
    """
    fields = F.split(cleaned, ",", -1)
    values = value_fields(fields)
    n_values = F.size(fields) - 1
    plain = cleaned.rlike(PLAIN_LINE_PATTERN)
    # With ``when``, lines that are plain are spared the look at each field; ``|`` can evaluate both sides.
    decimal = F.when(plain, F.lit(True)).otherwise(all_decimal(values))
    good = (n_values >= 1) & (n_values == dims) & decimal
    # The cast ignores blanks around a number.
    features = F.when(good, F.slice(fields, 2, n_values).cast("array<double>"))
    known = F.when(plain, F.lit(True)).otherwise(
        F.forall(values, lambda v: v.rlike(DECIMAL_PATTERN) | v.rlike(NON_FINITE_PATTERN)))
    reason = (F.when(n_values < 1, F.lit("no_fields"))
              .when(~known, F.lit("bad_number"))
              .when(~decimal, F.lit("not_finite"))
              .when(n_values != dims, F.lit("wrong_dimension")))
    return F.struct(F.element_at(fields, 1).alias("point_id"), features.alias("features"),
                    good.alias("good"), n_values.alias("width"),
                    F.when(~good, reason).alias("reason"))
