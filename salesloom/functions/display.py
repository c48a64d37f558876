"""Value formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

# Amounts get a currency symbol if the column name contains one of these keywords.
CURRENCY_KEYWORDS = ("revenue", "total", "price")


def format_for_display(field: StructField) -> Column:
    """Format a column for display based on its type and name. Nulls become empty strings.

    Amounts render as `$1,234.50` or `1,234.50` and counts as `1,234`; years and text are unchanged.
    """
    value = F.col(field.name)
    if isinstance(field.dataType, FractionalType):
        text = format_amount(
            value, any(word in field.name.lower() for word in CURRENCY_KEYWORDS)
        )
    elif isinstance(field.dataType, IntegralType) and field.name.lower() != "year":
        text = F.format_number(value, 0)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def format_amount(amount: Column, currency: bool) -> Column:
    """Format to two decimal places with half-even rounding. The decimal cast avoids -0.00."""
    formatted = F.format_number(F.bround(amount.cast("decimal(38,14)"), 2), 2)
    return F.concat(F.lit("$"), formatted) if currency else formatted
