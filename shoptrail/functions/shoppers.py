"""Column expressions for shopper demographic codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.codes import AGE_BANDS, UNKNOWN, UNKNOWN_BAND


def age_band(age_range: Column) -> Column:
    """Map an age code to its band label. Codes 7 and 8 share a band; null and unmapped codes become 'unknown'."""
    band_exprs = [
        F.when(age_range.isin(*codes), band) for band, codes in AGE_BANDS.items()
    ]
    return F.coalesce(*band_exprs, F.lit(UNKNOWN_BAND))


def recode_unknown(
    code: Column, unknown_code: int, fill_value: int = UNKNOWN
) -> Column:
    """Replace nulls and the column's ``unknown_code`` sentinel with ``fill_value``."""
    return F.when(code != unknown_code, code).otherwise(fill_value)
