"""Age-at-death expressions based on `date_naissance` and `date_deces`.

Ages are null if either date is missing, and negative if the dates are swapped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365
DAYS_PER_MONTH = 31

_BIRTH, _DEATH = "date_naissance", "date_deces"


def has_dates() -> Column:
    """Return whether the birth and death dates are both non-null."""
    return F.col(_BIRTH).isNotNull() & F.col(_DEATH).isNotNull()


def days_lived() -> Column:
    return F.datediff(_DEATH, _BIRTH)


def fractional_age() -> Column:
    """Return days lived divided by 365. Used for means and quantiles."""
    return days_lived() / DAYS_PER_YEAR


def rounded_age() -> Column:
    """Return months lived divided by 12, rounded half away from zero. Used for life tables.

    Equivalent to `round(months_between(death, birth) / 12)`, but avoids per-row time zone and
    decimal conversions.
    """
    months = (F.year(_DEATH) - F.year(_BIRTH)) * 12 + F.month(_DEATH) - F.month(_BIRTH)
    both_month_ends = (F.last_day(_DEATH) == F.col(_DEATH)) & (
        F.last_day(_BIRTH) == F.col(_BIRTH)
    )
    day_diff = F.when(both_month_ends, 0).otherwise(F.day(_DEATH) - F.day(_BIRTH))
    years = (months * DAYS_PER_MONTH + day_diff) / (12 * DAYS_PER_MONTH)
    return (years + F.signum(years) / 2).cast("int")


def completed_age() -> Column:
    """Return the age at death in completed years."""
    birth_mmdd, death_mmdd = (
        F.month(date) * 100 + F.day(date) for date in (_BIRTH, _DEATH)
    )
    return F.year(_DEATH) - F.year(_BIRTH) - (death_mmdd < birth_mmdd).cast("int")


def mean_age() -> Column:
    """Compute the mean fractional age from the `days_lived` and `dated_records` totals.

    Returns null if there are no dated records. Integer days sum exactly, so the mean doesn't
    depend on row order and equal means compare equal.
    """
    return F.try_divide("days_lived", F.col("dated_records") * DAYS_PER_YEAR)
