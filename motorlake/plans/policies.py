"""Transform policies from raw to silver. Each row is one policy covering one vehicle; a person may hold several."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.functions.numbers import null_below
from motorlake.functions.parsing import parse_money, parse_short_date
from motorlake.functions.text import strip_prefix
from motorlake.operators.imputation import fit_medians, impute

# Columns that arrive as dollar-formatted strings.
MONEY_COLUMNS = ("income", "home_val", "bluebook", "oldclaim", "clm_amt")

# The source prefixes one value in each of these categorical columns. The prefix has no meaning here.
CATEGORY_PREFIX = "z_"
PREFIXED_COLUMNS = (
    "mstatus",
    "gender",
    "education",
    "occupation",
    "car_type",
    "urbanicity",
)

# Imputation values. They are frozen because a changing median would create a dimension version for every imputed row.
FROZEN_MEDIANS = {
    "age": 45.0,
    "yoj": 11.0,
    "income": 53758.0,
    "home_val": 160485.0,
    "car_age": 8.0,
}


def cast_policies(raw: DataFrame) -> DataFrame:
    """Build bronze policies by parsing money strings as numbers, or null if unparseable. No rows are dropped."""
    return raw.withColumns({name: parse_money(F.col(name)) for name in MONEY_COLUMNS})


def nullify_invalid_values(bronze: DataFrame) -> DataFrame:
    """Replace negative car ages with null."""
    return bronze.withColumn("car_age", null_below(F.col("car_age"), 0))


def fit_policy_medians(bronze: DataFrame) -> dict[str, float | None]:
    """Compute imputation medians from the given policies, as an alternative to ``FROZEN_MEDIANS``."""
    return fit_medians(nullify_invalid_values(bronze), list(FROZEN_MEDIANS))


def clean_policies(
    bronze: DataFrame,
    born_by: date | None,
    fill_values: Mapping[str, float | None] = FROZEN_MEDIANS,
) -> DataFrame:
    """Build silver policies: normalize categories, parse ``birth_date``, and impute and flag missing numbers.

    Birth years have two digits; a date that would fall after ``born_by`` is assigned to the previous century.
    """
    cleaned_columns = {
        name: strip_prefix(F.col(name), CATEGORY_PREFIX) for name in PREFIXED_COLUMNS
    }
    cleaned_columns |= {
        "occupation": F.coalesce(cleaned_columns["occupation"], F.lit("Unknown")),
        "red_car": F.initcap("red_car"),
        "birth_date": parse_short_date(F.col("birth"), born_by),
    }
    return impute(
        nullify_invalid_values(bronze).withColumns(cleaned_columns), fill_values
    )
