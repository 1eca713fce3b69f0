"""Names and types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 indicator codes as the scoring service spells them, in the order the statistics
# tables list them.  `ecs` is the overall score.
INDICATOR_CODES = (
    "acd", "cch", "etf", "etf-c", "fru", "fwe", "htc", "htc-c", "htn", "htn-c", "ior",
    "ldu", "mru", "ozd", "pco", "pma", "swe", "tre", "wtu", "ecs", "pef",
)


def clean_code(code: str) -> str:
    """Column-safe indicator name: '-' becomes '_'."""
    return code.replace("-", "_")


INDICATORS = tuple(clean_code(c) for c in INDICATOR_CODES)
OVERALL_SCORE = "ecs"

# Columns of the flat feature row, in the order of the interchange CSV.
LABEL = "ImpactScore"
STRING_FEATURES = (
    "ProductId", "MaterialId_1", "MaterialId_2", "CountryDyeingCode", "CountryFabricCode",
    "CountryMakingCode", "FabricProcess",
)
NUMERIC_FEATURES = ("MaterialId_1_share", "MaterialId_2_share", "Mass", "AirTransportRatio")
FEATURE_COLUMNS = (
    "ImpactScore", "ProductId", "MaterialId_1", "MaterialId_2", "MaterialId_1_share",
    "MaterialId_2_share", "CountryDyeingCode", "CountryFabricCode", "CountryMakingCode",
    "FabricProcess", "Mass", "AirTransportRatio",
)
_FEATURE_TYPES = {
    "ImpactScore": T.DoubleType(), "MaterialId_1_share": T.DoubleType(),
    "MaterialId_2_share": T.DoubleType(), "Mass": T.DoubleType(),
    "AirTransportRatio": T.DoubleType(),
}
FEATURE_SCHEMA = T.StructType(
    [T.StructField(c, _FEATURE_TYPES.get(c, T.StringType()), True) for c in FEATURE_COLUMNS]
)
# Index-encoded recipe: string slots first, then the numbers, as the vector is assembled.
INDEXED_SLOTS = STRING_FEATURES + NUMERIC_FEATURES

# Scoring request members that the schema requires.
REQUEST_STRING_FIELDS = (
    "product", "countrySpinning", "countryFabric", "countryDyeing", "countryMaking",
    "fabricProcess",
)
# Overrides a low-cost variant request sends as explicit nulls.
LOW_COST_NULL_OVERRIDES = (
    "makingWaste", "makingDeadStock", "makingComplexity", "yarnSize", "surfaceMass",
)

PLACEHOLDER_COUNTRY = "---"
