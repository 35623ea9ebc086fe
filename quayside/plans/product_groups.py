"""Default product groups for reporting in a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.landing import SCHEMAS

# Maps each standard group's (key, name) to its tariff codes.
STANDARD_GROUPS = {
    (
        "tapioca",
        "Tapioca products",
    ): """
        35051010000 35051090002 35051090003 35051090004 35051090910 35052000000 07141011000
        07141019001 07141099001 11081400000 11062010000 19030000001 19030000090 23031010000""",
    ("coconut_juice", "Coconut juice products"): """
        20098920000 20098930000 22029930000 21069093001 21069093002 21069093501 21069093003
        21069093090""",
}


def build_standard_groups(spark: SparkSession) -> DataFrame:
    """Build an active group configuration row for each tariff code in the standard groups."""
    rows = [
        (code, *group, 1)
        for group, codes in STANDARD_GROUPS.items()
        for code in codes.split()
    ]
    return spark.createDataFrame(rows, SCHEMAS["target_groups"])
