"""Stable SQL names for the warehouse tables, and the reporting views built on them.

View definitions are stored in the warehouse as plain Spark SQL scripts, one per mart and one for
reporting. They resolve a table's current version at read time, so they never go stale and need
neither a metastore nor this package: `spark-sql -i <script>` is equivalent to `attach_views`.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.filesystem import Location
from quayside.operators.columns import union_all
from quayside.plans.export_reports import GROUP_FACTS_SQL
from quayside.plans.product_groups import STANDARD_GROUPS
from quayside.warehouse import Warehouse
from quayside.warehouse.schemas import ALL_MARTS, FOOD_EXPORTS, TARGET_GROUPS

REPORTING = "reporting"
ALL_GROUPS_VIEW = "all_target_groups"

_GROUP_VIEWS = {
    ALL_GROUPS_VIEW: GROUP_FACTS_SQL.format(
        facts=FOOD_EXPORTS.name, groups=TARGET_GROUPS.name
    ).strip(),
    **{
        f"{key}_group": f"SELECT * FROM {ALL_GROUPS_VIEW} WHERE group_key = '{key}'"
        for key, _ in STANDARD_GROUPS
    },
}
# Each group view has an underscore-prefixed variant with the column names that reporting tools expect.
_REPORTING_COLUMNS = """export_date AS Date, export_year AS year, export_month AS month, country_code, hs_11_code,
    group_name, quantity, value_usd, value_baht, unit_code"""
_STATEMENT_DELIMITER = ";\n\n"


def publish_views(warehouse: Warehouse) -> list[str]:
    """Write new or changed view scripts and return all current script paths. Table data is not modified."""
    scripts: dict[str, dict[str, str]] = defaultdict(dict)
    for spec in ALL_MARTS:
        if spec.file_format == "parquet":
            scripts[spec.mart][spec.sql_name] = warehouse[spec].live_query()
    scripts[REPORTING] = {
        **{
            spec.name: scripts[spec.mart][spec.sql_name]
            for spec in (FOOD_EXPORTS, TARGET_GROUPS)
        },
        **_GROUP_VIEWS,
        **{
            f"_{name}": f"SELECT {_REPORTING_COLUMNS} FROM {name}"
            for name in _GROUP_VIEWS
        },
    }
    return [
        _write_script(warehouse.root / f"catalog/{name}", views).path
        for name, views in scripts.items()
    ]


def attach_views(spark: SparkSession, root: str, scripts: Iterable[str] = ()) -> None:
    """Register the views published under `root` in the session, from the named `scripts` (default: all)."""
    catalog_dir = Location(spark, root) / "catalog"
    if not catalog_dir.exists():
        raise FileNotFoundError(f"Nothing is published in {root}.")
    for name in scripts or catalog_dir.names():
        for statement in (
            _list_script_versions(catalog_dir / name)[-1]
            .read_text()
            .split(_STATEMENT_DELIMITER)[:-1]
        ):
            spark.sql(statement)


def register_text_tables(warehouse: Warehouse) -> None:
    """Register current snapshots of the CSV and JSON tables as temp views in the warehouse's session."""
    for spec in ALL_MARTS:
        if spec.file_format != "parquet":
            warehouse[spec].read().createOrReplaceTempView(spec.sql_name)


def get_reporting_totals(spark: SparkSession) -> DataFrame:
    """Return monthly row counts, code counts and total values for each attached reporting view."""
    views = union_all(
        spark.table(f"_{name}").withColumn("view_name", F.lit(f"_{name}"))
        for name in _GROUP_VIEWS
    )
    return views.groupBy("view_name", F.col("Date").alias("export_date")).agg(
        F.count("*").alias("view_rows"),
        F.count_distinct("hs_11_code").alias("code_count"),
        F.sum("value_usd").alias("value_usd"),
        F.sum("value_baht").alias("value_baht"),
    )


def _write_script(folder: Location, views: dict[str, str]) -> Location:
    """Write a new script version only if the view definitions changed, and return the latest version."""
    statements = (
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS\n{query}"
        for name, query in views.items()
    )
    script = "".join(statement + _STATEMENT_DELIMITER for statement in statements)
    versions = _list_script_versions(folder)
    if not versions or versions[-1].read_text() != script:
        versions.append(folder / f"{len(versions) + 1:04d}.sql")
        versions[-1].create(script.encode())
    return versions[-1]


def _list_script_versions(folder: Location) -> list[Location]:
    return [folder / name for name in folder.names() if name.endswith(".sql")]
