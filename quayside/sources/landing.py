"""Landing zone schemas and readers: raw tables with one row per line, entry or response.

The data is not cleaned. IDs reflect arrival order and may have gaps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SCHEMAS = {
    "fx_lines": """
        line_id bigint, file_kind string, file_name string, date_text string, currency_id string,
        currency_label string, type_label string, value_text string, sight_text string,
        transfer_text string, selling_text string""",
    "price_lines": """
        line_id bigint, file_kind string, date_text string, product_id string, product_name string,
        category_name string, group_name string, unit_name string, min_text string,
        max_text string""",
    "price_responses": """
        response_id bigint, fetched_at timestamp_ntz, endpoint string, subject_id string,
        from_date date, to_date date, http_status int, error_text string, body string""",
    "customs_files": """
        file_id bigint, dataset_id string, resource_name string, resource_format string,
        resource_url string, landed_at timestamp_ntz, header_line string""",
    "customs_lines": "line_id bigint, file_id bigint, line_text string",
    "tariff_master": """
        line_id bigint, hs_11 string, hs_8 string, hs_4 string, hs_2 string, desc_11_th string,
        desc_11_en string, desc_8_th string, desc_8_en string, desc_4_en string,
        desc_2_en string""",
    "country_sheet": """
        line_id bigint, alpha_2 string, alpha_3 string, numeric_text string, iso_name string,
        cia_name string, cia_region string, iso_region string, iso_sub_region string,
        iso_intermediate_region string, iso_3166_2 string""",
    "tariff_revisions": """
        entry_id bigint, revision int, digits int, hs_code string, parent_hs_code string,
        description_th string, description_en string, unit_code string, unit_name string""",
    "target_groups": "hs_11_code string, group_key string, group_name string, is_active int",
    "trade_responses": """
        response_id bigint, fetched_at timestamp_ntz, run_kind string, period_date date,
        hs_11_code string, http_status int, error_text string, body string""",
    "export_history": """
        country_code string, hs_11_code string, measure_name string, value_text string,
        date_text string""",
    "export_facts": """
        export_date date, country_code string, hs_11_code string, quantity decimal(18,4),
        acc_quantity decimal(18,4), value_usd decimal(18,4), acc_value_usd decimal(18,4),
        value_thb decimal(18,4), acc_value_thb decimal(18,4), unit_code string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
}


class Landing:
    """Reader for a folder with one `<table>.parquet` file or subfolder per landing table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: str) -> DataFrame:
        """Read a landing table."""
        return read_landed(self.spark, f"{self.folder}/{table}.parquet", table)

    def stream(self, table: str) -> DataFrame:
        """Read a landing table as a stream. The glob supports both a single file and a folder."""
        return stream_landed(self.spark, f"{self.folder}/{{{table}.parquet}}", table)


def read_landed(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet or JSON Lines files using the landing schema of `table`."""
    return spark.read.load(path, file_format, SCHEMAS[table], mode="FAILFAST")


def stream_landed(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream files as they arrive in a folder; the streaming equivalent of `read_landed`."""
    return build_file_stream_reader(spark, files_per_batch).load(
        path, file_format, SCHEMAS[table], mode="FAILFAST"
    )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that includes old files, which Spark's default `maxFileAge` would skip."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
