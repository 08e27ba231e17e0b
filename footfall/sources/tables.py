"""The standard input tables, each stored as ``<data_dir>/<name>.parquet`` (a single file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_log": "file_id bigint, line_no bigint, delivered_at timestamp, log_line string",
    "log_archives": "file_path string, delivered_at timestamp, gz_bytes binary",
    "requests": """
        ts timestamp, elb string, client_ip string, client_port int, backend_ip string, backend_port int,
        request_processing_time double, backend_processing_time double, response_processing_time double,
        elb_status_code int, backend_status_code int, received_bytes bigint, sent_bytes bigint,
        http_method string, url string, user_agent string, ssl_cipher string, ssl_protocol string,
        delivered_at timestamp""",
    "client_reviews": "review_id bigint, client_ip string, reviewed_at timestamp, is_bot boolean",
    "ip_blocks": "block_id bigint, first_ip bigint, last_ip bigint, network_name string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, inferring the schema from its files if it is not in `SCHEMAS`."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
