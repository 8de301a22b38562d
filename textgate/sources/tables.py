"""Declared schemas and readers for the gateway tables.

Every table is read with its declared schema, never inferred, so a batch read and a streaming
read of the same folder produce the same columns and types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_ARR_S = T.ArrayType(_S)

PROMPT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("prompt_id", _S),
    T.StructField("server_id", _S),
    T.StructField("tenant_id", _S),
    T.StructField("route", _S),
    T.StructField("args", T.MapType(_S, _S)),
])

TOOL_ARGUMENTS = T.StructType([
    T.StructField("query", _S),
    T.StructField("filters", T.MapType(_S, _S)),
    T.StructField("options", T.StructType([
        T.StructField("lang", _S),
        T.StructField("tags", _ARR_S),
        T.StructField("max_results", T.IntegerType()),
        T.StructField("safe_mode", T.BooleanType()),
    ])),
    T.StructField("messages", T.ArrayType(T.StructType([
        T.StructField("role", _S),
        T.StructField("content", _S),
    ]))),
    T.StructField("attachments", T.ArrayType(T.StructType([
        T.StructField("file_name", _S),
        T.StructField("mime_type", _S),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("excerpt", _S),
    ]))),
])

TOOL_INVOCATIONS = T.StructType([
    T.StructField("invocation_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("server_id", _S),
    T.StructField("tool_name", _S),
    T.StructField("arguments", TOOL_ARGUMENTS),
])

PAYLOAD_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", _S),
    T.StructField("tenant_id", _S),
    T.StructField("payload", _S),
])

CONDITION = T.StructType([
    T.StructField("prompts", _ARR_S),
    T.StructField("server_ids", _ARR_S),
    T.StructField("tenant_ids", _ARR_S),
])

GUARD_PLUGINS = T.StructType([
    T.StructField("name", _S),
    T.StructField("kind", _S),
    T.StructField("description", _S),
    T.StructField("version", _S),
    T.StructField("hooks", _ARR_S),
    T.StructField("tags", _ARR_S),
    T.StructField("mode", _S),
    T.StructField("priority", T.IntegerType()),
    T.StructField("conditions", T.ArrayType(CONDITION)),
    T.StructField("config", T.StructType([T.StructField("words", _ARR_S)])),
])

GUARD_ROUTES = T.StructType([
    T.StructField("path", _S),
    T.StructField("plugins", _ARR_S),
])

CHECK_CONFIGS = T.StructType([
    T.StructField("config_file", _S),
    T.StructField("deny_word_lists", T.ArrayType(T.StructType([
        T.StructField("name", _S),
        T.StructField("words", _ARR_S),
    ]))),
    T.StructField("sample_texts", T.ArrayType(T.StructType([
        T.StructField("name", _S),
        T.StructField("text", _S),
        T.StructField("should_block", T.BooleanType()),
    ]))),
])

SCREEN_TIMINGS = T.StructType([
    T.StructField("run_id", _S),
    T.StructField("cpu_model", _S),
    T.StructField("plugin_name", _S),
    T.StructField("config_file", _S),
    T.StructField("sample_index", T.IntegerType()),
    T.StructField("sample_name", _S),
    T.StructField("call_no", T.IntegerType()),
    T.StructField("elapsed_us", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "prompt_requests": PROMPT_REQUESTS,
    "tool_invocations": TOOL_INVOCATIONS,
    "payload_log": PAYLOAD_LOG,
    "guard_plugins": GUARD_PLUGINS,
    "guard_routes": GUARD_ROUTES,
    "check_configs": CHECK_CONFIGS,
    "screen_timings": SCREEN_TIMINGS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base`` (one Parquet file or folder per table)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of a gateway table with its declared schema, in the splits of its files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on whatever file system it lives on (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of ``path``, a single Parquet file or a folder that keeps receiving new files.

    A single file is streamed from its parent folder with a glob filter, so other files in the same
    folder are not picked up.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path) or ".")


def read_table_stream(spark: SparkSession, base: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a gateway table with its declared schema."""
    return stream_parquet(spark, table_path(base, name), SCHEMAS[name], max_files_per_trigger)
