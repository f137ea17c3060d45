"""Load a table from its CSV cache, falling back to the source only on a cache miss.

Each attempt writes to a new subdirectory and then publishes a manifest with the subdirectory name
and the schema. A partially written cache has no manifest, so it is never read and the next attempt
does not need to clean it up.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.schema import require_distinct_names
from tablewright.sources.delimited import read_csv, write_csv
from tablewright.sources.files import Folder, join_path

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
ROW_INDEX = "row_index"


class CachedTable(NamedTuple):
    """A cached DataFrame and a flag indicating whether an existing cache was reused."""

    rows: DataFrame
    reused: bool


def load_or_create_cache(
    spark: SparkSession, cache_path: str, load_source: Callable[[], DataFrame]
) -> CachedTable:
    """Read the cache at ``cache_path``, building it from ``load_source()`` if missing or incomplete.

    Rows are always read from the cache, so every call returns the same schema and values. NaN and
    empty strings are read back as null.
    """
    cache_dir = Folder(spark, cache_path)
    cache_hit = cache_dir.has(MANIFEST)
    log.info(
        "%s the saved copy at %s", "reusing" if cache_hit else "building", cache_path
    )
    if not cache_hit:
        _write_cache(load_source(), cache_dir)
    manifest = json.loads(cache_dir.read_text(MANIFEST))
    data_path = join_path(cache_path, manifest["files"])
    schema = StructType.fromJson(manifest["schema"])
    return CachedTable(read_csv(spark, data_path, schema).drop(ROW_INDEX), cache_hit)


def _write_cache(df: DataFrame, cache_dir: Folder) -> None:
    require_distinct_names([ROW_INDEX, *df.columns])
    indexed_df = df.select(F.monotonically_increasing_id().alias(ROW_INDEX), "*")
    subdir_name = f"copy-{uuid.uuid4().hex}"
    write_csv(indexed_df, join_path(cache_dir.path, subdir_name))
    manifest = {"files": subdir_name, "schema": indexed_df.schema.jsonValue()}
    cache_dir.publish_text(MANIFEST, json.dumps(manifest))
