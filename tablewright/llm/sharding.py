"""Partition a corpus into shards of near-equal byte size using a k-d tree (Bentley, 1975).

Each node is split along its widest metadata dimension at the byte-weighted median, or at the
proportional quantile when its shard count is odd. Each shard then covers a small bounding box of
the metadata, so readers filtering by language, source or length range can prune most shards.

Medians are computed by refining histograms over a few passes, for all nodes of a level at once.
Only one row per node and dimension is collected to the driver. Only built-in Spark SQL is used.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, named, quote_identifiers
from tablewright.functions.schema import is_measure, require_columns
from tablewright.llm.rows import ID, join_results, sanitized_text, with_row_key
from tablewright.operators.cleaning.duplicates import fingerprint
from tablewright.operators.relational.joins import join_lookup
from tablewright.operators.relational.ordering import add_row_number
from tablewright.workspace import materialize, create_small_df, stage

# A position packs a quantized coordinate (high bits) and a tie-breaking row hash (low bits).
_QUANTIZATION_STEPS = 1 << 20
_TIEBREAK_BITS = 42
_POSITION_UPPER_BOUND = _QUANTIZATION_STEPS << _TIEBREAK_BITS

_NUM_BUCKETS = 2048

# A split may miss its quantile by this fraction of a shard, or by half a document if that is larger.
_TOLERANCE = 0.001


@dataclass(frozen=True)
class _Node:
    first_shard: int
    n_shards: int

    @property
    def left_share(self) -> float:
        return self.children()[0].n_shards / self.n_shards

    def children(self) -> tuple[_Node, _Node]:
        """Return the left and right children. A leaf is carried over as its own left child."""
        n_left = (self.n_shards + 1) // 2
        return _Node(self.first_shard, n_left), _Node(
            self.first_shard + n_left, self.n_shards - n_left
        )


class _Split(NamedTuple):
    """A node split: rows whose position on ``axis`` is at least ``bound`` go to the right child."""

    axis: int
    bound: int


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    row_bytes: int = 16,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a consecutive zero-based ``slot`` within the shard.

    Pass either ``n_shards`` or ``target_bytes``. A row's size is the UTF-8 byte length of its text
    (zero if null) plus ``row_bytes``, and can itself be used as a dimension. Numeric dimensions are
    log-scaled, other values are spaced evenly in sort order, and nulls sort last.

    Rows with identical metadata, including duplicates, can be split across shards, so a dominant
    source or text does not cause skew. With very few or very large rows, some shards stay empty.
    """
    if (n_shards is None) == (target_bytes is None) or (
        n_shards or target_bytes or 0
    ) < 1:
        raise ValueError("give either n_shards or target_bytes, as a positive number")
    keyed_df, row_key = with_row_key(docs)
    sized_df = keyed_df.withColumn(
        "size", F.octet_length(sanitized_text()).cast("bigint") + row_bytes
    )
    points_df, total_bytes = _points(sized_df, row_key, dimensions)
    n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))

    nodes, levels = [_Node(0, n_shards)], []
    while any(node.n_shards > 1 for node in nodes):
        assigned_df = points_df.withColumn("node", _traverse_tree(levels))
        splits = _find_splits(
            assigned_df, nodes, len(dimensions), _TOLERANCE * total_bytes / n_shards
        )
        levels.append(
            [
                splits.get(node_id, _Split(0, _POSITION_UPPER_BOUND))
                for node_id in range(len(nodes))
            ]
        )
        nodes = [child for node in nodes for child in node.children()]

    shard = _json_literal([node.first_shard for node in nodes], "array<int>")[
        _traverse_tree(levels)
    ]
    assigned_df = points_df.select("row", "size", "draw", shard.alias("shard"))
    numbered_df = add_row_number(
        assigned_df, [F.col("draw"), F.col("row")], "shard", "slot"
    )
    slot = (F.col("slot") - 1).alias("slot")
    return join_results(
        keyed_df,
        numbered_df.select(F.col("row").alias(row_key), "size", "shard", slot),
        row_key,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by ``shard``, with rows sorted by ``slot``."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _points(
    docs: DataFrame, row_key: str, dimensions: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return a staged DataFrame of each row's size and per-axis position, and the total size."""
    if not dimensions:
        raise ValueError("a k-d tree needs at least one dimension")
    require_columns(docs, dimensions)
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    df = stage(
        docs.select(row_key, ID, "size", *quote_identifiers(dimensions)).toDF(
            "row", ID, "size", *axes
        )
    )
    # Number duplicate rows so they get distinct hashes that do not depend on input partitioning.
    df = df.withColumn("content", fingerprint([ID, "size", *axes]))
    df = add_row_number(df, [F.col("row")], within="content", name="copy")
    df = stage(
        df.select("row", "size", *axes, F.xxhash64("content", "copy").alias("draw"))
    )
    for axis in axes:
        df = _encode_coordinate(df, axis)
    min_max_exprs = (F.struct(F.min(axis), F.max(axis)) for axis in axes)
    total_bytes, *axis_ranges = df.agg(F.sum("size"), *min_max_exprs).first()

    tiebreaker = F.shiftrightunsigned("draw", 64 - _TIEBREAK_BITS)
    positions = []
    for axis, (low, high) in zip(axes, axis_ranges):
        normalized = F.try_divide(F.col(axis) - F.lit(low), F.lit(high) - F.lit(low))
        quantized = F.coalesce(
            F.floor(normalized * (_QUANTIZATION_STEPS - 2)),
            F.isnull(axis).cast("int") * (_QUANTIZATION_STEPS - 1),
        )
        positions.append(F.shiftleft(quantized, _TIEBREAK_BITS) + tiebreaker)
    points_df = df.select("row", "size", "draw", F.array(*positions).alias("position"))
    return stage(points_df), total_bytes or 0


def _encode_coordinate(df: DataFrame, axis: str) -> DataFrame:
    """Encode a numeric column with a signed log transform (asinh), and any other column by rank."""
    if is_measure(df.schema[axis]):
        value = col(axis).cast("double")
        return df.withColumn(axis, F.when(F.abs(value) < math.inf, F.asinh(value)))
    # Wrap the join key in a struct to make it null-safe: structs with null fields compare equal.
    df = df.withColumn(axis, F.struct(col(axis).alias("value")))
    ranks_df = add_row_number(
        materialize(df.select(axis).distinct()), [F.asc_nulls_last(f"{axis}.value")]
    )
    return (
        join_lookup(df, ranks_df, axis).drop(axis).withColumnRenamed("position", axis)
    )


def _find_splits(
    assigned_df: DataFrame, nodes: list[_Node], n_axes: int, tolerance: float
) -> dict[int, _Split]:
    """Return the split for each non-empty internal node, keyed by node index."""
    full_range = {"low": 0, "high": _POSITION_UPPER_BOUND - 1, "wanted": None}
    search_ranges = [
        {"node": node_id, "axis": axis, "share": node.left_share, **full_range}
        for node_id, node in enumerate(nodes)
        if node.n_shards > 1
        for axis in range(n_axes)
    ]
    by_width = sorted(
        _narrow_search_ranges(assigned_df, search_ranges),
        key=lambda row: (row.width, -row.axis),
    )
    bucket_by_node = {row.node: row for row in by_width}
    while unconverged := [
        r for r in bucket_by_node.values() if r.weight > tolerance and r.low < r.high
    ]:
        bucket_by_node |= {
            row.node: row
            for row in _narrow_search_ranges(
                assigned_df, [row.asDict() for row in unconverged]
            )
        }
    return {
        node_id: _Split(
            row.axis, row.high + 1 if 2 * row.wanted >= row.weight else row.low
        )
        for node_id, row in bucket_by_node.items()
    }


def _narrow_search_ranges(
    assigned_df: DataFrame, search_ranges: list[dict]
) -> list[Row]:
    """Return the histogram bucket of each range in which the cumulative bytes reach ``wanted``.

    The first pass has no ``wanted`` value and targets a ``share`` of the node's bytes instead.
    ``width`` is the distance between the smallest and largest coordinates present in the range.
    """
    schema = "node int, axis int, low bigint, high bigint, share double, wanted double"
    ranges_df = create_small_df(assigned_df.sparkSession, search_ranges, schema)
    positions_df = assigned_df.select(
        "node", "size", F.posexplode("position").alias("axis", "spot")
    )
    in_range_df = join_lookup(positions_df, ranges_df, ["node", "axis"]).where(
        "spot BETWEEN low AND high"
    )
    bucket = F.expr(f"(spot - low) DIV ((high - low) DIV {_NUM_BUCKETS} + 1)")
    histogram_df = in_range_df.groupBy("node", "axis", "share", "wanted", bucket).agg(
        *named(weight=F.sum("size"), low=F.min("spot"), high=F.max("spot"))
    )
    window = Window.partitionBy("node", "axis")
    preceding_bytes = F.sum("weight").over(window.orderBy("low")) - F.col("weight")
    remaining_bytes = (
        F.coalesce("wanted", F.col("share") * F.sum("weight").over(window))
        - preceding_bytes
    )
    min_coord = F.shiftright(F.min("low").over(window), _TIEBREAK_BITS)
    max_coord = F.shiftright(F.max("high").over(window), _TIEBREAK_BITS)
    buckets_df = histogram_df.select(
        "node",
        "axis",
        "low",
        "high",
        "weight",
        *named(wanted=remaining_bytes, width=max_coord - min_coord),
    )
    return buckets_df.where("wanted > 0 AND wanted <= weight").collect()


def _traverse_tree(levels: Sequence[Sequence[_Split]]) -> Column:
    """Return each row's node index after all splits. A fold keeps the plan from growing with depth."""

    def descend(node: Column, splits: Column) -> Column:
        goes_right = F.col("position")[splits[node]["axis"]] >= splits[node]["bound"]
        return 2 * node + goes_right.cast("int")

    tree = [[split._asdict() for split in level] for level in levels]
    schema = "array<array<struct<axis: int, bound: bigint>>>"
    return F.aggregate(_json_literal(tree, schema), F.lit(0), descend)


def _json_literal(values: list, schema: str) -> Column:
    """Encode a list as JSON so it is a single literal in the query plan, whatever its length."""
    return F.from_json(F.lit(json.dumps(values)), schema)
