"""Fixity audits of WARC replicas using Merkle trees (Merkle, 1987).

The leaves of an archive's tree are its record digests. Each level-0 node hashes, in order, the
leaves that start in one offset range, and each higher node hashes ``fanout`` adjacent nodes, up to
a single root. Ranges are fixed by offset, so the trees of two replicas stay aligned however either
has changed. Each site reads its files once; after that, an audit needs only the trees.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightfare.llm.corpus import sanitize_text
from nightfare.llm.warc import stream_records
from nightfare.session import stage

_NODE_KEYS = ["archive", "position"]
_FOLD_BYTES = 2**24


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout. By default, files up to 2 GB have at most ``fanout`` child nodes per node."""

    range_bytes: int = 2**16
    fanout: int = 32
    root_level: int = 3

    def parent(self, level: int) -> Column:
        """Return the parent position for a node at ``level``."""
        if level + 1 == self.root_level:
            return F.lit(0).cast("long")
        return F.call_function("div", F.col("position"), F.lit(self.fanout))


@dataclass(frozen=True)
class MerkleForest:
    """The Merkle trees of all archives in one replica, as two tables that can be persisted."""

    leaves: DataFrame
    nodes: DataFrame
    shape: TreeShape

    def level(self, level: int) -> DataFrame:
        """Return ``archive``, ``position``, ``digest`` and ``n_records`` for nodes at ``level``."""
        return self.nodes.filter(F.col("level") == level).drop("level")

    def roots(self) -> DataFrame:
        return self.level(self.shape.root_level).drop("position")


def build_merkle_forest(
    records: DataFrame, shape: TreeShape = TreeShape()
) -> MerkleForest:
    """Build Merkle trees from ``split_records`` output, ignoring row order and extra columns.

    A null archive name or record is treated as empty and a null offset as 0. Duplicate rows count
    once.
    """
    content = F.coalesce("record", F.lit(b""))
    offset = F.zeroifnull("offset").cast("long")
    leaves = stage(
        records.select(
            sanitize_text("archive").alias("archive"),
            F.call_function("div", offset, F.lit(shape.range_bytes)).alias("position"),
            offset.alias("offset"),
            F.length(content).cast("long").alias("length"),
            F.unhex(F.sha2(content, 256)).alias("digest"),
            "record_id",
            "target_uri",
        )
    )
    distinct_leaves = (
        leaves.select(*_NODE_KEYS, "offset", "digest")
        .repartition(*_NODE_KEYS)
        .distinct()
    )
    counted_leaves = distinct_leaves.withColumn("n_records", F.lit(1))
    levels = [_hash_children(counted_leaves, F.col("position"), "offset")]
    for level in range(shape.root_level):
        levels.append(_hash_children(levels[-1], shape.parent(level), "position"))
    numbered_levels = (
        nodes.withColumn("level", F.lit(level)) for level, nodes in enumerate(levels)
    )
    return MerkleForest(
        leaves, stage(reduce(DataFrame.unionByName, numbered_levels)), shape
    )


def find_mismatched_ranges(original: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Return the ``archive`` and ``position`` of each offset range whose digests differ.

    The trees are traversed top-down, comparing only the children of mismatched nodes.
    """
    if original.shape != replica.shape:
        raise ValueError("Trees of different shapes cannot be compared")
    shape, mismatches = original.shape, None
    for level in range(shape.root_level, -1, -1):
        original_nodes, replica_nodes = original.level(level), replica.level(level)
        if mismatches is not None:
            parents = mismatches.toDF("archive", "parent")
            original_nodes, replica_nodes = (
                nodes.withColumn("parent", shape.parent(level)).join(
                    parents, parents.columns, "semi"
                )
                for nodes in (original_nodes, replica_nodes)
            )
        pairs = original_nodes.select(
            *_NODE_KEYS, F.col("digest").alias("expected")
        ).join(replica_nodes, _NODE_KEYS, "full")
        mismatches = stage(
            pairs.filter("expected IS DISTINCT FROM digest").select(*_NODE_KEYS)
        )
    return mismatches


def find_mismatched_records(original: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Return one row per record whose content or offset differs between original and replica.

    ``status`` is ``altered``, ``moved`` (same bytes at a different offset), ``missing`` or
    ``unexpected``. Records are matched by id, in offset order for duplicate or null ids, so a record
    with a corrupted id is reported as missing and its replacement as unexpected. ``offset`` and
    ``length`` refer to the original; ``replica_offset`` and ``replica_length`` to the replica.

    Adjacent records that moved together, such as all those after a lost record, are merged into one
    row that identifies the first record and gives the count in ``n_affected``.
    """
    ranges = find_mismatched_ranges(original, replica)
    original_df, replica_df = (
        forest.leaves.join(ranges, _NODE_KEYS, "semi") for forest in (original, replica)
    )
    original_df, replica_df = _find_unmatched_leaves(original_df, replica_df).alias(
        "ours"
    ), _find_unmatched_leaves(replica_df, original_df).alias("theirs")
    status = (
        F.when(F.isnull("ours.digest"), "unexpected")
        .when(F.isnull("theirs.digest"), "missing")
        .when(F.col("ours.digest") == F.col("theirs.digest"), "moved")
        .otherwise("altered")
    )
    mismatches = original_df.join(
        replica_df, ["archive", "identity", "repeat"], "full"
    ).select(
        "archive",
        status.alias("status"),
        F.nullif("identity", F.lit("")).alias("record_id"),
        F.coalesce("ours.target_uri", "theirs.target_uri").alias("target_uri"),
        "ours.offset",
        "ours.length",
        F.col("theirs.offset").alias("replica_offset"),
        F.col("theirs.length").alias("replica_length"),
        F.lit(1).cast("long").alias("n_affected"),
    )
    mismatches = stage(mismatches)
    has_moved = F.col("status") == "moved"
    # Merge within offset buckets first so a large archive's records don't all land in one task.
    offset_bucket = F.call_function("div", F.col("offset"), F.lit(_FOLD_BYTES))
    moves = _merge_adjacent_moves(
        _merge_adjacent_moves(mismatches.filter(has_moved), offset_bucket)
    )
    return mismatches.filter(~has_moved).unionByName(moves)


def audit(original: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Report both root digests of each archive along with its mismatched records.

    Each archive gets its ``find_mismatched_records`` rows or a single ``intact`` row. An archive
    present on only one side has a null root on the other. With no archives, the result is empty.
    """
    original_roots, replica_roots = (
        forest.roots().select(
            "archive", F.lower(F.hex("digest")).alias(root_col), *extra_cols
        )
        for forest, root_col, *extra_cols in (
            (original, "root", "n_records"),
            (replica, "replica_root"),
        )
    )
    report = original_roots.join(replica_roots, "archive", "full").join(
        find_mismatched_records(original, replica), "archive", "left"
    )
    is_intact = F.col("root") == F.col("replica_root")
    return report.withColumn(
        "status", F.when(is_intact, "intact").otherwise(F.col("status"))
    )


def audit_folders(
    spark: SparkSession, original: str, replica: str, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Run ``audit`` on all files under two folders, recursively, streaming each folder once."""
    record_dfs = (stream_records(spark, folder) for folder in (original, replica))
    return audit(*(build_merkle_forest(records, shape) for records in record_dfs))


def _merge_adjacent_moves(moves: DataFrame, *partition_cols: Column) -> DataFrame:
    """Merge each run of moved records that is contiguous in both replicas into one row."""
    window = Window.partitionBy("archive", *partition_cols).orderBy(
        "offset", "replica_offset"
    )
    end_offsets = F.expr("array(offset + length, replica_offset + length)")
    is_contiguous = F.array("offset", "replica_offset").eqNullSafe(
        F.lag(end_offsets).over(window)
    )
    first_record_cols = ("record_id", "target_uri", "offset", "replica_offset")
    return (
        moves.withColumn("run", F.when(~is_contiguous, F.col("offset")))
        .withColumn("run", F.max("run").over(window))
        .groupBy("archive", "status", "run")
        .agg(
            *(F.min_by(name, "offset").alias(name) for name in first_record_cols),
            *(
                F.sum(name).alias(name)
                for name in ("length", "replica_length", "n_affected")
            ),
        )
        .drop("run")
    )


def _hash_children(
    children: DataFrame, parent_position: Column, place: str
) -> DataFrame:
    """Build each parent node by hashing its children's ``place`` values and digests, in order."""
    sorted_children = F.array_sort(F.collect_list(F.struct("place", "digest")))
    lines = F.transform(
        sorted_children,
        lambda child: F.concat_ws(":", child.place, F.hex(child.digest)),
    )
    return (
        children.withColumns({"place": F.col(place), "position": parent_position})
        .groupBy(*_NODE_KEYS)
        .agg(
            F.unhex(F.sha2(F.concat_ws("\n", F.lit(place), lines), 256)).alias(
                "digest"
            ),
            F.sum("n_records").alias("n_records"),
        )
    )


def _find_unmatched_leaves(leaves: DataFrame, other_leaves: DataFrame) -> DataFrame:
    """Return the leaves with no exact match in ``other_leaves``, adding a join key for pairing."""
    id_window = Window.partitionBy("archive", "identity").orderBy("offset", "digest")
    return (
        leaves.join(other_leaves, ["archive", "offset", "digest"], "anti")
        .distinct()
        .withColumn("identity", sanitize_text("record_id"))
        .withColumn("repeat", F.row_number().over(id_window))
    )
