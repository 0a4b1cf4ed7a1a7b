"""Merkle manifests for row-level inclusion proofs and tamper detection.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. Trees
are partitioned into tiles (subtrees of bounded size), so neither a huge source nor a huge number
of sources ends up in one task. Tile roots are aggregated bottom-up, tier by tier, and each tile's
path to the root is propagated back down. A task can then build the proof and recompute the root
for every leaf in its tile, using the hash states from :mod:`tenorlake.llm.midstate`. Texts are
hashed on read and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tenorlake.llm.midstate import Subtree
from tenorlake.operators.numbering import with_row_number
from tenorlake.runtime import materialize, materialize_all, repartition_across_cores

_PROOF_PATH_TYPE = "array<struct<left:string, right:string>>"
_NODE_SCHEMA = "tree long, position long, width long, digest string"
_HEADER_SCHEMA = "root string, fields array<string>, arity int, tile_levels int"


@dataclass(frozen=True)
class TreeConfig:
    """Leaves hash ``fields`` and parents hash ``arity`` nodes. ``tile_levels`` only sets task size."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    tile_levels: int = 5

    def __post_init__(self):
        if self.arity < 2 or self.tile_levels < 1:
            raise ValueError(
                "a tree needs an arity of at least 2 and tiles of at least one level"
            )

    @property
    def tile_nodes(self) -> int:
        return self.arity**self.tile_levels


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle tree. ``root`` is ``None`` for an empty dataset.

    ``leaves`` has each row's ``doc_id``, ``source`` and ``digest``, and its ``position`` among the
    ``width`` leaves of its ``tree``. ``paths`` has each ``tile``'s ``subroot`` and ``path``.
    """

    root: str | None
    shape: TreeConfig
    leaves: DataFrame
    paths: DataFrame


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<value>``, or ``-`` if null."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*[F.coalesce(value, F.lit("-")) for value in length_prefixed]), 256
    )


def write_manifest(
    docs: DataFrame, path: str, config: TreeConfig = TreeConfig()
) -> Manifest:
    """Write the tree of rows with ``doc_id, source`` and ``config.fields`` to a new directory.

    Every row becomes a leaf, including duplicates and rows with null, empty or long values. Within
    a source, leaves are sorted by id (nulls first), then by digest. Sources are sorted bytewise
    (nulls first). A trailing partial group of nodes is also hashed, even if it has only one node,
    but a single-node tree is its own root. Other columns are not read, so their names cannot
    collide. Empty input has no root.
    """
    spark = docs.sparkSession
    digest = leaf_digest(config.fields).alias("digest")
    keys = [F.col("doc_id").cast("long"), F.col("source").cast("string")]
    _assign_leaf_positions(materialize(docs.select(*keys, digest))).write.parquet(
        f"{path}/leaves"
    )
    tile_paths = _build_tile_paths(spark.read.parquet(f"{path}/leaves"), config)
    subroots = with_row_number(
        tile_paths.filter("tile = 0").select("tree", "top"), "position", "tree"
    )
    subroot_nodes = subroots.selectExpr(
        "tree AS below",
        "0L AS tree",
        "position",
        f"{subroots.count()}L AS width",
        "top AS digest",
    )
    subroot_paths = materialize(_build_node_paths(subroot_nodes, config, "below"))
    tile_paths.join(
        subroot_paths.selectExpr("below AS tree", "path AS onward"), "tree"
    ).selectExpr(
        "tree", "tile", "top AS subroot", "concat(path, onward) AS path"
    ).write.parquet(
        f"{path}/paths"
    )
    settings = (
        F.lit(list(config.fields)),
        F.lit(config.arity),
        F.lit(config.tile_levels),
    )
    header = subroot_paths.agg(F.max("top"), *settings).toDF(
        "root", "fields", "arity", "tile_levels"
    )
    header.write.parquet(f"{path}/header")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest. The header is written last, so reading an incomplete manifest fails."""
    root, fields, *sizes = (
        spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/header").first()
    )
    tables = (spark.read.parquet(f"{path}/{name}") for name in ("leaves", "paths"))
    return Manifest(root, TreeConfig(tuple(fields), *sizes), *tables)


def verify_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return ``doc_id, leaf, subroot, root, proof, folded_root, verified`` for each manifest leaf.

    ``proof`` lists the ``left`` and ``right`` siblings at each level from the leaf to the root.
    ``folded_root`` is the root recomputed from the leaf's current row in ``docs``, or null if the
    row is missing. If several rows have the leaf's id, which may be null, an unchanged row is
    preferred, then the one with the smallest digest. See :func:`find_unlisted_rows` for added rows.
    """
    current_digests = materialize(docs.select(*_id_and_leaf_columns(manifest)))
    distinct_digests, min_digest_by_id = materialize_all(
        current_digests.selectExpr("now AS unchanged").distinct(),
        current_digests.groupBy("id").agg(F.min("now").alias("now")),
    )
    leaves = (
        manifest.leaves.join(distinct_digests, F.expr("digest = unchanged"), "left")
        .join(min_digest_by_id, F.expr("doc_id <=> id"), "left")
        .selectExpr(
            "tree",
            "position",
            "width",
            "digest",
            "doc_id",
            "nvl(unchanged, now) AS now",
        )
    )
    config = manifest.shape
    paths = repartition_across_cores(manifest.paths, "tree", "tile").groupBy(
        "tree", "tile"
    )
    schema = f"doc_id long, leaf string, subroot string, root string, proof {_PROOF_PATH_TYPE}"
    proofs = (
        _group_by_tile(leaves, config)
        .cogroup(paths)
        .applyInArrow(
            lambda tile, tile_path: _build_tile_proofs(tile, tile_path, config),
            f"{schema}, folded_root string",
        )
    )
    return proofs.withColumn("verified", F.expr("folded_root <=> root"))


def find_unlisted_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return ``doc_id, leaf`` for added or modified rows, whose digests are not in the manifest."""
    current_digests = docs.select(*_id_and_leaf_columns(manifest))
    return current_digests.join(
        manifest.leaves, F.expr("now = digest"), "left_anti"
    ).toDF("doc_id", "leaf")


def _id_and_leaf_columns(manifest: Manifest) -> tuple[Column, Column]:
    return F.col("doc_id").cast("long").alias("id"), leaf_digest(
        manifest.shape.fields
    ).alias("now")


def _assign_leaf_positions(leaves: DataFrame) -> DataFrame:
    """Add ``tree, position, width``. A tree's id is the number of leaves in preceding sources."""
    # Identical rows give the same tree in any order, so salt them to spread over range partitions.
    salted = leaves.withColumn("copy", F.col("_metadata.row_index"))
    numbered = with_row_number(salted, "number", "source", "doc_id", "digest", "copy")
    trees = numbered.groupBy(F.col("source").alias("name")).agg(
        F.min("number").alias("tree"), F.count("*").alias("width")
    )
    leaves_with_tree = numbered.join(materialize(trees), F.expr("source <=> name"))
    return leaves_with_tree.selectExpr(
        *leaves.columns, "tree", "number - tree AS position", "width"
    )


def _group_by_tile(nodes: DataFrame, config: TreeConfig) -> GroupedData:
    tiled = nodes.withColumn("tile", F.expr(f"position DIV {config.tile_nodes}"))
    return repartition_across_cores(tiled, "tree", "tile").groupBy("tree", "tile")


def _build_tile_paths(nodes: DataFrame, config: TreeConfig) -> DataFrame:
    """Return ``tree, tile, top, path``: the proof path from each tile to the root of its tree."""
    tiles = _group_by_tile(nodes.select("tree", "position", "width", "digest"), config)
    tile_roots = materialize(
        tiles.applyInArrow(lambda tile: _compute_tile_root(tile, config), _NODE_SCHEMA)
    )
    empty_path = F.array().cast(_PROOF_PATH_TYPE).alias("path")
    paths = tile_roots.filter("width = 1").select(
        "tree", "position", F.expr("digest AS top"), empty_path
    )
    next_tier = tile_roots.filter("width > 1")
    if not next_tier.isEmpty():
        paths = materialize(
            paths.unionByName(_build_node_paths(next_tier, config, "tree", "position"))
        )
    return paths.withColumnRenamed("position", "tile")


def _build_node_paths(nodes: DataFrame, config: TreeConfig, *keys: str) -> DataFrame:
    """Return each node's ``keys``, its tree's root as ``top``, and its proof ``path`` to that root."""

    def build_paths_in_tile(tile: pa.Table, tile_path: pa.Table) -> pa.Table:
        tile = tile.sort_by("position")
        tree = _build_subtree(tile, config, tile_path)
        path_columns = {
            "top": _repeat_digest(tree.top, len(tile)),
            "path": _build_proof_paths(tree, len(tile)),
        }
        return pa.table({**{name: tile[name] for name in keys}, **path_columns})

    tile_paths = repartition_across_cores(
        _build_tile_paths(nodes, config), "tree", "tile"
    ).groupBy("tree", "tile")
    schema = ", ".join(
        [*(f"{name} long" for name in keys), "top string", f"path {_PROOF_PATH_TYPE}"]
    )
    return (
        _group_by_tile(nodes, config)
        .cogroup(tile_paths)
        .applyInArrow(build_paths_in_tile, schema)
    )


def _compute_tile_root(tile: pa.Table, config: TreeConfig) -> pa.Table:
    """Return the tile's root as a node of the next tier."""
    root = _build_subtree(tile.sort_by("position"), config).top.decode()
    width = -(-tile["width"][0].as_py() // config.tile_nodes)
    return pa.table(
        {
            "tree": tile["tree"][:1],
            "position": tile["tile"][:1],
            "width": [width],
            "digest": [root],
        }
    )


def _build_tile_proofs(
    tile: pa.Table, tile_path: pa.Table, config: TreeConfig
) -> pa.Table:
    tile = tile.sort_by("position")
    tree = _build_subtree(tile, config, tile_path)
    recomputed_roots = [
        leaf and tree.fold(index, leaf)
        for index, leaf in enumerate(_digests_to_bytes(tile["now"]))
    ]
    return pa.table(
        {
            "doc_id": tile["doc_id"],
            "leaf": tile["digest"],
            "subroot": pa.repeat(tile_path["subroot"][0], len(tile)),
            "root": _repeat_digest(tree.top, len(tile)),
            "proof": _build_proof_paths(tree, len(tile)),
            "folded_root": pa.array(recomputed_roots, pa.string()),
        }
    )


def _build_subtree(
    tile: pa.Table, config: TreeConfig, tile_path: pa.Table | None = None
) -> Subtree:
    """Build a tile's subtree. In a multi-tile tree, even a partial tile is built to full height."""
    is_only_tile = tile["width"][0].as_py() <= config.tile_nodes
    tree = Subtree(
        _digests_to_bytes(tile["digest"]),
        config.arity,
        0 if is_only_tile else config.tile_levels,
    )
    if tile_path is not None:
        tree.attach(zip(*map(_digests_to_bytes, tile_path["path"][0].values.flatten())))
    return tree


def _build_proof_paths(tree: Subtree, num_nodes: int) -> pa.ListArray:
    """Return each node's proof path. Each step is built once and reused by all nodes below it."""
    steps, step_indices, positions = [], [], np.arange(num_nodes)
    for level in tree.levels:
        step_indices.append(len(steps) + positions)
        steps += [
            (parent, slot) for parent in level for slot in range(len(parent.states))
        ]
        positions = positions // tree.arity
    step_indices += [
        len(steps) + index + positions for index in range(len(tree.ancestors))
    ]
    steps += tree.ancestors
    left = pa.array([parent.left_of(slot) for parent, slot in steps], pa.string())
    right = pa.array([parent.right_of(slot) for parent, slot in steps], pa.string())
    siblings = pa.StructArray.from_arrays([left, right], ["left", "right"])
    offsets = np.arange(num_nodes + 1, dtype=np.int32) * len(step_indices)
    return pa.ListArray.from_arrays(
        offsets, siblings.take(np.array(step_indices, np.int64).T.ravel())
    )


def _digests_to_bytes(digests: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    return digests.cast(pa.binary()).to_pylist()


def _repeat_digest(digest: bytes, count: int) -> pa.Array:
    return pa.repeat(digest.decode(), count)
