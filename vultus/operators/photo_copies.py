"""Photos stored again in another size or brightness, found by a fingerprint of how shades run across them."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vultus.functions import pgm
from vultus.operators.arrow_map import flat_map_rows
from vultus.operators.components import component_roots

ROWS, COLUMNS = 8, 9


def _shares(size: int, cells: int) -> np.ndarray:
    """How much of every pixel lies in each of ``cells`` equal cells, in parts of ``cells``."""
    pixel, cell = np.arange(size) * cells, np.arange(cells)[:, None] * size
    return np.clip(np.minimum(pixel + cells, cell + size) - np.maximum(pixel, cell), 0, None)


def shade_bits(pixels: np.ndarray) -> int:
    """64 bits that say, for 8 rows of 9 equal cells, whether each cell's right-hand neighbour is brighter, as a signed number."""
    height, width = pixels.shape
    cells = _shares(height, ROWS) @ pixels.astype(np.int64) @ _shares(width, COLUMNS).T
    return int(np.packbits(cells[:, 1:] > cells[:, :-1]).view(">i8")[0])


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b`` of all different fingerprints that differ in at most ``max_bits`` bits, 2 or more.

    The bits are cut in parts so that two such fingerprints differ in at most two
    bits of some part.  One side looks for every such variant of its part.
    """
    parts = max(2, -(-(max_bits + 1) // 3))
    edges = [64 * k // parts for k in range(parts + 1)]

    def keys(k: int, flipped: int) -> Column:
        """Part ``k`` with its number, in every variant of up to ``flipped`` changed bits."""
        width = edges[k + 1] - edges[k]
        part = F.shiftrightunsigned("bits", edges[k]).bitwiseAND(F.lit((1 << width) - 1))
        flips = [sum(1 << b for b in chosen) for n in range(flipped + 1) for chosen in combinations(range(width), n)]
        return F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: F.struct(F.lit(k).alias("part"), part.bitwiseXOR(flip).alias("value")))

    every = lambda flipped: F.explode(F.flatten(F.array(*[keys(k, flipped) for k in range(parts)]))).alias("key")
    asked = prints.select(F.col("bits").alias("a"), every(max_bits // parts))
    held = prints.select(F.col("bits").alias("b"), every(0))
    return asked.join(held, "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def copy_groups(files: DataFrame, max_bits: int = 8) -> DataFrame:
    """``path, copy_of, n_files`` of every decodable image; ``copy_of`` is the smallest path of its group.

    Images with one fingerprint count as one in the search, so a photo with very
    many exact copies costs no more than another.
    """

    def mark(row: dict):
        pixels, _ = pgm.decode(row["content"])
        if pixels is not None:
            yield {"path": row["path"], "bits": shade_bits(pixels)}

    marked = flat_map_rows(files.select("path", "content"), mark, "path string, bits bigint").checkpoint()
    roots = component_roots(near_fingerprints(marked.select("bits").distinct(), max_bits) if max_bits else marked.selectExpr("bits AS a", "bits AS b"))
    grouped = marked.join(roots, F.col("bits") == F.col("node"), "left").select("path", F.coalesce("root", "bits").alias("group"))
    groups = grouped.groupBy("group").agg(F.min("path").alias("copy_of"), F.count("*").alias("n_files"))
    return grouped.join(groups, "group").select("path", "copy_of", "n_files")
