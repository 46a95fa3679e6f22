"""Near duplicates: the self-join of documents on the Jaccard similarity of their word shingles.

Documents with equal shingle sets count as one set with a number of copies. The chosen-path recursion puts sets in
buckets, and buckets are compared by brute force in tiles of bounded size: first on short sketches, then exactly. A pair
belongs to the first bucket that holds both sets, so each link is counted once, in place, and no list of pairs is made.
Heavy buckets of near copies are first reduced to the pairs that :mod:`densefit.llm.crowds` leaves open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    nullif,
    row_number,
    sequence,
    signum,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from densefit.llm import chosen_path, crowds
from densefit.llm.components import component_roots
from densefit.llm.documents import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    annotate,
    select_keyed_text,
    map_groups,
    row_key,
    stored,
)
from densefit.llm.shingles import (
    intersection_sizes,
    minhash_multipliers,
    minhash_signature,
    shingle_sets,
)
from densefit.operators.partitioning import join_group_values

# A sketch keeps two bits of each of so many sampled tokens.
SKETCH_TOKENS = 128


def jaccard_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    seed: int = 0,
) -> DataFrame:
    """Per row: ``doc_id``, ``class_id`` and ``n_links``.

    Two rows are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive words is ``threshold``
    or more, a tie included. Words are runs without ASCII white space, unchanged. Every link is exact, and each is found
    with a chance of ``recall`` or more. A class is a connected component, named by its least doc_id.

    A text with fewer words is one shingle, and a null or wordless text is linked to nothing. Repeated rows are linked
    like other copies. A null doc_id counts as the largest, so only a class without any doc_id has a null name.
    One task shingles a text of any length whole.
    """
    classes = _classify(
        documents, threshold, shingle_words, recall, seed, count_links=True
    )
    return classes.select(
        "doc_id",
        nullif("root.row_id", lit(NULL_ID_SENTINEL)).alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    seed: int = 0,
) -> DataFrame:
    """The documents with one row left of each class of :func:`jaccard_classes`: that with the least doc_id.

    A tie goes to the lower hash of the text, and among repeated rows to the least other columns in JSON form.
    """
    classes = _classify(
        documents, threshold, shingle_words, recall, seed, count_links=False
    )
    surplus = stored(
        classes.filter(col("root") != struct(*ROW_KEY)).select(*ROW_KEY),
        "surplus-documents",
    )
    place = row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(to_json(col("row").dropFields("text")))
    )
    rows = documents.select(*row_key(), struct("*").alias("row"))
    return (
        rows.withColumn("place", place)
        .filter("place = 1")
        .join(surplus, ROW_KEY, "left_anti")
        .select("row.*")
    )


def _classify(
    documents: DataFrame,
    threshold: float,
    shingle_words: int,
    recall: float,
    seed: int,
    count_links: bool,
) -> DataFrame:
    """Per row: its key, ``doc_id``, if wanted ``n_links``, and as ``root`` the least key of its class."""
    if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words >= 1):
        raise ValueError(
            "need 0 < threshold <= 1, 0 < recall < 1 and shingle_words >= 1"
        )
    # Paths may lose nine tenths of the links that the recall allows to be lost, and sketches the rest.
    runs = chosen_path.runs_for_recall(threshold, 1 - 0.9 * (1 - recall))
    differences = np.cumsum(
        chosen_path.binomial_pmf(SKETCH_TOKENS, 0.75 * (1 - threshold))
    )
    max_differences = int(np.searchsorted(differences, 1 - 0.1 * (1 - recall)))

    texts = select_keyed_text(documents)
    rows = stored(_compute_signatures(texts, shingle_words, seed), "shingle-samples")
    first = F.min(struct(*ROW_KEY, "size", "load", "tokens", "sketch")).alias("first")
    sets = rows.filter("size > 0").groupBy("digest").agg(F.count("*").alias("n"), first)
    sets = stored(sets.select("digest", "n", "first.*"), "shingle-sets")

    leaves = chosen_path.leaf_buckets(sets, threshold, runs, seed)
    places = leaves.filter("parts = 1").select(
        *ROW_KEY, "path", lit(0).alias("own"), lit(1).alias("meets")
    )
    heavy = leaves.filter("parts > 1")
    members = sets.withColumn("core", lit(None).cast("long"))
    settled = []
    if not heavy.isEmpty():
        heavy = stored(
            heavy.join(sets, ROW_KEY).select(*ROW_KEY, "path", "load"), "heavy-buckets"
        )
        cores = stored(
            crowds.crowd_cores(
                heavy, texts, threshold, shingle_words, cliques=count_links
            ),
            "crowd-cores",
        )
        places = places.union(
            crowds.partition_heavy_buckets(heavy.join(cores, ROW_KEY, "left"))
        )
        members = sets.join(cores, ROW_KEY, "left")
        settled = [crowds.core_links(members)]
    candidates = stored(
        _screen(_assign_tiles(places, members), threshold, max_differences),
        "link-candidates",
    )
    links = reduce(
        DataFrame.union, settled, _verify(candidates, texts, threshold, shingle_words)
    ).groupBy(*ROW_KEY)
    links = stored(
        links.agg(
            F.sum("n_links").alias("n_links"), collect_set("root").alias("roots")
        ),
        "link-counts",
    )

    # Tiles have connected their own sets. What is left is the far smaller graph of roots that share a set.
    node = struct(*ROW_KEY)
    first_root = array_min("roots")
    merged = component_roots(
        links.select(explode("roots"), first_root)
        .toDF("node", "root")
        .filter("node != root")
    )
    links = links.withColumn("node", first_root).join(merged, "node", "left")
    classes = sets.join(links, ROW_KEY, "left")
    n_links = (col("n") - 1 + zeroifnull("n_links")).alias("n_links")
    classes = classes.select(
        "digest", "n", n_links, coalesce("root", "node", node).alias("root")
    )
    linked = join_group_values(
        rows.filter("size > 0").select(*ROW_KEY, "doc_id", "digest"),
        classes,
        ["digest"],
    )
    wordless = rows.filter("size = 0").select(
        *ROW_KEY, "doc_id", lit(0).alias("n_links"), node.alias("root")
    )
    classified = linked.select(*wordless.columns).union(wordless)
    return classified if count_links else classified.drop("n_links")


def _compute_signatures(texts: DataFrame, shingle_words: int, seed: int) -> DataFrame:
    """Each row's set by its ``size``, 128-bit ``digest``, sampled ``tokens``, ``sketch`` and ``load``."""
    multipliers = minhash_multipliers(SKETCH_TOKENS, seed)
    width = chosen_path.PATH_TOKENS

    def describe(column: pa.Array) -> list:
        sets = shingle_sets(column, shingle_words)
        tokens = np.zeros((len(sets), SKETCH_TOKENS), np.int32)
        for row, shingles in enumerate(sets):
            if len(shingles):
                tokens[row] = minhash_signature(shingles, multipliers)
        sketches = np.packbits(np.hstack([tokens & 1, tokens & 2]), axis=1)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return [
            list(map(len, sets)),
            digests,
            list(tokens[:, :width]),
            list(map(bytes, sketches)),
        ]

    loaded = texts.withColumn(
        "load", greatest(length("text"), lit(chosen_path.MIN_LOAD))
    )
    ddl = "size int, digest binary, tokens array<int>, sketch binary"
    return annotate(loaded, ddl, describe, source=col("text")).drop("text")


def _assign_tiles(places: DataFrame, sets: DataFrame) -> DataFrame:
    """A row per set and tile, with the ``earlier`` buckets of the set.

    A bucket has a tile for every two parts that meet. ``side`` is -1 or 1 there, and 0 where a part meets itself.
    """
    buckets = places.groupBy(*ROW_KEY).agg(
        collect_list(struct("path", "own", "meets")).alias("buckets")
    )
    members = buckets.join(sets, ROW_KEY).select("*", inline("buckets"))
    members = members.withColumn("other", explode(sequence(lit(0), col("meets") - 1)))
    own = col("own")
    return members.select(
        xxhash64("path", least(own, "other"), greatest(own, "other")).alias("tile"),
        signum(own - col("other")).cast("byte").alias("side"),
        F.filter("buckets.path", lambda path: path < col("path")).alias("earlier"),
        *ROW_KEY,
        "n",
        "size",
        "sketch",
        "core",
    )


def _screen(tiles: DataFrame, threshold: float, max_differences: int) -> DataFrame:
    """The members of tiles that may have a link there, with their ``place`` and a bitmap of ``partners`` by place."""

    def screen(members: pa.RecordBatch, bounds: np.ndarray) -> Iterator[list]:
        sides = members["side"].to_numpy()
        sizes = members["size"].to_numpy()
        sketches = np.frombuffer(
            b"".join(members["sketch"].to_pylist()), np.uint64
        ).reshape(len(members), 2, -1)
        earlier = members["earlier"].to_numpy(zero_copy_only=False)
        cores = members["core"].fill_null(0).to_numpy()
        is_outside = np.asarray(members["core"].is_null())
        rows, places, bitmaps = [], [], []
        for first, last in pairwise(bounds.tolist()):
            tile = slice(first, last)
            left, right = _candidate_pairs(
                sides[tile], sizes[tile], sketches[tile], threshold, max_differences
            )
            is_open = (
                is_outside[tile][left]
                | is_outside[tile][right]
                | (cores[tile][left] != cores[tile][right])
            )
            left, right = left[is_open], right[is_open]
            is_owned = intersection_sizes(earlier[tile], left, right) == 0
            if is_owned.any():
                partners = np.zeros((last - first,) * 2, bool)
                partners[left[is_owned], right[is_owned]] = True
                needed = np.flatnonzero(partners.any(axis=0) | partners.any(axis=1))
                rows.extend(first + needed)
                places.extend(range(len(needed)))
                bitmaps.extend(
                    map(bytes, np.packbits(partners[needed][:, needed], axis=1))
                )
        yield [
            *members.select(["tile", *ROW_KEY, "n"])
            .take(np.array(rows, np.int64))
            .columns,
            places,
            bitmaps,
        ]

    ddl = "tile long, row_id long, row_hash long, n long, place int, partners binary"
    return map_groups(tiles, "tile", screen, ddl)


def _candidate_pairs(
    sides: np.ndarray,
    sizes: np.ndarray,
    sketches: np.ndarray,
    threshold: float,
    max_differences: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a tile that neither their sketches nor their sizes rule out."""
    left, right = np.flatnonzero(sides <= 0), np.flatnonzero(sides >= 0)
    differences = sum(
        np.bitwise_count(
            (low[left, None] ^ low[right]) | (high[left, None] ^ high[right])
        )
        for low, high in sketches.T
    )
    rows, columns = np.nonzero(differences <= max_differences)
    left, right = left[rows], right[columns]
    ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
        sizes[left], sizes[right]
    )
    possible = ((left < right) | (sides[0] != 0)) & (ratio >= threshold)
    return left[possible], right[possible]


def _verify(
    candidates: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Per tile and linked set: the rows it is linked to there, and as ``root`` the least key it is connected to."""

    def verify(members: pa.RecordBatch, bounds: np.ndarray) -> Iterator[list]:
        order = np.lexsort((members["place"].to_numpy(), members["tile"].to_numpy()))
        keys = members.select(ROW_KEY).take(order)
        by_key = np.lexsort([column.to_numpy() for column in reversed(keys.columns)])
        copies = members["n"].to_numpy()[order]
        bitmaps = members["partners"].take(order).to_pylist()
        n_links = np.zeros(len(order), np.int64)
        roots = np.argsort(by_key)
        for first, last in pairwise(bounds.tolist()):
            tile, count = slice(first, last), last - first
            packed = np.frombuffer(b"".join(bitmaps[tile]), np.uint8).reshape(count, -1)
            left, right = np.nonzero(np.unpackbits(packed, axis=1))
            sets = shingle_sets(members["text"].take(order[tile]), shingle_words)
            sizes = np.array(list(map(len, sets)))
            shared = intersection_sizes(sets, left, right)
            is_link = shared / (sizes[left] + sizes[right] - shared) >= threshold
            ends = np.append(left[is_link], right[is_link]), np.append(
                right[is_link], left[is_link]
            )
            np.add.at(n_links[tile], ends[0], copies[tile][ends[1]])
            roots[tile] = _propagate_min_labels(roots[tile], *ends)
        linked = n_links > 0
        yield [
            *keys.filter(linked).columns,
            n_links[linked],
            keys.take(by_key[roots[linked]]).to_struct_array(),
        ]

    # Stored bitmaps look far smaller than they are, so they must not be broadcast. The distinct step, which uses the
    # join's partitioning, undoes the effect of repeated rows.
    members = candidates.hint("merge").join(texts.drop("doc_id"), ROW_KEY).distinct()
    ddl = "row_id long, row_hash long, n_links long, root struct<row_id: long, row_hash: long>"
    return map_groups(members, "tile", verify, ddl)


def _propagate_min_labels(
    labels: np.ndarray, nodes: np.ndarray, neighbors: np.ndarray
) -> np.ndarray:
    while True:
        lowered = labels.copy()
        np.minimum.at(lowered, nodes, labels[neighbors])
        if np.array_equal(lowered, labels):
            return labels
        labels = lowered
