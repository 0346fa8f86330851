"""Hard negatives: for an anchor and one of its nearest rows of the same label, near rows of other labels.

Every anchor is compared with all rows, in cells of a group of anchors and a share
of the rows. The anchors of a cell are linked to a spanning tree by their nearest
neighbours. Scores are inner products, so what is known about an anchor bounds
the scores of the next one in the tree: they differ by at most the length of the edge times
the length of the row's vector. Only rows whose bounds overlap the scores that are asked for are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import stored
from farebox.llm.vectors import matrix, usual_length, whole_numbers

POSITIVES = 5
NEGATIVES = 3
WINDOW = (50, 95)       # percent of the positive's score
GROUP_ANCHORS = 2_048   # in one cell, on average
SHARE_ROWS = 8_192

Scored = tuple[np.ndarray, np.ndarray]  # numbers of rows and their scores


def spanning_tree(vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """The vectors of a least spanning tree from the first one on: (vector, its parent or -1, distance to it).

    Each comes right after its parent's other branches end, so only the parents above it are still needed.
    """
    squares = np.square(vectors, dtype=float).sum(axis=1)
    nearest, parent = np.full(len(vectors), np.inf), np.full(len(vectors), -1)
    open_, new = np.ones(len(vectors), bool), 0
    children: list[list[int]] = [[] for _ in vectors]
    for _ in range(len(vectors) - 1):
        open_[new] = False
        away = squares + squares[new] - 2.0 * (vectors @ vectors[new])
        closer = open_ & (away < nearest)
        nearest[closer], parent[closer] = away[closer], new
        new = int(np.argmin(np.where(open_, nearest, np.inf)))
        children[parent[new]].append(new)
    waiting = [0] if len(vectors) else []
    while waiting:
        node = waiting.pop()
        above = parent[node]
        yield node, int(above), float(np.linalg.norm((vectors[node] - vectors[above]).astype(float))) if node else 0.0
        waiting += children[node]


class Scores:
    """Scores of the anchors of a tree with the same rows, each as exact as was asked for."""

    def __init__(self, anchors: np.ndarray, rows: np.ndarray):
        self.anchors, self.rows = anchors, rows
        self.lengths = np.linalg.norm(rows.astype(float), axis=1) * (1 + 1e-9)
        self.above: list[tuple[int, np.ndarray, np.ndarray]] = []  # the current branch: anchor, scores, possible error

    def enter(self, anchor: int, parent: int, distance: float) -> None:
        """Moves to an anchor and bounds its scores by those of its parent."""
        while self.above and self.above[-1][0] != parent:
            self.above.pop()
        if self.above:
            _, near, error = self.above[-1]
            self.above.append((anchor, near.copy(), error + distance * self.lengths))
        else:
            self.above.append((anchor, self.rows @ self.anchors[anchor], np.zeros(len(self.rows))))

    def between(self, low: float, high: float) -> Scored:
        """All rows that score from ``low`` to ``high`` with the current anchor."""
        anchor, scores, error = self.above[-1]
        possible = np.flatnonzero((scores + error >= low) & (scores - error <= high))
        inexact = possible[error[possible] > 0]
        if len(inexact) > len(self.rows) / 4:  # all of them then cost less than picking these
            inexact = slice(None)
        scores[inexact] = self.rows[inexact] @ self.anchors[anchor]
        error[inexact] = 0
        found = possible[(scores[possible] >= low) & (scores[possible] <= high)]
        return found, scores[found]

    def likely_best(self, n: int) -> float:
        """A score that ``n`` rows reach, found from those that are likely the best."""
        anchor, scores, _ = self.above[-1]
        if len(scores) <= n:
            return -np.inf
        likely = np.argpartition(-scores, n)[:n]
        return (self.rows[likely] @ self.anchors[anchor]).min()


def best(found: Scored, n: int) -> Scored:
    """The first ``n`` by falling score; of equal scores the rows with the smaller numbers."""
    rows, scores = found
    if len(rows) > n:
        least = -np.partition(-scores, n - 1)[n - 1]
        rows, scores = (a[scores >= least] for a in found)
    order = np.lexsort((rows, -scores))[:n]
    return rows[order], scores[order]


def exact_numbers(x: np.ndarray) -> np.ndarray:
    """``x`` in the type whose inner products are exact and fastest."""
    largest = float(np.abs(x).max(initial=0))
    return x.astype(float) if largest * largest * x.shape[1] < 2.0 ** 53 else x


def by_label(anchors: pa.Table, rows: pa.Table, same: bool, length: int) -> Iterator[tuple[int, Scores, np.ndarray]]:
    """For each anchor its place in ``anchors``, its scores with the rows of the same label or of others, and their ids.

    Each label has a tree of its own, so all its anchors ask for the same rows.
    """
    a, x = exact_numbers(matrix(anchors["x"].combine_chunks(), length)), exact_numbers(matrix(rows["x"].combine_chunks(), length))
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    order = np.argsort(ids)
    x, ids, labels = x[order], ids[order], labels[order]
    anchor_labels = anchors["label"].to_numpy()
    for label in np.unique(anchor_labels):
        places = np.flatnonzero(anchor_labels == label)
        chosen = (labels == label) == same
        scores, chosen_ids = Scores(a[places], x[chosen]), ids[chosen]
        for anchor, parent, distance in spanning_tree(a[places]):
            scores.enter(anchor, parent, distance)
            yield int(places[anchor]), scores, chosen_ids


def table(columns: list[list[np.ndarray]], names: list[str]) -> pa.Table:
    """One column from each list of parts."""
    return pa.table([pa.array(np.concatenate(parts).astype(np.int64) if parts else [], pa.int64())
                     for parts in columns], names)


class Cells:
    """All pairs of a group of anchors and a share of the rows; each is worked through by one task."""

    def __init__(self, rows: DataFrame, anchors: DataFrame, length: int):
        self.length = length
        self.shares = rows.count() // SHARE_ROWS + 1
        groups = anchors.count() // GROUP_ANCHORS + 1
        # Anchors of one label whose first components have equal signs are likely near each other.
        signs = F.aggregate(F.slice("x", 1, 16), F.lit(0), lambda code, c: code * 2 + (c >= 0).cast("int"))
        key = F.hash("label").cast("double") * 65_536 + signs + F.shiftrightunsigned(F.xxhash64("vec_id"), 40) / 2.0 ** 24
        grouped = anchors.withColumns({"key": key, "group": F.lit(0)})
        if groups > 1:
            bounds = grouped.agg(F.percentile_approx("key", [i / groups for i in range(1, groups)], 100 * groups)).first()[0]
            splits = [-float("inf"), *sorted(set(bounds)), float("inf")]
            groups = len(splits) - 1
            grouped = Bucketizer(splits=splits, inputCol="key", outputCol="group").transform(grouped.drop("group"))
        self.groups = stored(grouped.withColumn("group", F.col("group").cast("int")).drop("key"), "anchors")
        self.rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
                                F.pmod(F.xxhash64("vec_id"), F.lit(self.shares)).cast("int").alias("share"))

    def compare(self, anchors: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """The rows of ``work`` over all cells, for ``anchors`` that carry their ``group``."""
        dealt = anchors.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(self.shares - 1))))
        cell = ["group", "share"]
        return dealt.groupBy(*cell).cogroup(self.rows.groupBy(*cell)).applyInArrow(work, schema)


def first_of(found: DataFrame, keys: list[str], number: str, n: int) -> DataFrame:
    """The first ``n`` rows of each key by falling ``score``, then by rising ``number``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), number)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_negatives(rows: DataFrame, anchors: DataFrame, length: int, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """For each anchor its nearest rows of the same label, and for each of them the first rows of other labels in its window.

    ``rows`` and ``anchors`` have ``vec_id``, ``label`` and ``x``, vectors of ``length`` whole numbers; a ``vec_id`` stands
    once in each. A row never is its own positive. The window is a share of the positive's score in percent, from
    and to. Fewer rows are returned where there are fewer; a pair without negatives has none.
    """
    cells = Cells(rows, anchors, length)
    low, high = window

    def nearest(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        anchor_ids = anchors["vec_id"].to_numpy()
        for place, scores, ids in by_label(anchors, rows, True, length):
            found, score = scores.between(scores.likely_best(positives + 1), np.inf)
            other = ids[found] != anchor_ids[place]
            found, score = best((found[other], score[other]), positives)
            for part, column in zip((np.full(len(found), anchor_ids[place]), ids[found], score), out, strict=True):
                column.append(part)
        return table(out, ["anchor_id", "positive_id", "score"])

    found = cells.compare(cells.groups, nearest, "anchor_id long, positive_id long, score long")
    chosen = first_of(found, ["anchor_id"], "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    paired = stored(cells.groups.join(chosen, "vec_id"), "positives")

    def in_window(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], [], [], []]
        anchor_ids, pairs = anchors["vec_id"].to_numpy(), anchors["positives"].to_pylist()
        for place, scores, ids in by_label(anchors, rows, False, length):
            limits = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in pairs[place]]
            rows_found, score = scores.between(min(a for a, _ in limits), max(b for _, b in limits))
            for positive, (least, most) in zip(pairs[place], limits, strict=True):
                fits = (score >= least) & (score <= most)
                chosen, value = best((rows_found[fits], score[fits]), negatives)
                same = (np.full(len(chosen), n) for n in (anchor_ids[place], positive["positive_id"], positive["score"]))
                for part, column in zip((*same, ids[chosen], value), out, strict=True):
                    column.append(part)
        return table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "score"])

    found = cells.compare(paired, in_window, "anchor_id long, positive_id long, positive_score long, negative_id long, score long")
    return first_of(found, ["anchor_id", "positive_id"], "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(embeddings: DataFrame, anchor: Column) -> DataFrame:
    """Hard negatives of the embeddings for which ``anchor`` holds, mined from ``vec_id``, ``label`` and ``embedding``.

    Rows without an id or a label, and vectors that are null, hold null or non-finite components or have another
    length than most, take no part. Of rows with the same ``vec_id`` the one with the smallest label and vector does.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                             whole_numbers(F.col("embedding")).alias("x")).dropna()
    length = usual_length(rows)
    single = rows.where(F.size("x") == length).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row"))
    rows = stored(single.select("vec_id", "row.*"), "vectors")
    return mine_negatives(rows, rows.where(anchor), length)
