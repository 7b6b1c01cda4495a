"""How document filters interact: what each one removes, and what others would have removed anyway, in every order.

Spark reduces the documents of a part to counts per set of failed filters, at most two to the number of filters. Those
counts make a small decision diagram with one level per filter. Swapping two neighbouring levels gives the next order,
and the path on which all filters pass gives its steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FailureDiagram:
    """Counts of documents by failed filters, as a shared decision diagram.

    Level i tests filter `order[i]`; its nodes are pairs (next node if the filter passes, next node if it fails). Equal
    subgraphs are one node. `weights[i]` holds the summed counts below each node of level i.
    """

    def __init__(self, filters: str, counts: dict[int, tuple[int, ...]], width: int):
        """`counts` maps a mask, whose bit i says that filters[i] fails, to `width` counts."""
        self.order = list(filters)
        ends: dict[tuple, int] = {}
        below = [ends.setdefault(tuple(counts.get(mask, (0,) * width)), len(ends)) for mask in range(2 ** len(filters))]
        self.levels: list[list[tuple[int, int]]] = []
        self.weights = [np.array(list(ends), dtype=np.int64)]
        while len(below) > 1:  # the last filter is the highest bit, so its two halves lie side by side
            half = len(below) // 2
            nodes: dict[tuple, int] = {}
            below = [nodes.setdefault(pair, len(nodes)) for pair in zip(below[:half], below[half:], strict=True)]
            self.levels.insert(0, list(nodes))
            self.weights.insert(0, self._sums(self.levels[0], self.weights[0]))

    @staticmethod
    def _sums(nodes: list[tuple[int, int]], below: np.ndarray) -> np.ndarray:
        return below[np.array(nodes)].sum(axis=1)

    def swap(self, i: int) -> None:
        """Exchange the filters of levels i and i + 1. No other level changes."""
        lower, nodes = self.levels[i + 1], {}

        def node(passes: int, fails: int) -> int:
            return nodes.setdefault((passes, fails), len(nodes))

        self.levels[i] = [(node(lower[p][0], lower[f][0]), node(lower[p][1], lower[f][1])) for p, f in self.levels[i]]
        self.levels[i + 1] = list(nodes)
        self.weights[i + 1] = self._sums(self.levels[i + 1], self.weights[i + 2])
        self.order[i], self.order[i + 1] = self.order[i + 1], self.order[i]

    def steps(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Filter, kept counts and removed counts of each step in the current order."""
        at = 0
        for name, nodes, below in zip(self.order, self.levels, self.weights[1:], strict=True):
            passes, fails = nodes[at]
            yield name, below[passes], below[fails]
            at = passes


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions i at which to swap items i and i + 1 so that n items take every order once."""
    if n < 2:
        return
    yield from range(n - 2, -1, -1)
    at_front = True
    for i in neighbour_swaps(n - 1):  # the last item runs from end to end between two orders of the others
        yield i + at_front
        yield from range(n - 1) if at_front else range(n - 2, -1, -1)
        at_front = not at_front


def _steps_in_every_order(filters: str, counts: dict[int, tuple[int, ...]], marks: list[str]) -> pd.DataFrame:
    diagram = FailureDiagram(filters, counts, 1 + len(marks))
    fails = {name: sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i, name in enumerate(filters)}
    alone = {name: counts.get(1 << i, (0,))[0] for i, name in enumerate(filters)}
    rows = []

    def add() -> None:
        order = "".join(diagram.order)
        rows.extend((order, k, name, int(kept[0]), int(gone[0]), fails[name] - int(gone[0]), alone[name], *map(int, gone[1:]))
                    for k, (name, kept, gone) in enumerate(diagram.steps(), 1))

    add()
    for i in neighbour_swaps(len(filters)):
        diagram.swap(i)
        add()
    out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", *(f"{m}_lost" for m in marks)])
    return out.assign(shapley=out.groupby("filter")["removed"].transform("sum"))


def count_failures(flagged: DataFrame, part: str, filters: dict[str, str], marks: list[str], key: str, doc_id: str, repeats: str) -> DataFrame:
    """Counts of documents by part, mask of failed filters and marks, where one filter drops repeated documents.

    `filters` maps one-letter names to boolean columns, in the order of the mask's bits. The filter `repeats`, which has no
    column, is failed by each row whose `key` also stands in a row with a smaller `doc_id`; rows without one come last.
    Rows with the same key must fail the same other filters. Copies are counted before they meet, so that a text
    which a third of all documents share is a few rows by then.
    """
    mask = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << i) for i, (name, c) in enumerate(filters.items()) if name != repeats), F.lit(0))
    rows = flagged.select(F.col(part).alias("part"), F.col(key).alias("key"), F.col(doc_id).alias("id"), mask.alias("mask"),
                          *[F.coalesce(F.col(m), F.lit(False)).alias(f"mark_{m}") for m in marks])
    cell = ["part", "mask", *(f"mark_{m}" for m in marks)]
    ids = rows.groupBy("id", "key", *cell).agg(F.count("*").alias("n"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "n")
    cells = ids.groupBy("key", *cell).agg(F.sum("n").alias("n"), F.min(place).alias("first"))
    firsts = cells.groupBy("key").agg(F.min(F.struct("first.last", "first.id")).alias("of_all"))
    passing = F.when(F.struct("first.last", "first.id").eqNullSafe(F.col("of_all")), F.when(F.col("first.last"), F.col("n")).otherwise(F.col("first.n"))).otherwise(0)
    bit = 1 << list(filters).index(repeats)
    split = F.explode(F.array(F.struct(passing.alias("n"), F.col("mask").alias("mask")), F.struct((F.col("n") - passing).alias("n"), (F.col("mask") + bit).alias("mask"))))
    return (cells.join(firsts, "key").select("part", *cell[2:], split.alias("c")).select("part", *cell[2:], "c.mask", "c.n")
            .where("n > 0").groupBy(cell).agg(F.sum("n").alias("n")))


def every_order(counted: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """Steps of every order of the filters in every part, from counts by part, mask and marks.

    Returns part, filter_order, step, filter, kept and removed (documents after and at this step), redundant (those that
    fail the filter but were removed before), unique_fails (those that fail no other filter), <mark>_lost (removed here
    and marked) and shapley (removed by the filter, summed over all orders). A part has at most a few counts per mask.
    """
    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        counts: dict[int, tuple[int, ...]] = {}
        for row in rows.to_dict("records"):
            own = (row["n"], *(row["n"] if row[f"mark_{m}"] else 0 for m in marks))
            counts[row["mask"]] = tuple(a + b for a, b in zip(own, counts.get(row["mask"], (0,) * len(own)), strict=True))
        return _steps_in_every_order(filters, counts, marks).assign(part=rows["part"].iloc[0])[columns]

    lost = [f"{m}_lost" for m in marks]
    columns = ["part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    types = dict.fromkeys(columns, "bigint") | {"part": "string", "filter_order": "string", "filter": "string", "step": "int"}
    return counted.groupBy("part").applyInPandas(steps, ", ".join(f"{c} {types[c]}" for c in columns))
