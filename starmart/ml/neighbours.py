"""Exact nearest-neighbour search and classification as a chain of equi-joins.

The training points are sorted to preserve locality and split into leaves of equal size. Each leaf
gets a bounding box, and boxes are grouped into parent boxes, level by level, as in a packed R-tree
(Kamel and Faloutsos, 1993). Every level is an ordinary table.

A search first joins each query to its home leaf, the one whose sort key range contains it; the
k-th nearest point there gives the initial radius. It then traverses the tree again, pruning boxes
outside the radius and tightening the radius whenever a whole box lies inside it. Every join has a
bounded fan-out, and the number of levels is logarithmic in the data size. Duplicate queries share
one search, and frequently visited boxes are spread over several tasks to mitigate skew.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.ml import geometry
from starmart.ml.features import (
    INPUT_COLUMNS,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    FeatureSpace,
)
from starmart.ml.geometry import COORDINATE_COLUMNS, SORT_KEY
from starmart.operators.lookups import Lookups, fits_broadcast
from starmart.operators.numbering import with_position
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.shaping import named, struct_array, top_k_per_group
from starmart.runtime import concurrently, materialize, scratch_folder, get_parallelism
from starmart.sources.files import Folder

NUM_NEIGHBOURS = 5
LEAF_SIZE = 32
FAN_OUT = 64
# An exact search rounds distances to this many decimals and breaks ties by lowest row_id.
DISTANCE_DECIMALS = 9
# An approximate search is exact for this fraction of the rows and halves the radius for the rest.
EXACT_FRACTION = 0.92
REDUCED_RADIUS_FACTOR = 0.5
# A search expands each row into hundreds of pairs, so it needs more tasks than its input suggests.
TASKS_PER_PARTITION = 2
INDEX_FILE = "index.json"

Search = Callable[[DataFrame], DataFrame]

_POINT_COLUMNS = ("query", *(f"q_{name}" for name in COORDINATE_COLUMNS))
_QUERY_COLUMNS = (*_POINT_COLUMNS, "home", "radius", "reach")


@dataclass(frozen=True)
class NeighbourIndex:
    """An R-tree of labelled ``points``, with bounding box ``levels`` ordered from the leaves up."""

    space: FeatureSpace
    points: DataFrame
    levels: tuple[DataFrame, ...]
    k: int
    top_boxes: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        space: FeatureSpace,
        k: int = NUM_NEIGHBOURS,
        leaf_size: int = LEAF_SIZE,
        fan_out: int = FAN_OUT,
    ) -> Self:
        """Build an index for finding ``k`` neighbours, with ``k`` capped at the row count."""
        # Duplicate points always tie, so only their k lowest ids can ever be among the k nearest.
        eligible = top_k_per_group(train_df, [F.col("row_id")], k, per=INPUT_COLUMNS)
        encoded = geometry.as_points(eligible, space, "row_id", LABEL_COLUMN)
        sort_columns = [*SORT_KEY, *NUMERIC_COLUMNS, "row_id"]
        points = with_position(
            encoded.withColumns(geometry.sort_key()), sort_columns, start=0
        )

        n_points = points.count()
        leaf_size = max(leaf_size, k)
        sizes = _level_sizes(max(1, n_points // leaf_size), fan_out)
        # The last leaf takes the remainder, so that every box contains at least k points.
        leaf = F.least(_integer_divide("position", leaf_size), F.lit(sizes[0] - 1))
        points = materialize(points.withColumn("leaf", leaf))
        boxes = _build_bounding_boxes(points, len(sizes), leaf_size, fan_out)
        levels = _materialize_levels(boxes, len(sizes)) if n_points else (boxes,)
        return cls(
            space,
            points.drop("position", *SORT_KEY),
            levels,
            min(k, n_points),
            sizes[-1],
        )

    def nearest(self, df: DataFrame, exact_share: float = 1.0) -> DataFrame:
        """Return each row's neighbours as (query, position, row_id, is_profit, distance).

        ``query`` is the first column of ``df``, which must be unique. The result is exact for at
        least ``exact_share`` of the rows. A few outliers cause most of the work, so the largest
        search radii are scaled by ``REDUCED_RADIUS_FACTOR``. Distances returned for those rows may
        be up to ``1 / REDUCED_RADIUS_FACTOR`` times those of the true neighbours.
        """
        inputs = df.select(F.col(df.columns[0]).alias("key"), *INPUT_COLUMNS)
        results = _join_search_results(
            inputs, partial(self._search, exact_share=exact_share)
        )
        return results.drop(*INPUT_COLUMNS).withColumnRenamed("key", "query")

    def vote(self, df: DataFrame) -> DataFrame:
        """Return the majority-vote ``prediction`` and neighbour statistics per key of ``df``."""
        return _join_search_results(
            df.select(df.columns[0], *INPUT_COLUMNS), self._votes
        ).drop(*INPUT_COLUMNS)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability``, the fraction of profitable neighbours."""
        probability = F.try_divide("profit_votes", F.lit(self.k)).alias("probability")
        return _join_search_results(df, self._votes).select(
            *df.columns, "prediction", probability
        )

    def candidates(self, queries: DataFrame, exact_share: float = 1.0) -> DataFrame:
        """Return candidate points and their distances for the output of ``distinct_queries``."""
        seeded = self._seed(queries)
        radius_factor = F.lit(1.0)
        if exact_share < 1:
            seeded = materialize(seeded)
            (max_exact_radius,) = exact_quantiles(seeded, ["radius"], [exact_share])[
                "radius"
            ]
            # A query shared by several rows always keeps its full radius.
            is_outlier = (F.col("radius") > max_exact_radius) & (F.col("n_rows") == 1)
            seeded = _repartition_queries(seeded)
            radius_factor = F.when(is_outlier, REDUCED_RADIUS_FACTOR).otherwise(
                radius_factor
            )
        return self._measure(
            self._leaves_in_reach(seeded.withColumn("reach", radius_factor))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.space.save(folder)
        tables = {"points": self.points} | {
            f"boxes-{n}": df for n, df in enumerate(self.levels)
        }
        writes = (
            partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
        )
        concurrently(spark, writes)
        metadata = {
            "k": self.k,
            "top_boxes": self.top_boxes,
            "levels": len(self.levels),
        }
        Folder(spark, folder).create_text(INDEX_FILE, json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        metadata = json.loads(Folder(spark, folder).read_text(INDEX_FILE))
        levels = (
            spark.read.parquet(f"{folder}/boxes-{n}")
            for n in range(metadata.pop("levels"))
        )
        points = spark.read.parquet(f"{folder}/points")
        return cls(FeatureSpace.load(spark, folder), points, tuple(levels), **metadata)

    def _search(self, queries: DataFrame, exact_share: float = 1.0) -> DataFrame:
        distance = F.col("distance")
        sort_distance = (
            F.round(distance, DISTANCE_DECIMALS) if exact_share == 1 else distance
        )
        in_radius = self.candidates(queries, exact_share).filter(
            _is_within_radius(distance, F.col("radius"))
        )
        top_k = top_k_per_group(
            in_radius, [sort_distance, F.col("row_id")], self.k, per=["query"]
        )
        return top_k.select("query", "position", "row_id", LABEL_COLUMN, "distance")

    def _votes(self, queries: DataFrame) -> DataFrame:
        neighbours = self._search(queries)
        if self.k == 0:
            neighbours = neighbours.unionByName(
                queries.select("query"), allowMissingColumns=True
            )
        profit_votes = F.count_if(F.col(LABEL_COLUMN) == 1).cast("int")
        return neighbours.groupBy("query").agg(
            (profit_votes * 2 > self.k).cast("int").alias("prediction"),
            profit_votes.alias("profit_votes"),
            F.min_by("row_id", "position").alias("nearest_row_id"),
            F.max_by("distance", "position").alias("last_distance"),
        )

    def _seed(self, df: DataFrame) -> DataFrame:
        """Convert queries to points with a ``home`` leaf and a ``radius`` containing k points."""
        queries = (
            _repartition_queries(geometry.as_points(df, self.space, "query", "n_rows"))
            .withColumns(geometry.sort_key())
            .withColumnsRenamed(
                {name: f"q_{name}" for name in COORDINATE_COLUMNS + SORT_KEY}
            )
        )
        query_columns = queries.columns
        in_range = (
            F.col("is_first") | _sorts_at_or_after("start")
        ) & ~_sorts_at_or_after("next")
        for level in reversed(range(len(self.levels))):
            queries = (
                self._open(queries, level)
                .filter(in_range)
                .select(*query_columns, "box")
            )
        nearest = top_k_per_group(
            self._measure(queries), [F.col("distance")], self.k, per=["query"]
        )
        seed_columns = {"home": F.col("leaf"), "radius": F.col("distance")}
        return nearest.filter(F.col("position") == self.k).select(
            *_POINT_COLUMNS, "n_rows", *named(seed_columns)
        )

    def _leaves_in_reach(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and leaf that may contain one of its neighbours."""
        min_distance = F.col("least")
        max_distance = F.col("most")
        radius = F.col("radius")
        # Adding a nondeterministic zero stops Spark from inlining the bound into the filter, which
        # would make a generated method too large for the JVM to compile.
        min_distance_expr = (
            geometry.min_box_distance() + F.spark_partition_id() * 0
        ).alias("least")
        bounds = {
            "most": geometry.max_box_distance(),
            "has_home": F.col("home").between(F.col("lo_leaf"), F.col("hi_leaf")),
        }
        tightened_radius = F.least(
            radius, F.min(max_distance).over(Window.partitionBy("query"))
        )
        # Keep the box that determined the radius, so that k points within it are always found.
        is_candidate = (
            _is_within_radius(min_distance, radius * F.col("reach"))
            | (max_distance <= radius)
            | F.col("has_home")
        )
        for level in reversed(range(len(self.levels))):
            queries = (
                self._open(queries, level)
                .select("*", min_distance_expr)
                .filter(_is_within_radius(min_distance, radius))
                .select(*_QUERY_COLUMNS, "box", min_distance, *named(bounds))
                .withColumn("radius", tightened_radius)
                .filter(is_candidate)
                .select(*_QUERY_COLUMNS, "box")
            )
        return queries

    def _open(self, queries: DataFrame, level: int) -> DataFrame:
        """Expand each row to its child boxes at ``level``, or to all boxes at the top level."""
        if level < len(self.levels) - 1:
            return _join_boxes(queries, self.levels[level], "parent")
        # The top level has no more boxes than the fan-out.
        top_box_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(self.top_boxes - 1))
        )
        return queries.withColumn("box", top_box_ids).join(
            F.broadcast(self.levels[level]), "box"
        )

    def _measure(self, leaves: DataFrame) -> DataFrame:
        return _join_boxes(leaves, self.points, "leaf").withColumn(
            "distance", geometry.distance()
        )


def distinct_queries(df: DataFrame) -> DataFrame:
    """Deduplicate the model inputs, adding a ``query`` id and the row count ``n_rows``."""
    counts = df.groupBy(*INPUT_COLUMNS).agg(F.count("*").alias("n_rows"))
    return materialize(counts.withColumn("query", F.monotonically_increasing_id()))


def _join_search_results(df: DataFrame, search: Search) -> DataFrame:
    """Run ``search`` on the distinct inputs and join the results back to ``df``."""
    queries = distinct_queries(df)
    results = materialize(
        search(queries).join(queries, "query").drop("query", "n_rows")
    )
    return Lookups(df, df.columns[0]).join(df, results, *INPUT_COLUMNS)


def _join_boxes(queries: DataFrame, children: DataFrame, join_key: str) -> DataFrame:
    """Join each row to the children of its ``box``, materializing first if rows will be counted."""
    keyed_queries = queries.withColumnRenamed("box", join_key)
    if not fits_broadcast(children):
        keyed_queries = materialize(keyed_queries)
    return Lookups(keyed_queries, "query").join(keyed_queries, children, join_key)


def _repartition_queries(queries: DataFrame) -> DataFrame:
    return queries.repartition(
        TASKS_PER_PARTITION * get_parallelism(queries.sparkSession), "query"
    )


def _level_sizes(n_leaves: int, fan_out: int) -> list[int]:
    sizes = [n_leaves]
    while sizes[-1] > fan_out:
        sizes.append(math.ceil(sizes[-1] / fan_out))
    return sizes


def _materialize_levels(boxes: DataFrame, n_levels: int) -> tuple[DataFrame, ...]:
    """Materialize each level separately, so Spark can tell which are small enough to broadcast."""
    folder = f"{scratch_folder(boxes.sparkSession, 'neighbours')}/boxes"
    boxes.write.partitionBy("level").parquet(folder)
    reader = boxes.sparkSession.read.schema(boxes.drop("level").schema)
    return tuple(reader.parquet(f"{folder}/level={level}") for level in range(n_levels))


def _build_bounding_boxes(
    points: DataFrame, n_levels: int, leaf_size: int, fan_out: int
) -> DataFrame:
    """Build the boxes of all levels, each with its own and its next sibling's first sort key."""
    memberships = struct_array(
        {
            "level": level,
            "box": _integer_divide("leaf", fan_out**level),
            "span": F.lit(leaf_size * fan_out**level).cast("long"),
        }
        for level in range(n_levels)
    )
    is_box_start = F.col("position") == F.col("box") * F.col("span")
    start_keys = {
        f"start_{name}": F.max(F.when(is_box_start, F.col(name))) for name in SORT_KEY
    }
    sibling_window = Window.partitionBy("level", "parent").orderBy("box")
    return (
        points.select("*", F.inline(memberships))
        .groupBy("level", "box")
        .agg(
            *geometry.bounding_box_aggregates(*COORDINATE_COLUMNS, "leaf"),
            *named(start_keys),
        )
        .withColumns(
            {
                "parent": _integer_divide("box", fan_out),
                "is_first": F.col("box") % fan_out == 0,
            }
        )
        .withColumns(
            {
                f"next_{name}": F.lead(f"start_{name}").over(sibling_window)
                for name in SORT_KEY
            }
        )
    )


def _sorts_at_or_after(boundary: str) -> Column:
    """Check if the query sorts at or after a box's ``boundary`` key; false if that key is null."""
    is_at_or_after = F.lit(True)
    for name in reversed(SORT_KEY):
        query_key = F.col(f"q_{name}")
        box_key = F.col(f"{boundary}_{name}")
        is_at_or_after = (query_key > box_key) | (
            (query_key == box_key) & is_at_or_after
        )
    return F.coalesce(is_at_or_after, F.lit(False))


def _is_within_radius(distance: Column, radius: Column) -> Column:
    """Check ``distance <= radius``, with tolerance for rounding ties and floating-point error."""
    return distance <= radius * (1 + 1e-12) + 2 * 10**-DISTANCE_DECIMALS


def _integer_divide(column: str, divisor: int) -> Column:
    return F.call_function("div", F.col(column), F.lit(divisor))
