"""Assign each order the smallest carton that fits its items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_ordered
from seqlytics.operators.joins import select_best_option
from seqlytics.sources.files import read_csv
from seqlytics.sources.outputs import Outputs

CARTONS_SCHEMA = (
    "carton_id int, box_number string, length bigint, width bigint, height bigint"
)
ITEMS_SCHEMA = "item_id bigint, length bigint, width bigint, height bigint"
LINES_SCHEMA = "order_id bigint, line_no int, item_id bigint, quantity bigint"

UNFITTED = "UNFITTED"


def _sorted_dimensions() -> Column:
    return F.sort_array(F.array("length", "width", "height"))


def _replace_shortest_dimension(dimensions: Column, new_dimension: Column) -> Column:
    return F.sort_array(F.array(new_dimension, dimensions[1], dimensions[2]))


def compute_stack_dimensions(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the dimensions of each order's stacked items as ``sides``, in ascending order.

    Each line's items are stacked along their shortest side to form a block. Blocks are processed in ascending order
    of longest side, and each adds its shortest side to the stack's shortest, which keeps the stack close to a cube.
    ``sides`` is null if the order has no line with a known item and a positive quantity.
    """
    block = F.when(
        (F.col("quantity") > 0) & F.isnotnull("item"),
        _replace_shortest_dimension(
            F.col("item"), F.col("item")[0] * F.col("quantity")
        ),
    )
    item_dimensions = items.select("item_id", _sorted_dimensions().alias("item"))
    blocks = lines.join(item_dimensions, "item_id", "left").withColumn("block", block)
    orders = blocks.groupBy("order_id").agg(
        F.array_compact(collect_ordered("block", F.col("block")[2], "line_no")).alias(
            "blocks"
        )
    )
    remaining_blocks = F.slice("blocks", 2, F.size("blocks"))
    stack = F.aggregate(
        remaining_blocks,
        F.get("blocks", 0),
        lambda acc, x: _replace_shortest_dimension(acc, acc[0] + x[0]),
    )
    return orders.select("order_id", stack.alias("sides"))


def assign_cartons(cartons: DataFrame, items: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order's stack dimensions and the smallest carton by volume that is strictly larger on every side."""

    def fits_in_carton(carton: Row) -> Column:
        shortest_fits, middle_fits, longest_fits = (
            F.col("sides")[i] < side for i, side in enumerate(carton.inside)
        )
        return shortest_fits & middle_fits & longest_fits

    volume = F.col("length") * F.col("width") * F.col("height")
    box_number = select_best_option(
        cartons.withColumn("inside", _sorted_dimensions()),
        [volume, "carton_id"],
        fits_in_carton,
        "box_number",
    )
    return compute_stack_dimensions(items, lines).withColumn(
        "box_number", F.coalesce(box_number, F.lit(UNFITTED))
    )


def carton_assignment(
    spark: SparkSession,
    cartons_csv: str,
    items_csv: str,
    lines_csv: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Read cartons, item dimensions and order lines from CSV and write each order's carton assignment."""
    schemas_by_path = {
        cartons_csv: CARTONS_SCHEMA,
        items_csv: ITEMS_SCHEMA,
        lines_csv: LINES_SCHEMA,
    }
    store = Outputs(spark, out_dir)
    assignments = store.table(
        "stacks",
        assign_cartons(
            *(
                read_csv(spark, path, schema, mode="FAILFAST")
                for path, schema in schemas_by_path.items()
            )
        ),
    )
    store.csv("cartons", assignments.select("order_id", "box_number"))
    return assignments
