"""The pricing rules that turn a matched delivery row into a delivered cost.

For each row the first rule that holds decides, comparing enum texts with
``enum_text`` (case ignored, trailing blanks dropped):

1. the plan's planned cost is 0                      -> 0
2. the delivery's cost structure is 'cpa'            -> 0
3. the delivery's cost structure is 'cpm'            -> impressions x plan rate / 1000
4. the plan's cost method is 'flat', type 'child'    -> planned cost / days in month / child count
5. the plan's cost method is 'flat', type 'standalone' -> planned cost / days in month
6. anything else                                     -> NULL (unpriced)

A condition on NULL is not true, so unplanned CPA delivery costs 0 while
unplanned CPM delivery stays unpriced.  A NULL operand makes the cost NULL.
The delivery's own rate and media cost are never used.  Arithmetic is exact
decimal arithmetic, rounded half-up to six places.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from adrecon.functions.columns import days_in_month, enum_text
from adrecon.schemas import COST


def _conditions():
    structure = enum_text("del_placement_cost_structure")
    method = enum_text("plan_cost_method")
    package_type = enum_text("plan_package_type")
    return [
        ("zero_budget", F.col("plan_planned_cost") == 0),
        ("cpa", structure == "cpa"),
        ("cpm", structure == "cpm"),
        ("flat_child", (method == "flat") & (package_type == "child")),
        ("flat_standalone", (method == "flat") & (package_type == "standalone")),
    ]


def _amounts():
    impressions = F.col("del_impressions").cast(DecimalType(19, 0))
    planned = F.col("plan_planned_cost")
    days = days_in_month("del_date").cast(DecimalType(19, 0))
    children = F.col("child_num").cast(DecimalType(19, 0))
    thousand = F.lit(1000).cast(DecimalType(4, 0))
    return {
        "zero_budget": F.lit(0),
        "cpa": F.lit(0),
        "cpm": impressions * F.col("plan_placement_rate") / thousand,
        "flat_child": planned / (days * children),
        "flat_standalone": planned / days,
    }


def _operands():
    return {
        "zero_budget": [],
        "cpa": [],
        "cpm": ["del_impressions", "plan_placement_rate"],
        "flat_child": ["plan_planned_cost", "child_num"],
        "flat_standalone": ["plan_planned_cost"],
    }


def delivered_cost() -> Column:
    """Delivered cost of a cost-match row as DECIMAL(28,6); see module doc."""
    amounts = _amounts()
    expr = None
    for name, cond in _conditions():
        value = F.round(amounts[name], 6).cast(COST)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def unpriced_reason() -> Column:
    """Why a row got no delivered cost: 'unplanned' when no plan row matched,
    'missing_value' when a rule's condition held but an operand was NULL,
    'no_rule' when no rule's condition held.  NULL for priced rows."""
    operands = _operands()
    reason = F.when(F.col("plan_adserver_placement_id").isNull(), F.lit("unplanned"))
    for name, cond in _conditions():
        missing = F.lit(False)
        for column in operands[name]:
            missing = missing | F.col(column).isNull()
        reason = reason.when(cond, F.when(missing, F.lit("missing_value")))
    return reason.otherwise(F.lit("no_rule"))
