"""Sales totals of made-up lines that belong to no order."""

from feira.operators.sales import sales_cube
from tables import bundle


def test_lines_without_order_are_no_orders(spark):
    lines = [(None, 1, "p", "s", None, 2.0, 1.0), (None, 2, "p", "s", None, 2.0, 1.0), ("o1", 1, "p", "s", None, 3.0, 1.0)]
    total = sales_cube(bundle(spark, order_items=lines)).where("totalled = 7").first()
    assert (total["lines"], total["orders"], float(total["revenue"])) == (3, 1, 7.0)
