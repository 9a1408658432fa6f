"""Subtotals of the dashboard cube count each order once."""

from vitrine.plans.products import dashboard_cube


def test_subtotals_count_orders_once_and_expand_no_lines(spark):
    lines = spark.createDataFrame([(1, 10, 1, 5, "2025-01"), (1, 11, 1, 5, "2025-01"), (1, 12, 1, 5, "2025-01"), (2, 10, 2, 5, "2025-02")],
                                  "order_id long, product_id long, quantity int, line_total long, year_month string")
    products = spark.createDataFrame([(10, "Argola Prata 925", "Brincos"), (11, "Gota Banhado a Ouro", "Brincos"), (12, "Anel Prata 925", None)],
                                     "product_id long, product_name string, category string")
    cube = dashboard_cube(lines, products)
    rows = {(r.breakdown, r.year_month, r.category): r.orders for r in cube.where("material is null").collect()}
    assert rows["", None, None] == 2 and rows["category", None, "Brincos"] == 2 and rows["category", None, None] == 1
    assert rows["year_month", "2025-01", None] == 1 and rows["year_month,category", "2025-01", "Brincos"] == 1
    assert sorted(r.orders for r in cube.where("breakdown = 'material'").collect()) == [1, 2]
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert "order_id" not in next(x for x in plan.splitlines() if "Expand" in x)
