"""SQL users see the tables and costing stages as temporary views."""

from conftest import bag

from adrecon.plans import costing
from adrecon.plans.views import register_views


def test_views_answer_sql(spark, sf001):
    names = register_views(spark, sf001, prefix="v_")
    assert {"v_placements", "v_delivery", "v_plan", "v_cost_match"} <= set(names)
    via_sql = spark.sql("SELECT * FROM v_cost_match")
    assert bag(tuple(r) for r in via_sql.collect()) == bag(tuple(r) for r in costing.cost_match(spark, sf001).collect())
    priced = spark.sql("SELECT count(*) FROM v_cost_match WHERE delivered_cost IS NOT NULL").first()[0]
    assert 0 < priced <= via_sql.count()
