from marquee.llm.graph import connected_components


def test_long_chain_forms_one_component_with_bounded_plan_size_estimate(spark):
    labels = connected_components(spark.range(60).selectExpr("id AS a", "id + 1 AS b"))
    assert labels.selectExpr(
        "count(DISTINCT node)", "count(DISTINCT label)"
    ).first() == (61, 1)
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**64
