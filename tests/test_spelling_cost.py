"""Check that unknown-code detection shuffles only distinct codes, not every item row."""

from orderlake.quality.spelling import find_unknown_codes
from tests.compare import collect_sorted
from tests.costs import force_evaluation, count_shuffled_rows
from tests.deliveries import item, make_single_order_delivery


def test_codes_are_aggregated_before_shuffle(spark, deliver, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # The misspelt plant code is synthetic test data.
    unknown_df = find_unknown_codes(
        deliver(
            **make_single_order_delivery(vbap=[item(), item(werks="plnt-01")] * 2_000)
        )
    )
    assert count_shuffled_rows(spark, lambda: force_evaluation(unknown_df)) < 100
    assert collect_sorted(unknown_df) == [("werks", "plnt-01", 2_000, 1, "PLNT-01")]


def test_small_master_tables_are_not_joined_before_aggregation(deliver, capsys):
    find_unknown_codes(deliver(**make_single_order_delivery())).explain("extended")
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2]
    assert "Join" not in plan[plan.index("AS item_rows") : plan.index("Generate")]
