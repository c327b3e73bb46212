"""Tests that order lines are shuffled only once when master data is too large to broadcast."""

from functools import partial

from orderlake.operators.joins import measured
from orderlake.plans import gold, masters, silver
from orderlake.settings import DEFAULT_RUN
from tests.compare import collect_sorted
from tests.costs import force_evaluation, count_shuffled_rows
from tests.deliveries import item, line, make_single_order_delivery


def test_attribute_and_ratio_lookups_share_one_shuffle(
    spark, deliver, store, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(masters, "measured", partial(measured, max_bytes=0))
    units = ["BOX", "ST", "PAL", None] * 250
    items = [item(posnr=str(number), vrkme=unit) for number, unit in enumerate(units)]
    tables = deliver(
        **make_single_order_delivery(
            vbap=items, vbep=[line(posnr=row["posnr"]) for row in items]
        )
    )
    conformed = store.layer("silver").replace(
        silver.build_conformed_tables(tables, DEFAULT_RUN.day)
    )
    report = gold.report_from_silver(conformed, DEFAULT_RUN.scope)
    assert (
        len(items)
        <= count_shuffled_rows(spark, lambda: force_evaluation(report))
        < 1.1 * len(items)
    )
    assert collect_sorted(report) == collect_sorted(
        gold.report_from_extracts(tables, DEFAULT_RUN)
    )
