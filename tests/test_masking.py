from datetime import date

import pytest
from orderlake.masking import steps
from orderlake.plans import silver
from orderlake.quality.extract_audits import FOREIGN_KEYS, count_orphans
from orderlake.sources.extracts import EXTRACTS
from tests.compare import collect_sorted
from tests.deliveries import header, read_table

MATERIALS = {"mara": {"matnr": "material"}}


def test_independently_generated_synthetic_tables_are_consistent(spark, small_dir):
    tables = {
        "vbak": steps.invented_headers(spark, small_dir),
        "vbap": steps.invented_items(spark, small_dir),
        "vbep": steps.invented_schedule_lines(spark, small_dir),
    }
    assert all(tables[name].columns == list(EXTRACTS[name].columns) for name in tables)
    lines = silver.orders(tables)
    valid_lines = lines.filter(
        "confirmed_qty = order_qty AND delivery_date > order_date"
    )
    assert valid_lines.count() == tables["vbap"].count() > 0


def test_generic_texts_mask_material_numbers(spark, deliver):
    descriptions = [
        dict(matnr=number, spras="E", maktx="Pump", maktg="PUMP")
        for number in ("HX-1", "")
    ]
    masked_df = steps.generic_texts(spark, deliver(makt=descriptions).folder)
    assert collect_sorted(masked_df, "matnr", "maktx", "maktg") == [
        ("MAT-000001", "Product MAT-000001", "Product MAT-000001"),
        (None, "Product ", "Product "),
    ]


def test_date_shift_masks_dates_and_preserves_weekdays_and_intervals(spark, deliver):
    original_dates = [date(2025, 1, 10), date(2025, 3, 1)]
    folder = deliver(
        vbak=[header(erdat=f"{day:%Y%m%d}") for day in original_dates]
    ).folder
    shifts = set()
    for seed in range(3):
        shifted_df = steps.shifted_order_dates(spark, folder, seed)
        assert shifted_df.columns == ["vbeln", "shifted"]
        (shift,) = {
            date.fromisoformat(new) - old
            for (_, new), old in zip(collect_sorted(shifted_df), original_dates)
        }
        assert shift.days > 0 and shift.days % 7 == 0
        shifts.add(shift)
    assert len(shifts) == 3
