"""Reading sales files from paths, and the analysis interface (files made up here)."""

from __future__ import annotations

import os

import pytest

from shelfcast.plans.interface import InventoryScenario, run_analysis
from shelfcast.sources import files
from tests.test_uploads import BOOK

CSV = ('Артикул;Дата продажи;Кол-во;"Сумма, руб"\n"A;1";2024-01-05;2;10.5\nB2;05.02.2024;N/A;7\n'
       'B2;2024-03-05;1;NULL\n')


def test_read_csv_sniffs_and_nulls(spark, scratch):
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV)
    df = files.read_csv(spark, path)
    assert df.columns == ["Артикул", "Дата продажи", "Кол-во", "Сумма, руб"]
    rows = [tuple(r) for r in df.collect()]
    assert rows[0] == ("A;1", "2024-01-05", "2", "10.5")
    assert rows[1][2] is None and rows[2][3] is None
    assert files.sniff_delimiter('a,"b;c";d;e') == ";"


def test_analysis_interface_on_csv(spark, scratch):
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV)
    config = {"mapping": {"id": "Артикул", "date": "Дата продажи", "volume": "Кол-во", "revenue": "Сумма, руб"},
              "cleaning": {"fill_voids": "zeros"}, "ss_params": {"lead_time": 1.0}}
    results = run_analysis(files.read_csv(spark, path), InventoryScenario(config))
    table = {r["item_id"]: r for r in results["analysis_table"].collect()}
    assert set(table) == {"A;1", "B2"}
    assert results["summary"].first()["total_items"] == 2
    with pytest.raises(ValueError):
        run_analysis(files.read_csv(spark, path), InventoryScenario({"mapping": {}}))


def test_bad_text_value_fails_the_job(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("sku,sold_at,qty,amount\nK1,2024-01-01,1,2\nK2,2024-01-02,\"1,5\",3\n")
    config = {"mapping": {"id": "sku", "date": "sold_at", "volume": "qty", "revenue": "amount"},
              "ss_params": {"lead_time": 1.0}}
    with pytest.raises(Exception, match="unreadable volume"):
        results = run_analysis(files.read_csv(spark, path), InventoryScenario(config))
        results["analysis_table"].collect()


def test_workbook_folder(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.xlsx"), "wb") as fh:
        fh.write(BOOK)
    with open(os.path.join(folder, "cut.xlsx"), "wb") as fh:
        fh.write(BOOK[:100])
    cells = files.read_workbooks(spark, folder).collect()
    assert {c["text_value"] for c in cells if c["col_no"] == 1} == {"W1", "W2"}
    verdicts = {r["file_name"]: r["ok"] for r in files.audit_folder(spark, folder).collect()}
    assert verdicts == {"one.xlsx": True, "cut.xlsx": False}
