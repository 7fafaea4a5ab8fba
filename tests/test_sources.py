"""File sources round-trip through a fresh temporary folder (rows made up for the test)."""

import os
import tempfile

from costline.plans.views import parse_view_rows
from costline.sources.files import read_text_table, read_view_csv


def test_view_csv_headers_and_text(spark):
    folder = tempfile.mkdtemp(prefix="costline-csv-")
    path = os.path.join(folder, "recette.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('annees,categories,produits_finis,compte,montant\n')
        fh.write('2021.0,Terminaux,"PF-Quai, Nord",0701,"12 345,00"\n')
        fh.write('2022,NA,PF-Quai,0701,10\n')
    rows = read_view_csv(spark, {"RECETTE_PF": path}, extract_id=7, default_currency="XOF")
    parsed = sorted(parse_view_rows(rows).collect(), key=lambda r: r.reporting_year)
    assert [(r.reporting_year, r.service_category, r.source_service_name, r.account) for r in parsed] == [
        (2021, "Terminaux", "PF-Quai, Nord", "0701"), (2022, "NA", "PF-Quai", "0701")]
    assert parsed[0].amount_source is None and parsed[0].source_currency == "XOF"


def test_text_table_keeps_leading_zeros(spark):
    folder = tempfile.mkdtemp(prefix="costline-csv-")
    path = os.path.join(folder, "activity.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("source_system,source_row_id,service_code,period_id,volume_units,unit_name\n")
        fh.write("ERP,0001,psl-x,2024-01,,\n")
    row = read_text_table(spark, path).collect()[0]
    assert (row.source_row_id, row.volume_units) == ("0001", None)
