"""Every line of an extract file becomes a row or a reject."""

from decimal import Decimal

from costline.sources.extract_files import load_extract_files

# Broken on purpose for the test.
CONTENT = ('﻿ANNEE,FAMILLES,MONTANT,CODE_CC\r\n2021.0, "a" ,5.5,10\r\n\r\n2021,"x, ""y""",-7,"20"\r\n2021,open",1,2\r\n'
           'ANNEE,FAMILLES,MONTANT,CODE_CC\n2021,only\n2021,"",12 3,,\n2022,"a\'b",,30')


def test_lines_are_parsed_or_rejected(spark):
    files = [(1, "cout_par_fcc.csv", CONTENT), (2, "other.csv", CONTENT), (3, "recette_pf.csv", ""),
             (4, "recette_pf.csv", "MONTANT,DEVISE,COMPTE\n1e2, eur ,K")]
    got = load_extract_files(spark, spark.createDataFrame(files, "file_id bigint, file_name string, content string")).collect()
    rows = {(r.file_id, r.line_no): r for r in got}
    assert {k: (r.reason, r.raw_line) for k, r in rows.items() if r.reason} == {
        (1, 5): ("BAD_QUOTE", '2021,open",1,2'), (1, 7): ("FIELD_COUNT", "2021,only"), (1, 8): ("FIELD_COUNT", '2021,"",12 3,,')}
    assert len(got) == len(rows) == 8
    good = {k: (r.measure_type, r.reporting_year, r.family, r.source_cost_centre_code, r.amount_source, r.source_currency, r.account)
            for k, r in rows.items() if not r.reason}
    centre = "COST_CENTRE_COST"
    assert good == {
        (1, 2): (centre, 2021, '"a"', "10", Decimal("5.5"), "XOF", ""), (1, 4): (centre, 2021, 'x, "y"', "20", Decimal(-7), "XOF", ""),
        (1, 6): (centre, None, "FAMILLES", "CODE_CC", None, "XOF", ""), (1, 9): (centre, 2022, "a'b", "30", None, "XOF", ""),
        (4, 2): ("SERVICE_REVENUE", None, "", "", Decimal(100), "EUR", "K")}
    assert all(r.reporting_year is None and r.source_currency is None and r.family is None for r in got if r.reason)
