"""Small hand-made input tables for tests (all values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

GL_SCHEMA = ("glukid bigint, glco string, gldoc bigint, gldct string, glmcu string, globj string, glsub string, "
             "gldgj int, glaa decimal(15,2), glcrcd string, gllt string, glexa string, glupmj int, glupmt int")
RULE_SCHEMA = ("rule_kind string, line_no int, source_system string, company_code string, business_unit string, "
               "object_account string, subsidiary string, target_code string, target_nature string, "
               "sign_multiplier string, valid_from date, valid_to date")
FX_SCHEMA = ("rate_date date, from_currency string, to_currency string, rate decimal(18,10), provider string, "
             "is_estimated string, loaded_at timestamp")
D = dt.date
TS = dt.datetime(2018, 1, 1, 12, 0, 0)


def gl_row(uid, bu, account, day_code, amount, currency="GBP", company="00001", sub="        ", lt="AA",
           upmj=125001, upmt=100000):
    return (uid, company, 1, "JE", f"{bu:>12}", account, sub, day_code, None if amount is None else Decimal(amount),
            currency, lt, "line", upmj, upmt)


def rules(spark):
    rows = [
        ("CENTRE", 1, "ERP_GL", "*", "100", None, None, "SSC-A", None, None, D(2018, 1, 1), None),
        ("CENTRE", 2, "ERP_GL", "*", "200", None, None, "OCC-X", None, None, D(2018, 1, 1), None),
        ("CENTRE", 3, "ERP_GL", "*", "300", None, None, "OCC-Y", None, None, D(2018, 1, 1), None),
        ("ACCOUNT", 10, "ERP_GL", "*", None, "611000", "", "AC-DIR", "cost", "", D(2018, 1, 1), None),
        ("ACCOUNT", 11, "ERP_GL", "*", None, "691000", "", "AC-IND", "COST", "1", D(2018, 1, 1), None),
        ("ACCOUNT", 12, "ERP_GL", "*", None, "701000", None, "RV-A", "REVENUE", "-1", D(2018, 1, 1), None),
        ("SERVICE", 20, "ERP_GL", "*", "300", "701000", None, "PSL-1", None, None, D(2018, 1, 1), None),
        ("ACCOUNT", 13, "ERP_GL", "*", None, "612000", "", "AC-DIR", "COST", "1", None, None),
        ("CENTRE", 4, "ERP_GL", "*", "500", None, None, "OCC-Y", None, None, None, None),
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def quotes(spark):
    rows = [
        (D(2018, 1, 1), "EUR", "GBP", Decimal("0.8"), "DESK", "0", TS),
        (D(2018, 1, 1), "usd ", "gbp", Decimal("0.5"), None, "true", TS),
        (D(2018, 1, 1), "USD", "GBP", Decimal("0.6"), "", "1", TS + dt.timedelta(hours=1)),
    ]
    return spark.createDataFrame(rows, FX_SCHEMA)


def cost_objects(spark):
    rows = [
        ("SSC-A", "CENTRE", "A", "A", "SSC", "SUPPORT", None),
        ("OCC-X", "CENTRE", "X", "X", "OCC", "OPS", None),
        ("OCC-Y", "CENTRE", "Y", "Y", "OCC", "OPS", None),
        ("AC-DIR", "CATEGORY", "Dir", "Dir", "DIRECT_COST", None, None),
        ("AC-IND", "CATEGORY", "Ind", "Ind", "INDIRECT_COST", None, None),
        ("RV-A", "CATEGORY", "Rev", "Rev", "REVENUE", None, None),
        ("PSL-1", "SERVICE", "Svc 1", "", "Cat", "Cat en", "units"),
        ("PSL-2", "SERVICE", "Svc 2", "Service 2", "Cat", "Cat en", "units"),
    ]
    return spark.createDataFrame(rows, "code string, object_kind string, name string, name_en string, class string, "
                                       "class_detail string, driver string")
