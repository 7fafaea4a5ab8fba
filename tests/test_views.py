"""Extract path on hand-made landed rows (all values made up for the tests)."""

from decimal import Decimal

from costline.plans import views as V

SCHEMA = ("view_name string, extract_id bigint, annee string, code_cc string, desc_cc string, famille string, "
          "sous_famille string, categorie string, produit_fini string, compte string, montant string, devise string")


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_parse_and_normalise(spark):
    data = [
        ("ADIRECTE_COUT", 1, "2021.0", " 10 ", None, None, None, "Cat", "Prod", None, "100", None),
        ("ADIRECTE_COUT", 1, " 2021 ", "10", None, None, None, "Cat", "Prod", None, "-100", ""),
        ("ADIRECTE_COUT", 1, "n/a", "10", None, None, None, "Cat", "Prod", None, "5", None),
        ("AINDIRECTE_COUT", 2, "2021", None, None, None, None, "", "Prod", None, "1.5E1", "eur"),
        ("RECETTE_PF", 3, "2021", None, None, None, None, "Cat", "Prod", "7061", "-30", None),
        ("RECETTE_PF", 3, "2021", None, None, None, None, "Cat", "Prod", "7061", "12 345,00", None),
        ("COUT_PAR_FCC", 4, "2021", "10", "Name", "Fam", "", None, None, None, "50", None),
        ("CHARGES_REPARTIES", 5, "2021", "10", "Name", "Fam", "", None, None, None, "70", None),
    ]
    parsed = V.parse_view_rows(rows(spark, data))
    assert parsed.count() == 7  # the alternative centre-cost view is not read
    norm = {(r.measure_type, r.service_category): r for r in V.normalise_measure(parsed).collect()}
    assert norm[("DIRECT_ALLOCATION", "Cat")].amount_source == Decimal("200.0000")  # +100 and -100 give 200
    assert norm[("DIRECT_ALLOCATION", "Cat")].source_rows == 2
    assert norm[("INDIRECT_ALLOCATION", "Uncategorised")].source_currency == "EUR"
    assert norm[("SERVICE_REVENUE", "Cat")].amount_source == Decimal("-30.0000")
    issues = {(r.measure_type, r.field): r.missing_rows for r in V.required_field_issues(parsed).collect()}
    assert issues == {("DIRECT_ALLOCATION", "reporting_year"): 1, ("SERVICE_REVENUE", "amount_source"): 1}
    alt = V.parse_view_rows(rows(spark, data), "CHARGES_REPARTIES")
    assert {r.extract_id for r in alt.where("measure_type = 'COST_CENTRE_COST'").collect()} == {5}


def test_extract_view_filters(spark):
    data = [("RECETTE_PF", 1, "2020", None, None, None, None, " Terminaux ", "P", "A", "10", None),
            ("RECETTE_PF", 1, "2023", None, None, None, None, "Terminaux", "P", "A", "10", None),
            ("RECETTE_PF", 1, "2021", None, None, None, None, "terminaux", "P", "A", "10", None)]
    out = V.extract_view(rows(spark, data), "RECETTE_PF", 2020, 2022, {"categorie": "Terminaux"}, 2).collect()
    assert [(r.reporting_year, r.amount_source) for r in out] == [(2020, Decimal("20.0000"))]
    import pytest
    with pytest.raises(ValueError):
        V.extract_view(rows(spark, data), "RECETTE_PF", filters={"code_cc": "x"})
    with pytest.raises(ValueError):
        V.extract_view(rows(spark, data), "NOPE")


def test_conform_with_and_without_labels(spark):
    data = [("COUT_PAR_FCC", 1, "2021", "10", "Zeta", "Fam", "Sub", None, None, None, "1", None),
            ("COUT_PAR_FCC", 1, "2021", "10", "Alpha", "Fam", "Sub", None, None, None, "1", None),
            ("ADIRECTE_COUT", 1, "2021", "20", None, None, None, "Cat", "Prod", None, "1", None)]
    labels = spark.createDataFrame([("CENTRE", " 10 ", None, "OCC-TEN", "Dix", "", None, None),
                                    ("SERVICE", "cat", "PROD", None, "Produit", "Product", "Catégorie", None)],
                                   "label_kind string, source_key string, source_key2 string, target_code string, "
                                   "label_fr string, label_en string, group_fr string, group_en string")
    norm = V.normalise_measure(V.parse_view_rows(rows(spark, data)))
    centres = {r.source_cost_centre_code: r for r in V.conform_centres(norm, labels).collect()}
    assert (centres["10"].centre_code, centres["10"].centre_name, centres["10"].centre_name_en) == (
        "OCC-TEN", "Dix", "Dix")
    assert (centres["20"].centre_code, centres["20"].centre_name) == ("OCC-20", "20")
    assert centres["POOL-INDIRECT"].tier == "POOL"
    svc = V.conform_services(norm, labels).collect()[0]
    assert (svc.service_code, svc.service_name, svc.service_name_en, svc.category_name, svc.category_name_en) == (
        "PSL-CAT-PROD", "Produit", "Product", "Catégorie", "Catégorie")


def test_fingerprint_is_stable(spark):
    data = [("RECETTE_PF", 1, "2021", None, None, None, None, "Cat", "Prod", "A", "10", None)]
    fp = V.fingerprint_facts(V.normalise_measure(V.parse_view_rows(rows(spark, data)))).collect()[0]
    import hashlib
    text = "|".join(["SERVICE_REVENUE", "2021", "", "", "Cat", "Prod", "10.0000", "A", "", "", "XOF"])
    assert fp.fingerprint == hashlib.sha256(text.encode()).hexdigest() and fp.is_repeat is False
