"""Regional reports on small built tables."""

from __future__ import annotations


from tamis.plans import reports


def test_population_report_two_departments(spark):
    pop = spark.createDataFrame(
        [("2A", "94", reports.MUNICIPAL, 154303), ("2A", "94", reports.TOTAL, 156958),
         ("2B", "94", reports.MUNICIPAL, 176152), ("2B", "94", reports.TOTAL, 179037)],
        "code_dept string, code_region string, variable string, value long")
    surface = spark.createDataFrame([("2A", "Corse-du-Sud", 4017.0), ("2B", "Haute-Corse", 4704.0)],
                                    "code_insee string, nom string, surf_km2 double")
    rows = {r.code_dept: r for r in reports.population_report(pop, surface).collect()}
    a, b = rows["2A"], rows["2B"]
    assert round(a.pct_pop_municipale, 4) == 98.3085 and round(b.pct_pop_municipale, 4) == 98.3886
    assert round(a.part_region, 4) == 46.6941 and round(b.part_region, 4) == 53.3059
    assert round(a.densite, 4) == 38.4125 and round(b.densite, 4) == 37.4473
    assert abs(a.part_region + b.part_region - 100) < 1e-9


def test_fee_sheet_cleaning(spark):
    sheet = spark.createDataFrame(
        [("11- Ile de France", "Cardio", "12", "1 000", "500", "nc", "1 500"),
         ("11- Ile de France", "Derm", "-", "10", "5", "0", "15"),
         ("TOTAL", "TOTAL", "12", "1 010", "505", "0", "1 515")],
        "region string, type string, headcount string, base_fees string, excess_fees string, "
        "travel_fees string, total_fees string")
    pop = spark.createDataFrame([("Ile de France", 200000)], "region string, population long")
    out = {(r.sheet, r.specialty): r for r in reports.fee_report(sheet, sheet.limit(0), pop).collect()}
    assert out[("general", "Cardio")].total_fees == 1500.0
    assert out[("general", "Cardio")].fees_per_provider == 125.0
    assert out[("general", "Derm")].fees_per_provider is None
    assert out[("general", "TOTAL")].total_fees == 1515.0
    assert out[("general", "TOTAL")].fees_per_100k == 1515.0 * 100000 / 200000


def test_provider_density_line(spark):
    claims = spark.createDataFrame([(1, 100.0, "a"), (1, 50.0, "b"), (2, 30.0, "a"), (3, 10.0, "a")],
                                   "BEN_RES_REG int, PRS_DEP_MNT double, PRS_NAT_REF string")
    codes = spark.createDataFrame([(1, "R1"), (2, "R2"), (3, "R3")], "code int, label string")
    pop = spark.createDataFrame([("R1", "100 000", "nc"), ("R2", "50 000", "50 000"),
                                 ("R3", "200 000", "0")], "region string, young string, old string")
    prov = spark.createDataFrame([("R1", 3, 1), ("R2", 1, 1), ("R3", 3, 2)],
                                 "region string, specialists long, generalists long")
    rows = reports.provider_density_report(claims, codes, pop, prov).orderBy("region").collect()
    assert [r.region for r in rows] == ["R2", "R3"]
    r2 = rows[0]
    assert r2.providers_per_100k == 2.0 and r2.fees_per_100k == 30.0
    assert all(r.fitted_fees_per_100k is not None for r in rows)
    assert abs(sum(r.fitted_fees_per_100k - r.fees_per_100k for r in rows)) < 1e-6
    merged = reports.provider_density_report(claims, codes, pop, prov, {"R2": "R23", "R3": "R23"})
    assert [r.region for r in merged.collect()] == ["R23"]
