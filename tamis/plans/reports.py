"""Regional reports: population by department, health-provider density and
fees by region and specialty.

Each report takes its input tables as DataFrames (population in long form,
surfaces, coded claims, provider counts, fee sheets) and composes the
cleaning, reshaping, join and rate operators. Only per-region rows ever
reach the optional fitted line, whose two coefficients are computed by an
aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamis.functions import cleaning as C
from tamis.operators import aggregate as A
from tamis.operators import relational as R
from tamis.operators import stats as S
from tamis.sources import files

MUNICIPAL = "Population municipale"
TOTAL = "Population totale"
PER = 100_000.0
# Coded claim columns and the names the report uses for them.
CLAIM_COLUMNS = {"BEN_RES_REG": "region_code", "PRS_DEP_MNT": "excess_fee",
                 "PRS_NAT_REF": "service_code"}
FEE_AMOUNTS = ["base_fees", "excess_fees", "travel_fees", "total_fees"]
CODE_PREFIX = r"^\s*[0-9A-Za-z]+-\s+"


def population_report(population: DataFrame, surface: DataFrame, basis: str = "municipale",
                      out_dir: str | None = None) -> DataFrame:
    """Per department: municipal and total population, municipal percentage,
    share of its region and density.

    ``population`` is long: (code_dept, code_region, variable, value) with
    variables ``Population municipale`` and ``Population totale``;
    ``surface`` is (code_insee, nom, surf_km2). ``basis`` picks the population
    the share and density use. With ``out_dir`` the report is also written
    there as CSV with a header.
    """
    wide = (A.pivot(population, ["code_dept", "code_region"], "variable", "value",
                    [MUNICIPAL, TOTAL], "sum")
            .withColumnRenamed(MUNICIPAL, "pop_municipale").withColumnRenamed(TOTAL, "pop_totale"))
    dept = wide.join(surface.select(F.col("code_insee").alias("code_dept"),
                                                 F.col("nom").alias("nom_dept"), "surf_km2"),
                     "code_dept")
    base = "pop_municipale" if basis == "municipale" else "pop_totale"
    shared = A.share_of_group(dept, ["code_region"], base, total="_region_total", pct="part_region")
    report = shared.select(
        "nom_dept", "code_dept", "code_region",
        F.col("pop_municipale").cast("bigint").alias("pop_municipale"),
        F.col("pop_totale").cast("bigint").alias("pop_totale"),
        F.try_divide(F.col("pop_municipale") * F.lit(100.0), F.col("pop_totale"))
        .alias("pct_pop_municipale"),
        "part_region",
        F.try_divide(F.col(base).cast("double"), F.col("surf_km2")).alias("densite"))
    if out_dir:
        files.write_csv(report, out_dir, header=True)
        return report.sparkSession.read.schema(report.schema).option("header", "true").csv(out_dir)
    return report


def provider_density_report(claims: DataFrame, region_codes: DataFrame, population: DataFrame,
                            providers: DataFrame, merge: Mapping[str, str] | None = None,
                            bands: list[str] | None = None) -> DataFrame:
    """Providers and excess fees per 100,000 inhabitants by region, with the
    least-squares line of fees against providers.

    ``claims`` carries coded columns (renamed through ``CLAIM_COLUMNS``);
    region codes are decoded through ``region_codes(code, label)`` and an
    unknown code fails the job. ``population`` has a region and age-band
    counts as text with digit-group spaces and sentinels; ``providers`` has a
    region and provider counts. ``merge`` folds regions into new ones.
    """
    c = R.rename_columns(claims, CLAIM_COLUMNS)
    c = R.decode(c, "region_code", region_codes, "code", "label", out="region")
    fees = c.groupBy("region").agg(F.sum("excess_fee").alias("excess_fees"),
                                   F.count(F.lit(1)).alias("claims"))
    bands = bands or [b for b in population.columns if b != "region"]
    pop = population.select("region", *[C.clean_number(b).alias(b) for b in bands])
    total = None
    for b in bands:
        total = F.col(b) if total is None else total + F.col(b)
    pop = pop.withColumn("population", total)
    prov_cols = [p for p in providers.columns if p != "region"]
    prov_total = None
    for p in prov_cols:
        prov_total = F.col(p) if prov_total is None else prov_total + F.col(p)
    prov = providers.select("region", prov_total.alias("providers"))
    if merge:
        fees = A.merge_categories(fees, "region", merge).groupBy("region").agg(
            F.sum("excess_fees").alias("excess_fees"), F.sum("claims").alias("claims"))
        pop = A.merge_categories(pop, "region", merge).groupBy("region").agg(
            F.sum("population").alias("population"))
        prov = A.merge_categories(prov, "region", merge).groupBy("region").agg(
            F.sum("providers").alias("providers"))
    else:
        pop = pop.groupBy("region").agg(F.sum("population").alias("population"))
        prov = prov.groupBy("region").agg(F.sum("providers").alias("providers"))
    joined = R.drop_missing(fees.join(pop, "region", "left").join(prov, "region", "left"),
                            ["population"])
    rated = joined.select(
        "region", "population", "providers", "claims", "excess_fees",
        F.try_divide(F.col("providers") * F.lit(PER), F.col("population")).alias("providers_per_100k"),
        F.try_divide(F.col("excess_fees") * F.lit(PER), F.col("population")).alias("fees_per_100k"))
    line = S.fit_line(rated, "providers_per_100k", "fees_per_100k").first()
    slope, intercept = line["slope"], line["intercept"]
    fitted = (F.lit(intercept) + F.lit(slope) * F.col("providers_per_100k")
              if slope is not None else F.lit(None).cast("double"))
    return rated.withColumn("fitted_fees_per_100k", fitted)


def clean_fee_sheet(sheet: DataFrame, name: str, specialty_names: Mapping[str, str] | None = None
                    ) -> DataFrame:
    """One fee sheet cleaned: code prefixes stripped from regions, specialty
    names recoded, TOTAL rows removed, amounts and headcounts parsed
    (``nc``, ``-`` and ``nan`` become null)."""
    region = F.trim(F.regexp_replace(F.col("region"), CODE_PREFIX, ""))
    specialty = F.trim(F.col("type"))
    if specialty_names:
        specialty = C.recode(specialty, specialty_names)
    cleaned = sheet.select(
        region.alias("region"), specialty.alias("specialty"),
        C.clean_number("headcount").alias("headcount"),
        *[C.clean_number(a).alias(a) for a in FEE_AMOUNTS])
    cleaned = R.filter_text(cleaned, "region", "TOTAL", "contains", negate=True)
    cleaned = R.filter_text(cleaned, "specialty", "TOTAL", "contains", negate=True)
    return cleaned.withColumn("sheet", F.lit(name))


def fee_report(general: DataFrame, specialist: DataFrame, population: DataFrame,
               specialty_names: Mapping[str, str] | None = None) -> DataFrame:
    """Fees per provider and per 100,000 inhabitants by sheet, region and
    specialty, with a recomputed TOTAL row per sheet and region.

    ``population`` is (region, population).
    """
    sheets = [clean_fee_sheet(general, "general", specialty_names),
              clean_fee_sheet(specialist, "specialist", specialty_names)]
    parts = []
    for s in sheets:
        sums = A.group_sum(s, ["sheet", "region", "specialty"],
                           {"headcount": "headcount", "total_fees": "total_fees",
                            "excess_fees": "excess_fees"})
        totals = A.group_sum(s, ["sheet", "region"],
                             {"headcount": "headcount", "total_fees": "total_fees",
                              "excess_fees": "excess_fees"}).withColumn("specialty", F.lit("TOTAL"))
        parts += [sums, totals]
    combined = R.union_by_name(parts)
    with_pop = combined.join(population, "region", "inner")
    return with_pop.select(
        "sheet", "region", "specialty", "headcount", "total_fees", "excess_fees", "population",
        F.try_divide(F.col("total_fees"), F.col("headcount")).alias("fees_per_provider"),
        F.try_divide(F.col("total_fees") * F.lit(PER), F.col("population").cast("double"))
        .alias("fees_per_100k"))
