"""Report operators on small hand-built indexes, including NULL keys, ties and no rows."""

from pyspark.sql import functions as F

from incidentflow.operators import reports
from incidentflow.plans.exploration import exploration_report

DOC_SCHEMA = ("eventid string, iyear int, imonth int, country_txt string, region_txt string, "
              "attacktype1_txt string, city string, gname string, nkill int, nwound int, "
              "success boolean, suicide boolean")


def docs_of(spark, rows):
    """Index documents made up for the test; unspecified fields take plain defaults."""
    full = []
    for i, r in enumerate(rows):
        base = {"eventid": f"e{i}", "iyear": 2000, "imonth": 1, "country_txt": "C", "region_txt": "R",
                "attacktype1_txt": "T", "city": "X", "gname": "G", "nkill": 0, "nwound": 0,
                "success": None, "suicide": None}
        base.update(r)
        full.append(tuple(base[k.split()[0]] for k in DOC_SCHEMA.split(", ")))
    return spark.createDataFrame(full, DOC_SCHEMA)


def test_countries_with_null_blank_and_ties(spark):
    docs = docs_of(spark, [{"country_txt": c} for c in ["B", "B", "A", "A", "", None]])
    assert reports.total_count(docs).collect()[0][0] == 6
    dc = reports.distinct_counts(docs).collect()[0]
    assert dc["countries"] == 3
    top = [tuple(r) for r in reports.top_countries(docs).collect()]
    assert top == [("A", 2, 1), ("B", 2, 2), ("", 1, 3)]
    assert [tuple(r) for r in reports.top_countries(docs, k=1).collect()] == [("A", 2, 1)]


def test_attack_share_divides_by_kept_rows(spark):
    rows = [{"attacktype1_txt": f"T{n}"} for n in range(1, 10) for _ in range(n)]
    share = reports.attack_type_share(docs_of(spark, rows)).orderBy("rank").collect()
    assert len(share) == 8
    assert share[0]["attacktype1_txt"] == "T9" and share[0]["pct"] == 20.5
    assert "T1" not in {r["attacktype1_txt"] for r in share}


def test_year_order_versus_terms_order(spark):
    docs = docs_of(spark, [{"iyear": y} for y in [1999, 2000, 2000]])
    assert reports.count_by_year(docs).orderBy("rank").first()["iyear"] == 1999
    terms = reports.terms_by_year(docs).orderBy("rank").collect()
    assert terms[0]["iyear"] == 2000 and terms[0]["other_doc_count"] == 0
    cut = reports.terms_by_year(docs, size=1).collect()
    assert [tuple(r) for r in cut] == [(2000, 2, 1, 1)]


def test_month_names(spark):
    docs = docs_of(spark, [{"imonth": m} for m in [0, 1, 12, None]])
    got = [tuple(r) for r in reports.count_by_month(docs).collect()]
    assert got == [(0, "Unknown", 1), (1, "Jan", 1), (12, "Dec", 1)]


def test_no_rows(spark):
    docs = docs_of(spark, []).where(F.lit(False))
    assert reports.is_empty(docs).collect()[0][0] is True
    assert reports.total_count(docs).collect()[0][0] == 0
    assert tuple(reports.year_range(docs).collect()[0]) == (None, None)
    assert reports.count_by_year(docs).count() == 0
    assert reports.top_countries(docs).count() == 0
    assert reports.casualties_by_region(docs).count() == 0


def test_casualty_sums_read_null_as_zero(spark):
    docs = docs_of(spark, [{"region_txt": "A", "nkill": None, "nwound": 4},
                           {"region_txt": "A", "nkill": 2147483647, "nwound": 2147483647},
                           {"region_txt": None, "nkill": 5, "nwound": 5}])
    assert [tuple(r) for r in reports.casualties_by_region(docs).collect()] == [("A", 4294967298, 1)]


def test_outcome_rates_null_when_unknown(spark):
    docs = docs_of(spark, [{"attacktype1_txt": "A", "success": True},
                           {"attacktype1_txt": "A", "success": False},
                           {"attacktype1_txt": "A", "success": None},
                           {"attacktype1_txt": "B"}])
    got = {r["attacktype1_txt"]: r for r in reports.attack_outcome_rates(docs).collect()}
    assert got["A"]["success_rate"] == 0.5 and got["A"]["suicide_rate"] is None
    assert got["B"]["incidents"] == 1 and got["B"]["success_rate"] is None


def test_top_cities_per_country(spark):
    rows = ([{"country_txt": "C", "city": c} for c in ["a", "b", "b", "c", "c", "d"]]
            + [{"country_txt": "D", "city": "z"}, {"country_txt": "D", "city": None}])
    docs = docs_of(spark, rows)
    got = sorted(tuple(r) for r in reports.top_cities_per_country(docs, k=3).collect())
    assert got == [("C", "a", 1, 3), ("C", "b", 2, 1), ("C", "c", 2, 2), ("D", "z", 1, 1)]


def test_exploration_report_matches_single_reports(spark):
    rows = [{"country_txt": c, "attacktype1_txt": t, "nkill": k, "iyear": y}
            for c, t, k, y in [("A", "T1", 1, 1999), ("B", "T2", None, 2000), ("A", "T1", 3, 0),
                               (None, None, 2, None)]]
    docs = docs_of(spark, rows)
    report = {(r["figure"], r["key"]): r["value"] for r in exploration_report(docs).collect()}
    assert report[("total_count", None)] == 4
    assert report[("min_year", None)] == 0 and report[("max_year", None)] == 2000
    assert report[("distinct_countries", None)] == 2
    assert report[("top_countries", "A")] == 2
    assert report[("casualties_by_region", "R")] == 6
