"""The command-line runner lists every job and runs one over a folder."""

from __future__ import annotations

import os

from trialbridge.__main__ import main


def test_runs_a_job(spark, small, scratch):
    out = os.path.join(scratch, "out")
    assert main(["rejected_template_rows", small, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("source_file", "row_idx").distinct().count()


def test_validates_csv_files(spark, scratch):
    # Made-up studies, users and requests.
    files = {
        "cdms_study_site_list.csv": """name__v,sites__vr\n S1 ,"{'data': [{'name__v': '001'}, {'name__v': '002'}]}"\nS2,[]\n""",
        "cdms_user_list.csv": "user_name__v,user_email__v\n ann@x.org ,\nboth@x.org,\n",
        "ctms_user_list.csv": "user_name__v,user_email__v\nbob@x.org,\nboth@x.org,\n",
        "requests.csv": """User Name,Study,Site Access\nnew@x.org,S1,"001, 002"\nnew@x.org,S9,\nnew@x.org,S1,"001,003"\n"""
                        "ann@x.org,S1,001\nbob@x.org,S2,\nboth@x.org,S1,\nnew@x.org,,\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(text)
    out = os.path.join(scratch, "out")
    assert main(["csv_template_validation", scratch, out, "--template", os.path.join(scratch, "requests.csv")]) == 0
    assert [r.message for r in spark.read.parquet(out).orderBy("row_idx").collect()] == [
        None,
        "Row 3: Study 'S9' does not exist for user 'new@x.org'.",
        "Row 4: Site(s) ['003'] do not exist for study 'S1' and user 'new@x.org'.",
        "Row 5: User 'ann@x.org' already exists in CDMS.",
        "Row 6: User 'bob@x.org' already exists in CTMS.",
        "Row 7: User 'both@x.org' already exists in BOTH CDMS and CTMS.",
        "Row 8: Study '' does not exist for user 'new@x.org'.",
    ]
