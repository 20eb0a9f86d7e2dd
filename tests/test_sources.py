"""CSV files at the edges: text preserved exactly and each row's file position kept."""

from __future__ import annotations

import os

from trialbridge import rules
from trialbridge.plans import assignments
from trialbridge.sinks import files
from trialbridge.sources.csv import read_csv_strings, template_from_csv


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_template_csv_keeps_text_and_positions(spark, scratch):
    d = os.path.join(scratch, "imports")
    os.makedirs(d)
    # Made-up template files: padded names, a quoted multi-line cell, '001', 'NA', 'null' and empty cells.
    _write(os.path.join(d, "a.csv"),
           'User Name,Study,Site Access,Status\n'
           ' ann@x.org ,S1,"001, 002",Active\n'
           'bob@x.org,S2,"multi\nline",NA\n'
           'cy@x.org,,001,null\n')
    _write(os.path.join(d, "b.csv"), 'User Name,Study,Site Access\n' + "".join(f"u{i}@x.org,S{i},{i:03d}\n"
                                                                            for i in range(50)))
    df = template_from_csv(read_csv_strings(spark, d))
    assert df.columns == ["source_file", "row_idx", *rules.TEMPLATE_COLUMNS]
    rows = {(os.path.basename(r.source_file), r.row_idx): r for r in df.collect()}
    assert rows[("a.csv", 0)].user_name == " ann@x.org "
    assert rows[("a.csv", 0)].site_access == "001, 002"
    assert rows[("a.csv", 1)].site_access == "multi\nline"
    assert rows[("a.csv", 1)].status == "NA"
    assert rows[("a.csv", 2)].study == "" and rows[("a.csv", 2)].status == "null"
    assert rows[("a.csv", 2)].email == ""
    assert [rows[("b.csv", i)].site_access for i in range(50)] == [f"{i:03d}" for i in range(50)]


def test_files_are_united_by_column_name(spark, scratch):
    # Made-up files of one folder: other column orders, a column of its own, quoted names and a byte-order mark.
    _write(os.path.join(scratch, "a.csv"), "User Name,Study\nann@x.org,S1\n")
    _write(os.path.join(scratch, "b.csv"), 'Study,"User Name",Site Access,"a, b"\nS2,bob@x.org,001,7\nS3,,,\n')
    _write(os.path.join(scratch, "c.csv"), "\ufeffSite Access,,Study,Study\n002,x,S4,S5\n003\n")
    df = read_csv_strings(spark, scratch)
    assert set(df.columns) == {"source_file", "row_idx", "User Name", "Study", "Site Access", "a, b", "_c1"}
    rows = {(os.path.basename(r.source_file), r.row_idx): (r["User Name"], r["Study"], r["Site Access"], r["a, b"], r["_c1"])
            for r in df.collect()}
    assert rows == {("a.csv", 0): ("ann@x.org", "S1", "", "", ""), ("b.csv", 0): ("bob@x.org", "S2", "001", "7", ""),
                    ("b.csv", 1): ("", "S3", "", "", ""), ("c.csv", 0): ("", "S4", "002", "", "x"),
                    ("c.csv", 1): ("", "", "003", "", "")}


def test_inferred_types(spark, scratch):
    # Made-up cells of each type, with gaps.
    _write(os.path.join(scratch, "a.csv"), "n,big,x,flag,at,text,none\n001,5000000000,1.5,true,2025-01-02,a,\n,2,,,,1,\n")
    df = read_csv_strings(spark, scratch, infer=True).drop("source_file", "row_idx")
    assert dict(df.dtypes) == {"n": "int", "big": "bigint", "x": "double", "flag": "boolean", "at": "timestamp",
                               "text": "string", "none": "string"}
    assert sorted((r.n or 0, r.big, r.text) for r in df.collect()) == [(0, 2, "1"), (1, 5000000000, "a")]


def test_csv_writer_round_trip(spark, scratch):
    values = [(" padded ", 'quote "q"', "a,b"), ("", None, "line\nbreak")]
    df = spark.createDataFrame(values, "a string, b string, c string")
    out = os.path.join(scratch, "out")
    files.write_csv(df, out)
    back = sorted((tuple(r) for r in files.read_csv(spark, out).fillna("").collect()), key=repr)
    # Like the files the flows exchange, '' and null are both written as an empty field.
    assert back == sorted([(" padded ", 'quote "q"', "a,b"), ("", "", "line\nbreak")], key=repr)


def test_person_export_run(spark, small, scratch):
    rows = assignments.person_export(spark, small, out_root=scratch, security_policy="POLICY-X")
    got = rows.collect()
    eligible = assignments.eligible_assignments(spark, small).where("modified_date__v is not null").count()
    assert len(got) == eligible
    assert rows.columns == list(rules.TEMPLATE_HEADERS)
    for r in got:
        assert r["User Name"] == r["Email"]
        assert r["Study Environment"] == r["Study"]
        assert r["Security Policy"] == "POLICY-X"
        assert r["Country Access"] == "" and r["User Type"] == "Site" and r["Status"] == "Active"
        assert r["Study Role"] in (rules.PRINCIPAL_INVESTIGATOR_ROLE, rules.COORDINATOR_ROLE)
    mark = files.current_cursor(spark, os.path.join(scratch, "_cursor"), "person_export", None)
    assert mark is not None
    again = assignments.person_export(spark, small, out_root=scratch)
    assert again.count() == 0


def test_missing_tokens_are_opt_in(spark, scratch):
    from trialbridge.sources.csv import COMMON_MISSING_TOKENS
    d = os.path.join(scratch, "t")
    os.makedirs(d)
    _write(os.path.join(d, "x.csv"), "A,B\nNA,001\nnull,N/A\n")
    kept = sorted(tuple(r) for r in read_csv_strings(spark, d).select("A", "B").collect())
    assert kept == [("NA", "001"), ("null", "N/A")]
    blanked = sorted(tuple(r) for r in read_csv_strings(spark, d, missing_tokens=COMMON_MISSING_TOKENS)
                     .select("A", "B").collect())
    assert blanked == [("", ""), ("", "001")]
    inferred = read_csv_strings(spark, d, infer=True)
    assert dict(inferred.dtypes)["B"] == "string"


def test_pages_landed_as_json_read_alike(spark, small, scratch):
    from tests.oracle import rows_of_spark
    from trialbridge.sources import pages, tables

    landed = tables.pages(spark, small)
    out = os.path.join(scratch, "pages_json")
    landed.write.json(out)
    back = pages.read_pages(spark, out, fmt="json")
    assert rows_of_spark(pages.scan_study_pages(back)) == rows_of_spark(pages.scan_study_pages(landed))
    assert rows_of_spark(pages.extract_completeness(back)) == rows_of_spark(pages.extract_completeness(landed))


def test_row_positions_across_file_splits(spark, scratch):
    from trialbridge.operators.ordering import file_row_index
    d = os.path.join(scratch, "split")
    os.makedirs(d)
    # Made-up single-line CSV files, large enough to be read in several splits.
    for name, n in (("a.csv", 3000), ("b.csv", 1200)):
        _write(os.path.join(d, name), "v\n" + "".join(f"{name}-{i:05d}\n" for i in range(n)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
        df = spark.read.option("header", "true").csv(d)
        assert df.rdd.getNumPartitions() > 2
        rows = file_row_index(df).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for r in rows:
        assert r.v == f"{os.path.basename(r.source_file)}-{r.row_idx:05d}"
    assert len(rows) == 4200
