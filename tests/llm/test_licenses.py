from pathlib import Path
from textwrap import fill

from conftest import tables
from streetlake.llm import licenses


def test_notices_in_documents(spark):
    docs = spark.read.parquet(tables("odd") + "/documents.parquet")
    got = {r.doc_id: r.notices for r in licenses.scan(docs, licenses.known_licenses(spark)).collect()}
    for r in docs.select("doc_id", "text").collect():
        lines = set((r.text or "").split("\n"))
        assert got[r.doc_id] == sorted(k for k, v in licenses.NOTICES.items() if v in lines)


def test_entire_texts_in_other_spelling(spark):
    known = {r.license: r.text for r in licenses.known_licenses(spark).collect() if r.text not in licenses.NOTICES.values()}
    mit = known["MIT"]
    # Made up for the test: other case, wrapping, copyright lines and spellings of real licences.
    rows = [(1, "Copyright (c) 2001 Some One\n\n" + fill(mit.upper(), 50)), (2, mit.replace("Software", "Softwares")),
            (3, known["Zlib"].replace("acknowledgment", "acknowledgement").replace("'as-is'", "“as is”")), (4, None), (5, ""), (6, " ...\n"),
            (None, known["ISC"]), (7, "a\n" * 5000 + "released under the mit LICENCE")]
    got = {r.doc_id: (r.license, r.notices) for r in licenses.scan(
        spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark)).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: ("Zlib", []), 4: (None, []), 5: (None, []), 6: (None, []),
                   None: ("ISC", []), 7: (None, ["MIT"])}
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string"), licenses.known_licenses(spark)).count() == 0


def test_license_files_with_and_without_title(spark):
    text = {p.stem: p.read_text() for p in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    # Made up for the test: the copyright lines.
    files = [("MIT", "MIT License\n\nCopyright (c) 2020 Some One\n\n" + text["MIT"]),
             ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\nAll rights reserved.\n\n" + text["BSD-3-Clause"]),
             ("Apache-2.0", text["Apache-2.0"]), ("Apache-2.0", text["Apache-2.0"].split("APPENDIX:")[0]),
             ("GPL-3.0", text["GPL-3.0"]), ("GPL-2.0", text["GPL-2.0"].split("How to Apply")[0]), ("LGPL-2.1", text["LGPL-2.1"]),
             ("MPL-2.0", text["MPL-2.0"].split("\n\n", 1)[1])]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(files)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.scan(docs, licenses.known_licenses(spark)).collect()}
    assert got == {i: name for i, (name, _) in enumerate(files)}


def test_rows_that_share_an_id_get_their_own_findings(spark):
    known = licenses.known_licenses(spark)
    isc = known.where("license = 'ISC'").first().text
    rows = [(None, isc), (None, "something else"), (None, None), (1, isc), (1, "x")]  # made up for the test
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key"), known).collect()
    assert sorted(((r.doc_id, r.license) for r in got), key=str) == sorted([(None, "ISC"), (None, None), (None, None), (1, "ISC"), (1, None)], key=str)
