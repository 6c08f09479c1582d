"""CSV id rows and use-case grouping."""

from __future__ import annotations

from switchyard.operators import groups as g


# Made-up CSV export rows for the test.
def rows(spark, data):
    schema = ("source_path string, row_number bigint, conversation_id string, organizacion string, "
              "caso_uso_nombre string, bucket_nombre string, prefix_nombre string")
    return spark.createDataFrame(data, schema)


def test_clean_id_rows(spark):
    data = spark.createDataFrame(
        [
            ("requests/csv/pairs_1.csv", 1, " c1 ", " m1 ", " org-1 "),
            ("requests/csv/pairs_1.csv", 2, "c2", "", "org-1"),
            ("requests/csv/pairs_1.csv", 3, "c3", "m3", "  "),
            ("requests/csv/pairs_1.csv", 4, "", "m4", "org-1"),
            ("requests/csv/recordings_1.csv", 1, "c5", None, "org-2"),
        ],
        "source_path string, row_number bigint, conversation_id string, communication_id string, organizacion string",
    )
    cleaned = g.clean_id_rows(data)
    flags = [r["valid"] for r in cleaned.orderBy("source_path", "row_number").collect()]
    assert flags == [True, False, False, False, True]
    skipped = {r["source_path"]: r["skipped"] for r in g.skipped_per_file(cleaned).collect()}
    assert skipped == {"requests/csv/pairs_1.csv": 3, "requests/csv/recordings_1.csv": 0}
    ids = sorted(tuple(r) for r in g.csv_export_ids(cleaned).collect())
    assert ids == [("org-1", "transcript_session", "c1", "m1"), ("org-2", "recording", "c5", None)]


def test_first_group_wins(spark):
    data = rows(spark, [
        ("f1", 1, "c1", "org-1", "A", "b", "p/a"),
        ("f1", 2, "c2", "org-1", "B", "b", "p/b"),
        ("f1", 3, "c1", "org-1", "B", "b", "p/b"),
        ("f2", 1, "c1", "org-1", "A", "b", "p/a"),
        ("f2", 2, "c3", "org-1", "  ", "b", "p/u"),
    ])
    marked = g.first_group_wins(g.use_case_rows(data))
    assert marked.where("displaced").count() == 1
    groups = {r["caso_uso_nombre"]: r["ids"] for r in g.group_by_use_case(marked).collect()}
    assert groups == {"A": ["c1"], "B": ["c2"], g.UNKNOWN_USE_CASE: ["c3"]}
    routed = sorted((r["conversacion_id"], r["caso_uso_nombre"]) for r in g.route_by_use_case(marked).collect())
    assert routed == [("c1", "A"), ("c2", "B"), ("c3", g.UNKNOWN_USE_CASE)]


def test_check_group_destinations(spark):
    data = rows(spark, [
        ("f1", 1, "c1", "org-1", "A", "b1", "p1"),
        ("f1", 2, "c2", "org-1", "A", "b2", "p2"),
        ("f1", 3, "c3", "org-2", "A", "b3", "p3"),
    ])
    bad = g.check_group_destinations(g.first_group_wins(g.use_case_rows(data))).collect()
    assert [(r["organization_id"], r["destinations"], r["pairs"]) for r in bad] == [("org-1", 2, "b1/p1 | b2/p2")]
