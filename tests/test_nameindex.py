"""Searches by the name index against the search that compares every name."""

from __future__ import annotations

from cxtriage.operators.nameindex import search_name_index, write_name_index
from cxtriage.plans import reading_room


def test_index_finds_what_a_full_comparison_finds(spark, small_dir, scratch):
    reading_room.run_name_index(spark, small_dir, f"{scratch}/index")
    name = reading_room.name_search(spark, small_dir, "").filter("length(patient_name) > 9").first().patient_name
    for text in (reading_room.NAME_SEARCH_TEXT, name.upper(), name[2:6], "an", "", "no such name", "%"):
        wanted = sorted(r.object_id for r in reading_room.name_search(spark, small_dir, text).select("object_id").collect())
        found = search_name_index(spark, f"{scratch}/index", text.strip())
        assert sorted(r.object_id for r in found.select("object_id").collect()) == wanted
        assert wanted or text in ("no such name", "%")


def test_names_of_studies_and_registry_count_and_few_folders_are_read(spark, scratch):
    # Made-up people.
    studies = [("1", "a", "Zoë Weiß"), ("2", "b", None), ("3", None, "ab"), ("4", "b", "ANNABEL"), ("5", "", "Odysseus")]
    patients = [("b", "Hannah Bell"), ("b", "hannah bell"), ("a", None), (None, "Nobody"), ("", "Empty")]
    write_name_index(
        spark.createDataFrame(studies, "object_id string, patient_id string, patient_name string"),
        spark.createDataFrame(patients, "patient_id string, patient_name string"), f"{scratch}/index",
    )
    expected = {"anna": "24", "WEISS": "1", "nah b": "24", "nobody": "", "ab": "34", "empty": "5", "": "12345", "xyz": ""}
    for text, ids in expected.items():
        found = search_name_index(spark, f"{scratch}/index", text)
        assert found.columns == ["object_id", "patient_id", "patient_name"]
        assert "".join(sorted(r.object_id for r in found.collect())) == ids
    plan = search_name_index(spark, f"{scratch}/index", "anna")._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan
