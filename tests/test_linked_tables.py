"""The load of authors, author links and references on made-up deliveries."""

import datetime as dt
import json

from quarry.plans.linked_load import load_linked_tables

AUTHOR = "author_id string, first_name string, last_name string, email string, affiliation string"
LINK = "document_id string, author_id string, author_order int"
REFERENCE = ("document_id string, bib_ref_id string, title string, authors_text string, journal string, pub_year int, "
             "doi string, pmid string")


def deliveries(spark):
    authors = [("a1", "Ann", "One", None, None), ("a1", "Ann", "One", None, None), ("a1", "B", "One", None, None),
               ("a2", None, "Two", None, None), (None, "No", "Key", None, None)]
    links = [("d1", "a1", 1), ("d1", "a1", 1), ("d1", "a2", None), ("d9", "a1", 1), ("d1", "a9", 2)]
    references = [("d1", "bib1", "T", None, None, 2020, None, None), ("d1", "bib1", "U", None, None, None, None, None),
                  ("d2", "bib1", None, None, None, None, None, None), ("d9", "bib1", None, None, None, None, None, None)]
    documents = spark.createDataFrame([("d1",), ("d2",)], "document_id string")
    return (spark.createDataFrame(authors, AUTHOR), spark.createDataFrame(links, LINK),
            spark.createDataFrame(references, REFERENCE), documents)


def test_rows_are_loaded_or_set_aside(spark, tmp_path):
    found = load_linked_tables(*deliveries(spark), str(tmp_path / "store"), run_ts=dt.datetime(2025, 1, 2))
    assert sorted(tuple(r) for r in found["report"].collect()) == [
        ("authors", "a1", "loaded", 3), ("authors", "a2", "loaded", 1),
        ("bibliography", "d1|bib1", "loaded", 2), ("bibliography", "d2|bib1", "loaded", 1), ("bibliography", "d9|bib1", "orphan", 1),
        ("document_authors", "d1|a1", "loaded", 2), ("document_authors", "d1|a2", "loaded", 1),
        ("document_authors", "d1|a9", "orphan", 1), ("document_authors", "d9|a1", "orphan", 1)]
    aside = [(r.table_name, r.row_key, r.reason, r.n_rows) for r in found["quarantine"].collect()]
    assert sorted(aside) == [
        ("authors", "", "no_key", 1), ("authors", "a1", "surplus", 1), ("authors", "a1", "surplus", 1),
        ("bibliography", "d1|bib1", "surplus", 1), ("bibliography", "d9|bib1", "orphan", 1), ("document_authors", "d1|a1", "surplus", 1),
        ("document_authors", "d1|a9", "orphan", 1), ("document_authors", "d9|a1", "orphan", 1)]
    assert {json.loads(r.row).get("title") for r in found["quarantine"].collect() if r.row_key == "d1|bib1"} == {"U"}
    assert {r.author_id: r.first_name for r in found["authors"].collect()} == {"a1": "Ann", "a2": None}
    stored = found["bibliography"].collect()
    assert len({r.bib_id for r in stored}) == 2 and all(r.bib_id and r.created_at for r in stored)


def test_a_second_run_adds_nothing_and_new_rows_come_in(spark, tmp_path):
    names = ("authors", "document_authors", "bibliography")
    first = load_linked_tables(*deliveries(spark), str(tmp_path / "first"), run_ts=dt.datetime(2025, 1, 2))
    again = load_linked_tables(*deliveries(spark), str(tmp_path / "again"), {n: first[n] for n in names}, dt.datetime(2026, 1, 2))
    for name in names:
        assert sorted(map(repr, first[name].collect())) == sorted(map(repr, again[name].collect()))
    authors, links, references, documents = deliveries(spark)
    more = authors.limit(0).union(spark.createDataFrame([("a2", "New", "Name", None, None), ("a9", None, "Nine", None, None)], AUTHOR))
    later = load_linked_tables(more, links, references.limit(0), documents, str(tmp_path / "later"), {n: first[n] for n in names},
                               dt.datetime(2026, 1, 2))
    assert {r.author_id: (r.first_name, r.created_at.year) for r in later["authors"].collect()} == {
        "a1": ("Ann", 2025), "a2": ("New", 2025), "a9": (None, 2026)}
    assert later["document_authors"].count() == 3 and later["bibliography"].count() == 2
