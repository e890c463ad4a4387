"""CSV extracts survive the import: columns by name, and every character of every value."""

from __future__ import annotations

import csv
import os

import pytest

from edstar.plans import ingest_jobs, notes_jobs
from edstar.sources.csv import csv_scan

# Made-up values: white space, quotes, separators, backslashes, line breaks and words that look like NULL.
VALUES = ["plain", "Windows\r\nbreak", " lead and trail ", 'say "hi"', '"', '""', "a,b", "back\\slash\\", '\\"', "line\nbreak", "cr\r\nlf", "\n",
          "é – 中文 🙂", "n/a", "NULL", "null", "#comment", "\ttab\t", " ", "'", None]


def write(path: str, header: list[str], rows: list[dict], end: str = "\n") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(header)
        out.writerows([[r[c.lower()] for c in header] for r in rows])


def test_files_with_any_column_order_give_the_same_table(spark, scratch_dir):
    rows = [{"id": str(i), "name": v, "note": VALUES[-1 - i]} for i, v in enumerate(VALUES)]
    folder = f"{scratch_dir}/with space/patients.csv"
    write(f"{folder}/a.csv", ["ID", "NAME", "NOTE"], rows[:7])
    write(f"{folder}/b.csv", ["NOTE", "ID", "NAME"], rows[7:], "\r\n")
    write(f"{folder}/c.csv", ["Name", "Id"], [{"id": "x", "name": "no note"}])
    write(f"{folder}/d.csv", ["NOTE", "ID", "NAME"], [])
    open(f"{folder}/e.csv", "w").close()
    got = {r.id: (r.name, r.note) for r in csv_scan(spark, folder).collect()}
    # The second file's rows end in CR LF, and so do its line breaks.
    want = {r["id"]: tuple(v and v.replace("\r\n", "\n") if i >= 7 else v for v in (r["name"], r["note"]))
            for i, r in enumerate(rows)}
    assert got == want | {"x": ("no note", None)}
    assert any("\r\n" in (v or "") for r in got.values() for v in r)


def test_a_line_break_stops_a_split_scan(spark, scratch_dir):
    write(f"{scratch_dir}/t.csv", ["ID", "NAME"], [{"id": "1", "name": "line\nbreak"}])
    with pytest.raises(Exception, match="MALFORMED"):
        csv_scan(spark, f"{scratch_dir}/t.csv", multiline=False).collect()
    write(f"{scratch_dir}/u.csv", ["ID", "id"], [])
    with pytest.raises(ValueError, match="collide"):
        csv_scan(spark, f"{scratch_dir}/u.csv")


def test_imported_tables_serve_other_jobs(spark, scratch_dir):
    notes = [{"note_id": 7, "note_text": "CC: asthma\nsince  Monday, \"bad\""}, {"note_id": 8, "note_text": None}]
    write(f"{scratch_dir}/csv/clinical_notes.csv", ["NOTE_TEXT", "NOTE_ID"], notes)
    write(f"{scratch_dir}/csv/medications.csv", ["CODE", "START"], [])
    profile = ingest_jobs.import_csv_extracts(spark, f"{scratch_dir}/csv", f"{scratch_dir}/raw",
                                              ("clinical_notes", "medications"))
    assert sorted(tuple(r) for r in profile.collect()) == [
        ("clinical_notes", "note_id", 2, 2, 2, 2), ("clinical_notes", "note_text", 2, 1, 1, len(notes[0]["note_text"])),
        ("medications", "code", 0, 0, 0, 0), ("medications", "start", 0, 0, 0, 0)]
    tokens = notes_jobs.note_tokens(spark, f"{scratch_dir}/raw").collect()
    assert {r.note_id for r in tokens} == {7} and "Monday" in {r.token for r in tokens}
