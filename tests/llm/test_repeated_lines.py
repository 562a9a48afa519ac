"""Common lines against a count over all documents in memory."""

from __future__ import annotations

import random
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from retentio.llm.repeated_lines import LineRuns, lines_cut, without_common_lines

SCHEMA = "doc_id long, text string, place string, line long, row double"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def cut(rows: list[tuple[int | None, str | None]], length: int = 40, documents: int = 5) -> list[tuple]:
    """What is left of each text, with the lines before and the dropped ones."""
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= length and doc is not None:
                holders[key(line)].add(doc)
    last = {k: max(docs) for k, docs in holders.items() if len(docs) >= documents}
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), doc) == doc]
        result.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    draw = random.Random(3)
    lines = [f"Line {i} of a menu that many of the made-up pages show" for i in range(40)] + ["short", "", "É" * 39, "É" * 40]
    rows = []
    for doc in range(300):
        chosen = [draw.choice(lines) for _ in range(draw.randrange(6))]
        chosen = [draw.choice((line, f"\t{line.upper()} ", f"{line}\r")) for line in chosen]
        rows.append((doc, "\n".join([*chosen, f"text of document {doc} alone, as long as others"])))
    footer = "the footer below every single text, which is the most common line"
    rows = [(doc, f"{text}\n{footer}\n{footer}") for doc, text in rows]
    rows += [rows[7], rows[7], (299, f"another text with the id 299\n{footer}")]  # a repeated row, a repeated id
    return rows + [(300, None), (301, ""), (302, "\n\n"), (None, footer), (None, footer), (303, footer)]


def test_common_lines_stay_in_the_last_document_only(spark, rows):
    docs = spark.createDataFrame([(*row, "mine", 1, 2.0) for row in rows], SCHEMA)
    found = lines_cut(docs).select("document.doc_id", "text", "n_lines", "n_dropped").collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=order) == sorted(cut(rows), key=order)


def test_other_columns_stay_as_they_are(spark, rows):
    docs = spark.createDataFrame([(*row, "mine", 1, 2.0) for row in rows], SCHEMA)
    left = without_common_lines(docs)
    assert left.columns == docs.columns
    assert left.where("place != 'mine' or line != 1 or row != 2.0").count() == 0
    assert without_common_lines(docs.where("false")).count() == 0


def test_runs_are_merged_by_level_and_leave_out_what_is_common(spark):
    def lines(first: int, names: str):
        return spark.createDataFrame([(first - i, n.encode()) for i, n in enumerate(names)], "doc_id long, line binary")

    runs = LineRuns(spark, enough=2)
    runs.add(lines(100, "aab"))
    assert [len(level) for level in runs.levels] == [1]
    runs.add(lines(90, "aaaabc"))  # "a" is common already and is not counted again
    assert [len(level) for level in runs.levels] == [0, 1]
    merged = {bytes(r.line): (r.documents, r.last) for r in spark.table(runs.levels[1][0]).collect()}
    assert merged == {b"a": (2, 100), b"b": (2, 98), b"c": (1, 85)}
    assert {bytes(r.line): r.last for r in runs.common().collect()} == {b"a": 100, b"b": 98}
    runs.close()


def test_a_batch_meets_the_runs_without_moving_them(spark):
    runs = LineRuns(spark, enough=2)
    rows = spark.range(2000).select((10_000 - F.col("id")).alias("doc_id"), F.unhex(F.md5((F.col("id") % 900).cast("string"))).alias("line"))
    runs.add(rows)
    run = spark.table(runs.levels[0][0])
    plan = rows.groupBy("line").count().hint("merge").join(run, "line", "left_anti")._jdf.queryExecution().executedPlan().toString()
    below_scan = plan[: plan.index("FileScan")].splitlines()[-4:]
    assert "Bucketed: true" in plan and not any("Exchange" in line for line in below_scan)
    runs.close()
