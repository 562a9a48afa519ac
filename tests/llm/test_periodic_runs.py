"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from retentio.llm.periodic_runs import periodic_runs, run_digests

SCHEMA = "doc_id long, text string, document string, runs long"


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least four periods and six words."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def kept_words(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in dropped]


def looped_text(seed: int) -> list[str]:
    """Words of a small or large vocabulary with a few stretches that repeat themselves."""
    draw = random.Random(seed)
    words = [f"w{draw.randrange(draw.choice((2, 400)))}" for _ in range(draw.randrange(260))]
    for _ in range(draw.randrange(4) if len(words) > 8 else 0):
        start = draw.randrange(len(words))
        period, end = draw.randint(1, (len(words) - start) // 4 + 1), draw.randint(start, len(words))
        for i in range(start + period, end):
            words[i] = words[i - period]
    return words


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    made = {i: " ".join(looped_text(i)) for i in range(400)}
    made |= {400: None, 401: "", 402: " \t\n ", 403: "la\nla\tla  la la\x0bla", 404: "La la La la La la", 405: "é é é é é é é"}
    made[406] = " ".join(f"w{i % 701}" for i in range(9000))  # long, with a long period
    return made


def test_runs_match_every_period_tried(spark, texts):
    docs = spark.createDataFrame([(i, text, "mine", 7) for i, text in texts.items()], SCHEMA)
    found = periodic_runs(docs).select("document.*", F.col("runs").alias("found"), "text").collect()
    assert len(found) == len(texts)
    for row in found:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        expected = all_runs(words)
        assert [tuple(r) for r in row.found] == expected
        assert row.text == " ".join(kept_words(words, expected))
        assert (row.document, row.runs) == ("mine", 7)  # the caller's own columns


def test_digests_name_the_longest_run(spark):
    text = "a b a b a b a b x y y y y y y y y"
    rows = run_digests(spark.createDataFrame([(1, text), (1, text), (2, "no run here"), (None, None)], "doc_id long, text string")).collect()
    assert len(rows) == 4
    of = {r.doc_id: r for r in rows}
    assert tuple(of[1])[1:6] == (2, 0, 8, 2, 4000)  # two runs of eight words: the first counts
    assert of[1].runs_sha256 == hashlib.sha256(b"0,8,2\n9,8,1\n").hexdigest()
    assert of[1].collapsed_sha256 == hashlib.sha256(b"a b x y").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(of[2])[1:7] == (0, None, None, None, None, nothing)
    assert (of[None].runs_sha256, of[None].collapsed_sha256) == (nothing, nothing)


def test_an_empty_table_has_no_runs(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
