"""Repeated line runs against a plain search over all pairs of line runs."""

import random

from pyspark.sql import Row

from kpiforge.llm.repeated_lines import without_repeated_lines

SCHEMA = "doc_id long, text string, row string, _row int"


def _plain(documents: list[tuple[int, str]], min_words: int) -> dict[int, str]:
    """Lines covered by a run that an earlier place has, too, found by comparing every two places."""
    places = [(d, i, line) for d, text in sorted(documents) for i, line in enumerate(text.split("\n"))]
    gone = set()
    for b in range(len(places)):
        for a in range(b):
            n = words = 0
            while (b + n < len(places) and places[a + n][2] == places[b + n][2] and places[b + n][0] == places[b][0]
                   and places[a + n][0] == places[a][0] and (places[a][0] != places[b][0] or a + n < b)):
                words += len(places[b + n][2].split())
                n += 1
            if words >= min_words:
                gone.update(range(b, b + n))
    kept = {}
    for i, (d, _, line) in enumerate(places):
        if i not in gone:
            kept.setdefault(d, []).append(line)
    return {d: "\n".join(lines) for d, lines in kept.items()}


def test_matches_plain_search(spark):
    random.seed(5)
    pool = ["one", "two three", "four five six", "seven eight nine ten", "a b c d e f g"]
    documents = [(d, "\n".join(random.choice(pool) for _ in range(random.randint(1, 14)))) for d in range(30)]
    documents += [(100 + d, "\n".join([f"own words of {d}", *pool, *pool[::-1], f"end of {d}"])) for d in range(6)]
    expected = _plain(documents, 12)
    frame = spark.createDataFrame([(*d, "x", 1) for d in documents], SCHEMA)
    found = {r.doc_id: r.text for r in without_repeated_lines(frame, 12).collect()}
    assert found == expected


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage, "a", 1), (1, passage, "a", 1), (2, f"Own.\n\n{passage}\nEnd.", "a", 1), (3, None, "b", None), (4, "", None, 1), (4, "", None, 1),
            (5, "short\nshort", "a", 1), (None, f"{passage}\nlast", "a", 1), (6, "short", "a", 1)]
    found = without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "row", "_row"]
    assert {r.asDict()["_row"] for r in found.collect()} == {1, None}
    texts = sorted(((r.doc_id or 0, r.text or "") for r in found.collect()))
    assert texts == sorted([(1, passage), (2, "Own.\n\nEnd."), (3, ""), (4, ""), (4, ""), (5, "short\nshort"), (0, "last"), (6, "short")])
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_parted_by_any_white_space(spark):
    for space in ("\t", "\f", "\v", "\r", " \t"):
        table = "\n".join(space.join(f"cell{row}.{k}" for k in range(10)) for row in range(6))
        frame = spark.createDataFrame([Row(doc_id=1, text=table), Row(doc_id=2, text="x\n" + table)])
        assert {r.doc_id: r.text for r in without_repeated_lines(frame).collect()} == {1: table, 2: "x"}


def test_long_one_word_lines(spark):
    text = "\n".join(f"w{i}" for i in range(70))
    frame = spark.createDataFrame([Row(doc_id=1, text=text), Row(doc_id=2, text="x\n" + text)])
    assert {r.doc_id: r.text for r in without_repeated_lines(frame).collect()} == {1: text, 2: "x"}
