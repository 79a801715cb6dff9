"""Repeated lines against comparing every line with every earlier one."""

import random
import re

from heatnet.llm import line_dedup
from tests.llm.odd import made_up_text, odd_documents, odd_texts


def _within(a, b, edits):
    if abs(len(a) - len(b)) > edits:
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] <= edits


def _variants():
    """Lines made up from a few templates, with up to three edits each."""
    rng = random.Random(11)
    lines = []
    for _ in range(12):
        base = made_up_text(rng, 6)
        for _ in range(8):
            line = base
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(line))
                line = rng.choice([line[:at] + line[at + 1 :], line[:at] + "x" + line[at:], line[:at] + "y" + line[at + 1 :]])
            lines.append(line)
    rng.shuffle(lines)
    return lines


def _pairs(spark, lines, edits):
    frame = spark.createDataFrame([(n, t, len(t)) for n, t in enumerate(lines)], "line long, content string, length int")
    return {tuple(r) for r in line_dedup.similar_lines(frame, edits).collect()}


def test_all_pairs_within_the_edits_are_found(spark, monkeypatch):
    lines = sorted(set(_variants()))
    for edits in (1, 2):
        expected = {(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines)) if _within(lines[a], lines[b], edits)}
        assert expected and _pairs(spark, lines, edits) == expected
    monkeypatch.setattr(line_dedup, "FEW_LINES", 3)  # lines that share segments are split further
    assert _pairs(spark, lines, 2) == expected


def _reworded(spark, lines):
    frame = spark.createDataFrame([(n, t, (n,)) for n, t in enumerate(lines)], "line long, content string, first struct<place:int>")
    return {r.line for r in line_dedup.reworded_lines(frame).collect()}


def test_long_lines_with_a_few_other_words_are_found(spark, monkeypatch):
    rng, lines = random.Random(4), []
    phrase = made_up_text(rng, 12).split(" ")
    for n in (15, 16, 20, 33, 70):
        for _ in range(3):
            base = made_up_text(rng, n - 12 if n > 20 else n).split(" ") + (phrase if n > 20 else [])
            for _ in range(6):
                words = list(base)
                for _ in range(rng.randint(1, n // 16 + 2)):
                    at = rng.randrange(len(words))
                    words[at : at + rng.randint(0, 1)] = rng.choice([[], ["internationalisation"], [made_up_text(rng, 1)]])
                lines.append(" ".join(words))
    lines += ["管道在夜间破裂了所以我们关闭了阀门和水泵", "管道在夜间破裂了所以他们关闭了阀门和水泵"]
    rng.shuffle(lines)
    lines = list(dict.fromkeys(lines))
    split = [re.sub("([\u2e80-\u9fff])", r"\1 ", t).split(" ") for t in lines]
    expected = {b for b, w in enumerate(split) if any(_within(v, w, min(len(v), len(w)) // 16) for v in split[:b])}
    assert 10 < len(expected) < len(lines) - 10 and _reworded(spark, lines) == expected
    monkeypatch.setattr(line_dedup, "FEW_LINES", 3)  # common runs of words come last
    assert _reworded(spark, lines) == expected


def test_a_long_line_with_one_other_word_goes(spark):
    line = made_up_text(random.Random(6), 40)
    docs = odd_documents(spark, [(1, line), (2, line.replace(line.split(" ")[20], "internationalisation", 1))])
    assert {r.doc_id: r.n_removed for r in line_dedup.repeated_lines(docs).collect()} == {1: 0, 2: 1}


def test_later_lines_go(spark):
    first, other = "a line of this made-up text", "quite another line of it"
    docs = odd_documents(
        spark,
        [(3, f"{first}\nshort\n{other}"), (1, f"short\n  {first}!\n\n"), (2, other), (None, other), (4, None), (5, ""), (6, "short\n" + first)],
    )
    found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {
        1: (4, 0, f"short\n  {first}!\n\n"), 2: (1, 0, other), 3: (3, 2, "short"), None: (1, 1, ""), 4: (0, 0, None), 5: (1, 0, ""), 6: (2, 1, "short"),
    }
    clean = line_dedup.clean_lines(docs)
    assert clean.columns == docs.columns
    assert {(r.doc_id, r.n_chars) for r in clean.collect()} == {(1, 1), (2, 1), (3, 5), (4, 1), (5, 1), (6, 5)}


def test_odd_rows_and_an_empty_table(spark):
    assert line_dedup.repeated_lines(odd_documents(spark)).count() == len(odd_texts())
    assert line_dedup.repeated_lines(odd_documents(spark, [])).count() == 0
