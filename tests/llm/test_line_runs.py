"""Line runs against a plain version, over made-up documents of few different lines."""

import random

import pytest

from meteostream.llm import common_keys, line_dedup


def plain(texts, run_lines):
    seen, out = set(), []
    for text in texts:
        lines = text.split("\n")
        filled, gone = [k for k, x in enumerate(lines) if x.strip(" \t\r")], set()
        for i in range(len(filled) - run_lines + 1):
            run = filled[i:i + run_lines]
            key = tuple(lines[k].strip(" \t\r") for k in run)
            gone |= set(run) if key in seen else set()
            seen.add(key)
        out.append("\n".join(x for k, x in enumerate(lines) if k not in gone))
    return out


def shortened(spark, texts, **how):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_dedup.remove_repeated_lines(docs, **how).orderBy("doc_id").collect()]


def random_texts():
    rng = random.Random(8)
    return ["\n".join(rng.choice(["a", " b", "c\t", "", "d", "e", "f", "g", "h", "i"]) for _ in range(rng.randint(0, 14))) for _ in range(60)]


@pytest.mark.parametrize("run_lines", [1, 2, 4])
def test_runs_of_any_length(spark, run_lines):
    texts = random_texts()
    want = plain(texts, run_lines)
    assert want != texts and shortened(spark, texts, run_lines=run_lines) == want


def test_common_and_rare_lines_are_treated_alike(spark, monkeypatch):
    monkeypatch.setattr(common_keys, "MOST_COMMON", 20)  # so that these few rows have both
    texts = random_texts()
    assert shortened(spark, texts) == plain(texts, 2)


def test_columns_of_clashing_names(spark):
    names = "doc_id long, text string, line_dedup string, doc int, version int, row int, repeated int, parts int, counts int, n int"
    docs = spark.createDataFrame([(1, "a\nb", "x", 1, 2, 3, 4, 5, 6, 7), (2, "a\nb\nc", "y", 1, 2, 3, 4, 5, 6, 7)], names)
    assert line_dedup.remove_repeated_lines(docs).columns == docs.columns
    got = line_dedup.remove_repeated_lines(docs, counts="line_dedup").orderBy("doc_id").collect()
    assert [(r.text, r.n, tuple(r.line_dedup)) for r in got] == [("a\nb", 7, (2, 0)), ("c", 7, (3, 2))]
