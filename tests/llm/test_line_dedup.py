"""Line deduplication against a plain loop over documents in id order."""

import re

from fleetlife.llm.line_dedup import LineRuns, dedup_lines

SCHEMA = "doc_id long, pos string, text string, n_lines string"


def expected(rows, min_chars=10):
    holder = {}
    key = lambda line: re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    for i, text in sorted((r[0], r[2] or "") for r in rows if r[0] is not None):
        for line in text.split("\n"):
            holder.setdefault(key(line), i)
    out = []
    for i, pos, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < min_chars or holder[key(x)] == i]
        out.append((i, pos, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def run(spark, rows, **options):
    df = dedup_lines(spark.createDataFrame(rows, SCHEMA), **options)
    assert df.columns == ["doc_id", "pos", "text", "n_lines", "n_dropped", "kept_text"]
    return sorted(((r.doc_id, r.pos, r.n_lines, r.n_dropped, r.kept_text) for r in df.collect()), key=str)


def test_equals_loop(spark):
    a, b = "A line many documents hold", "Été à la plage"
    rows = [(i, f"p{i}", f"own line number {i}\n  {a.upper()} \nshort\n{b}\n{b}\r\n", "x") for i in range(30)]
    rows += [(30, None, None, None), (31, "", "", ""), (32, "q", a, "x"), (None, "n", a, "x"),
             (33, "r", f"{b.lower()}\n\n{a}\n{a}", "x"), (33, "r", "another text\nshort", "x"),
             (34, "s", "é" * 9 + "\n" + "é" * 10, "x"), (35, "s", "é" * 9 + "\n" + "é" * 10, "x"),
             (36, "long", "\n".join(f"line of a long text {i % 700}" for i in range(3000)), "x"),
             (36, "long", "\n".join(f"line of a long text {i % 700}" for i in range(3000)), "x"),
             (37, "long", "\n".join(f"line of a long text {i}" for i in range(3000)), "x")]
    assert run(spark, rows) == expected(rows)
    assert run(spark, rows, batches=1) == expected(rows)
    assert run(spark, rows, batches=7, fanout=2) == expected(rows)


def test_empty_table(spark):
    assert run(spark, []) == []


def test_runs_are_merged_and_hold_each_digest_once(spark, scratch):
    runs = LineRuns(spark, scratch, fanout=2)
    for start in range(0, 50, 10):
        runs.add(spark.range(start, start + 15).selectExpr(
            "cast(cast(id as string) as binary) as digest", "id"))
    assert [len(x) for x in runs.levels] == [1, 0, 1]
    assert runs.seen().count() == runs.seen().select("digest").distinct().count() == 55


def test_runs_are_merged_by_default(spark, monkeypatch):
    levels, write = [], LineRuns._write
    monkeypatch.setattr(LineRuns, "_write", lambda self, keys, level: (levels.append(level), write(self, keys, level)))
    rows = [(i, "p", f"own line number {i}\nA line many documents hold", "x") for i in range(40)]
    assert run(spark, rows) == expected(rows)
    assert levels == [0, 0, 0, 1, 0]
