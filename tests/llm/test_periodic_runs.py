import hashlib
import random
import re

from texts import documents, odd_texts, prose

from scanlens.llm.periodic_runs import collapse_runs, run_digests


def runs_of(words):
    """(first word, length, period) of every run, by trying every period at every place."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            run = words[at : at + length]
            if length >= max(6, 4 * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                runs.append((at, length, q))
            at = max(end, at + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def loops():
    """Texts of few different words, and texts that fall into a loop."""
    dice = random.Random(11)
    few = [" ".join(dice.choice("abc"[: 1 + i % 3]) for _ in range(dice.randint(0, 60))) for i in range(300)]
    stuck = []
    for i in range(40):
        words = prose(i, 150).split(" ")
        start, period = dice.randrange(150), dice.randint(1, 30)
        stuck.append("  ".join([*words[:start], *(words[start : start + period] * dice.randint(2, 9)), *words[150 - i :]]))
    return [*odd_texts()[:-4], *few, *stuck, "a A a A a A a A", "x\ty\n" * 50, "a " * 30 + "b " * 30]


def test_equals_trying_every_period(spark):
    texts = [text for text in loops() if len(text or "") < 5000]
    found = {row.doc_id: row for row in run_digests(documents(spark, texts)).collect()}
    collapsed = {row.doc_id: row for row in collapse_runs(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        assert [tuple(run) for run in collapsed[i].runs] == runs
        assert collapsed[i].text == kept
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        row = found[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert sum(row.n_runs for row in found.values()) > 100


def test_other_columns_and_repeated_rows_stay(spark):
    docs = documents(spark, ["a " * 9, None, "plain text"], repeat_last=True)
    rows = collapse_runs(docs)
    assert set(rows.columns) == {*docs.columns, "runs"}
    assert sorted(row.text for row in rows.collect()) == sorted(["a", "", *["plain text"] * (docs.count() - 2)])
    assert run_digests(docs.limit(0)).count() == 0


def test_a_long_text_of_one_word(spark):
    row = run_digests(documents(spark, ["a " * 200_000 + prose(1, 50_000)])).first()
    assert (row.n_runs, row.start, row.length, row.period) == (1, 0, 200_000, 1)
