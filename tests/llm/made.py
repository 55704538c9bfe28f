"""Small invented documents for the tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, size string, part int, rank string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def made_texts(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    """``(doc_id, text)`` rows, the odd ones last."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "naïve", "日本語", "a b", "x y"]
    passage = " ".join(draw.choices(vocabulary, k=45))
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        own = draw.choices(vocabulary, k=draw.choice([5, 19, 20, 21, 60, 200]))
        if i % 5 == 1:
            own[len(own) // 2 : len(own) // 2] = passage.split(" ")
        if i % 7 == 2 and rows:
            own = words(rows[draw.randrange(len(rows))][1])  # a copy
            if i % 2 and len(own) > 50:
                own[draw.randrange(len(own))] = "changed"  # a near copy
        rows.append((i, draw.choice([" ", "\n", "\t "]).join(own)))
    rows += [(n + i, rows[1][1]) for i in range(30)]  # a large group of copies
    draw.shuffle(rows)
    long = " ".join(draw.choices(vocabulary, k=30_000))
    return [
        *rows,
        (1001, None),
        (1002, ""),
        (1003, " \n\t "),
        (1004, "one"),
        (1005, "ONE"),
        (1006, "loop the loop " * 40),
        (1007, long),
        (-5, long + " end"),
        rows[0],  # a repeated row
        rows[0],
    ]


def as_docs(spark, rows):
    """The rows as a table whose extra columns have names that the operators use themselves."""
    full = [(i, t, "en", None if (i or 0) % 11 == 3 else f"s{(i or 0) % 4}", len(t or ""), 7, "s", 0, "r") for i, t in rows]
    return spark.createDataFrame(full, SCHEMA)


def smallest_reachable(ids: list, links: list[tuple]) -> dict:
    """The smallest id that links lead to, from every id."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low
